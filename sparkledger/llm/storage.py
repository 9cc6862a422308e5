"""Intermediate tables kept in the session's shared folder.

Iterative operators cut their lineage by writing a table and reading it back.
The files lie in shared storage, so they outlive any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkledger.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder as Parquet and read back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
