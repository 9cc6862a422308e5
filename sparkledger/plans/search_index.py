"""Keyword search that reads only the parts of the ledger that can match.

The indexed copy keeps rows with similar text together, in blocks of one
folder each.  The index lists the blocks in which each piece of three letters
occurs.  A search looks up the keyword's pieces, opens the blocks that have
all of them, and then searches their real text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators.selection import search_transactions
from sparkledger.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

PIECE = 3

# Two line ends follow each text, so that a piece starts at its every letter.
_PIECES = f"""
array_distinct(flatten(transform(array(category, description), text ->
    transform(sequence(1, greatest(length(text), 1)), k -> substring(concat(text, '\\n\\n'), k, {PIECE})))))
"""


def build_search_index(ledger: DataFrame, dest: str, rows_per_block: int = 500_000) -> None:
    """Writes an indexed copy of ``ledger`` to ``dest``, a new folder."""
    blocks = -(-ledger.count() // rows_per_block) or 1
    # The id splits a text that very many rows share.
    placed = ledger.select(*LEDGER_COLUMNS).repartitionByRange(blocks, "category", "description", "transaction_id")
    placed.withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(f"{dest}/rows")
    rows = ledger.sparkSession.read.schema(f"{LEDGER_SCHEMA.toDDL()}, block INT").parquet(f"{dest}/rows")
    texts = rows.select("block", F.coalesce("category", F.lit("")).alias("category"), F.coalesce("description", F.lit("")).alias("description"))
    pieces = texts.distinct().select(F.explode(F.expr(_PIECES)).alias("piece"), "block").distinct()
    pieces.sort("piece", "block").write.parquet(f"{dest}/pieces")


def _blocks(spark: SparkSession, dest: str, keyword: str) -> list[int]:
    """Blocks that may hold ``keyword``; as many as there are folders at most."""
    index = spark.read.parquet(f"{dest}/pieces")
    pieces = {keyword[k : k + PIECE] for k in range(len(keyword) - PIECE + 1)}
    if pieces:
        hits = index.where(F.col("piece").isin(*pieces)).groupBy("block").count().where(F.col("count") == len(pieces))
    else:
        hits = index.where(F.col("piece").startswith(keyword)).select("block").distinct()
    return sorted(row.block for row in hits.select("block").collect())


def search_indexed(spark: SparkSession, dest: str, keyword: str) -> DataFrame:
    """The rows that ``search_transactions`` finds, from the indexed copy at ``dest``."""
    folders = [f"{dest}/rows/block={block}" for block in _blocks(spark, dest, keyword)]
    reader = spark.read.schema(LEDGER_SCHEMA)
    rows = reader.parquet(*folders) if folders else spark.createDataFrame([], LEDGER_SCHEMA)
    return search_transactions(rows, keyword)
