"""Additions and deletions that keep the stored monthly reports current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkledger.plans.current_reports import change_reports
from sparkledger.schema import STORED_LEDGER_SCHEMA
from sparkledger.sources.raw import stream_removals, stream_rows
from sparkledger.streaming.changes import start_writer, stream_id


def start_report_changes(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    checkpoint_dir: str,
    deletions: bool = False,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    every: str = "1 minute",
) -> StreamingQuery:
    """Starts counting the ledger rows, or the ``deletions``, that arrive at ``source_dir``."""
    source = stream_removals(spark, source_dir, max_files_per_trigger) if deletions else stream_rows(
        spark, STORED_LEDGER_SCHEMA, source_dir, max_files_per_trigger
    )

    def apply(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        changes = {"removals" if deletions else "added": batch}
        change_reports(session, folder, batch=(stream_id(session, checkpoint_dir), number), **changes)

    return start_writer(source, apply, checkpoint_dir, available_now, every)
