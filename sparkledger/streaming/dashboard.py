"""A dashboard kept current as transactions arrive.

The ledger is read as a stream of Parquet files and aggregated per stored
type and category: exact total and row count.  The aggregate's state is one
row per type and category, kept in the checkpoint, so a restart resumes
without losing or recounting rows.  There is no watermark: a transaction
with an old business date still counts.

After each micro-batch the complete current result is published as a new,
numbered folder under the output folder; a replayed batch writes another
folder with the same content, and readers take the newest complete one.
Older folders can be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkledger.functions.money import as_money, exact_sum
from sparkledger.plans.versions import latest_version, new_version_path
from sparkledger.schema import LEDGER_SCHEMA
from sparkledger.sources.raw import stream_path
from sparkledger.streaming.changes import start_writer

_PREFIX = "epoch"


def dashboard_state(ledger: DataFrame) -> DataFrame:
    """Exact total and row count per stored type and category (batch or stream)."""
    return ledger.groupBy("type", "category").agg(
        exact_sum("amount").alias("total_x"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def dashboard_rows(state: DataFrame) -> DataFrame:
    """The published shape of the dashboard state."""
    return state.select(
        "type",
        "category",
        as_money("total_x").alias("total"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
    )


def start_live_dashboard(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    every: str = "1 minute",
) -> StreamingQuery:
    """Starts the dashboard stream over ledger files at ``source``."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = dashboard_state(reader.parquet(stream_path(spark, source)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = new_version_path(out_dir, _PREFIX, batch_id)
        dashboard_rows(batch).write.mode("errorifexists").parquet(path)

    return start_writer(state, publish, checkpoint_dir, available_now, every, "complete")


def latest_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recently published complete dashboard result."""
    version = latest_version(spark, out_dir, _PREFIX)
    if version is None:
        return spark.createDataFrame(
            [], "type string, category string, total double, transaction_count bigint"
        )
    return spark.read.parquet(version[1])
