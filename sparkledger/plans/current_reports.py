"""Monthly reports kept current as transactions are added and deleted.

The figures of every month, type and category are stored as exact sums.  A change
adds the sums of new rows, or takes away those of deleted ones, and never counts
the ledger again.  To know what a deletion takes away, the few columns that
reports need are kept by transaction id, in buckets; a change opens only the
buckets of its own ids.

A deletion holds for rows that arrive after it, too, so additions and deletions
may come in any order.  Each change is a new version, which also notes the last
batch of each stream, so that a batch repeated after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import exact_amount
from sparkledger.operators.metrics import dated_rows
from sparkledger.plans.reports import shaped_monthly_reports
from sparkledger.plans.versions import WRITING, current_contents, new_version_path, publish_contents
from sparkledger.schema import EXPENSE, INCOME

BUCKETS = 64
#: Folders of small changes that are merged into one by the next change.
MOST_FOLDERS = 16

_KEYS = ["year", "month", "type", "category"]
_FIGURES = "year int, month int, type string, category string, total decimal(38,14), transaction_count long"
_TABLES = {
    "rows": "transaction_id string, year int, month int, type string, category string, amount decimal(38,14), bucket int",
    "requests": "transaction_id string, bucket int",
}


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("transaction_id"), F.lit(BUCKETS)).cast("int"))


def _kept(spark: SparkSession, folders: list[str], table: str, buckets: list[int]) -> DataFrame:
    """Rows of a kept table that lie in some buckets; other buckets' files aren't opened."""
    rows = spark.createDataFrame([], _TABLES[table])
    for folder in folders:
        rows = rows.unionByName(spark.read.schema(_TABLES[table]).parquet(folder).where(F.col("bucket").isin(buckets)))
    return rows


def _figures(rows: DataFrame, sign: int = 1) -> DataFrame:
    total = F.sum("amount") if sign > 0 else -F.sum("amount")
    return rows.groupBy(*_KEYS).agg(total.cast("decimal(38,14)").alias("total"), (F.count(F.lit(1)) * sign).alias("transaction_count"))


def change_reports(
    spark: SparkSession,
    folder: str,
    added: DataFrame | None = None,
    removals: DataFrame | None = None,
    batch: tuple[str, int] | None = None,
) -> None:
    """Brings the figures at ``folder`` up to date with ledger rows added or with ids to delete.

    The first change starts the figures.  ``batch`` names a stream and its batch
    number; a batch that is already counted is skipped.  Of two changes at the
    same time one fails and can be run again.
    """
    if (added is None) == (removals is None):
        raise ValueError("a change either adds rows or deletes some")
    number, contents = current_contents(spark, folder)
    if batch:
        stream = f"stream {batch[0]}"
        if int(contents.get(stream, ["-1"])[0]) >= batch[1]:
            return
        contents[stream] = [str(batch[1])]
    target = new_version_path(folder, WRITING, number + 1)
    table = "requests" if added is None else "rows"
    if added is None:
        new = removals.where("transaction_id IS NOT NULL").select("transaction_id").distinct()
    else:
        new = dated_rows(added).where(F.col("type").isin(INCOME, EXPENSE))
        new = new.select("transaction_id", *[F.col(k).cast("int") for k in _KEYS[:2]], *_KEYS[2:], exact_amount("amount").alias("amount"))
    new = _bucketed(new).select(*[column.split()[0] for column in _TABLES[table].split(", ")])
    new.repartition("bucket").write.partitionBy("bucket").parquet(f"{target}/{table}")
    new = spark.read.schema(_TABLES[table]).parquet(f"{target}/{table}")
    buckets = [row.bucket for row in new.select("bucket").distinct().collect()]

    requests = _kept(spark, contents.get("requests", []), "requests", buckets)
    unknown = new.join(requests, ["bucket", "transaction_id"], "left_anti")
    if added is None:
        rows = _kept(spark, contents.get("rows", []), "rows", buckets)
        changes = _figures(rows.join(unknown, ["bucket", "transaction_id"], "left_semi"), -1)
    else:
        changes = _figures(unknown)
    figures = changes if number < 0 else changes.unionByName(read_figures(spark, folder))
    summed = figures.groupBy(*_KEYS).agg(
        F.sum("total").alias("total"), F.sum("transaction_count").alias("transaction_count")
    )
    summed.where("transaction_count > 0").coalesce(1).write.parquet(f"{target}/figures")
    contents["figures"] = [f"{target}/figures"]
    contents[table] = [*contents.get(table, []), f"{target}/{table}"]
    if len(contents[table]) > MOST_FOLDERS:
        # The first folder is the largest by far and stays as it is.
        small = _kept(spark, contents[table][1:], table, list(range(BUCKETS)))
        small.repartition("bucket").write.partitionBy("bucket").parquet(f"{target}/all-{table}")
        contents[table] = [contents[table][0], f"{target}/all-{table}"]
    publish_contents(spark, folder, target, number + 1, contents)


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total and number of transactions per month, type and category."""
    folders = current_contents(spark, folder)[1].get("figures")
    return spark.read.schema(_FIGURES).parquet(*folders) if folders else spark.createDataFrame([], _FIGURES)


def current_monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's report from the stored figures."""
    return shaped_monthly_reports(read_figures(spark, folder).withColumnRenamed("total", "total_x"))
