"""Reading and storing the ledger.

The ledger lives in a Parquet location: either a single file or a folder,
optionally partitioned by ``month_start``.  Reads always use the declared
storage schema.  Writes never touch the files a plan is reading: a changed
ledger goes to a new location.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.functions.dates import business_day, entry_time, month_start
from sparkledger.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, STORED_LEDGER_SCHEMA


def path_is_empty(spark: SparkSession, path: str) -> bool:
    """True when ``path`` does not exist or holds no data files."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return True
    if fs.getFileStatus(hadoop_path).isFile():
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return False
    return True


def empty_ledger(spark: SparkSession, with_entry_id: bool = False) -> DataFrame:
    """A typed ledger with no rows."""
    schema = STORED_LEDGER_SCHEMA if with_entry_id else LEDGER_SCHEMA
    return spark.createDataFrame([], schema)


def read_stored(spark: SparkSession, path: str | list[str], with_entry_id: bool = False) -> DataFrame:
    """The stored ledger rows in storage form, with the declared schema.

    ``path`` may name several locations, such as a base copy and a folder of
    appended rows; they are read as one ledger.  A missing or empty location
    contributes no rows; any other failure to read is raised.  A
    ``month_start`` partition column, if the locations are partitioned, is
    kept so that callers can prune on it.
    """
    paths = [path] if isinstance(path, str) else list(path)
    paths = [p for p in paths if not path_is_empty(spark, p)]
    if not paths:
        return empty_ledger(spark, with_entry_id)
    schema = STORED_LEDGER_SCHEMA if with_entry_id else LEDGER_SCHEMA
    if len(paths) == 1:
        return spark.read.schema(schema).parquet(paths[0])
    # Each location keeps its own layout (single file, month folders), so
    # they are read one by one and stacked on the declared columns.
    parts = [spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_ledger(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every row stored at ``path`` with its parsed day and entry time."""
    return with_parsed_times(read_stored(spark, path))


def with_parsed_times(ledger: DataFrame) -> DataFrame:
    """Every row, unchanged, beside its parsed ``day`` and ``created_ts``.

    ``day`` is null when the date text does not name a real day written
    year-month-day; ``created_ts`` is null when ``created_at`` is not
    ``yyyy-MM-dd HH:mm:ss``.
    """
    return ledger.select(
        "transaction_id",
        "date",
        business_day("date").alias("day"),
        "type",
        "category",
        "amount",
        "description",
        "created_at",
        entry_time("created_at").alias("created_ts"),
    )


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def holds(spark: SparkSession, folder: str, path: str) -> bool:
    """True when ``path`` is ``folder`` or lies in it."""
    return f"{_qualified(spark, path)}/".startswith(f"{_qualified(spark, folder)}/")


def writes_over_input(df: DataFrame, dest: str) -> bool:
    """True when ``dest`` is, or holds, a file that ``df`` reads."""
    target = _uri_parts(_qualified(df.sparkSession, dest))
    # Input files come back as fully qualified URIs already; ``file:/x`` and
    # ``file:///x`` name the same file, so URIs are compared by their parts.
    for f in df.inputFiles():
        source = _uri_parts(f)
        if source[:2] == target[:2] and (
            source[2] == target[2] or source[2].startswith(target[2] + "/")
        ):
            return True
    return False


def _uri_parts(uri: str) -> tuple[str, str, str]:
    parts = urlsplit(uri)
    return parts.scheme, parts.netloc, parts.path.rstrip("/")


def partitioned_for_storage(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The seven ledger columns, plus ``extra``, beside each row's ``month_start``.

    Rows without a readable day get a null ``month_start``, which Spark
    stores in its default partition for unknown values.
    """
    return rows.select(
        month_start(business_day("date")).alias("month_start"), *LEDGER_COLUMNS, *extra
    )


def rebalanced_by_month(rows: DataFrame) -> DataFrame:
    """Rows regrouped so that each month is written by few tasks.

    Without it every task writes a file for every month it holds, and file
    counts grow with tasks times months.  The rebalance hint hashes rows by
    ``month_start``; adaptive execution then splits a month that is too
    large into several tasks and merges small ones, so files stay near the
    target size even when one month holds a large share of the rows.
    """
    return rows.hint("rebalance", "month_start")


def save_ledger(ledger: DataFrame, dest: str) -> DataFrame:
    """Writes ``ledger`` to ``dest`` partitioned by month; returns the rows written.

    ``dest`` must be a new location, never one that holds a file the plan
    reads: overwriting the input of a running plan deletes the data before
    it is read.  An empty ledger is stored as an empty copy, so that a
    deletion of the last row lasts.  The ``entry_id`` of rows that came from
    submissions is stored too, so that later ingestion knows them.
    """
    spark = ledger.sparkSession
    if writes_over_input(ledger, dest):
        raise ValueError(f"refusing to write the ledger over its own input: {dest}")
    extra = ("entry_id",) if "entry_id" in ledger.columns else ()
    rows = partitioned_for_storage(ledger, extra)
    (
        rebalanced_by_month(rows)
        .write.mode("errorifexists")
        .partitionBy("month_start")
        .parquet(dest)
    )
    if path_is_empty(spark, dest):
        return spark.createDataFrame([], rows.schema).select("month_start", *LEDGER_COLUMNS)
    month = T.StructField("month_start", T.DateType())
    saved = spark.read.schema(T.StructType([*LEDGER_SCHEMA.fields, month])).parquet(dest)
    return saved.select("month_start", *LEDGER_COLUMNS)


def prune_months(ledger: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Keeps only the month partitions that can hold days in a range.

    A filter on ``day`` alone does not prune ``month_start`` folders; this
    adds the matching partition filter when the ledger is partitioned.
    """
    if "month_start" not in ledger.columns:
        return ledger
    lo = F.trunc(F.lit(first_day).cast("date"), "month")
    hi = F.lit(last_day).cast("date")
    return ledger.where(F.col("month_start").between(lo, hi))
