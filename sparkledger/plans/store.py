"""One stored ledger that every job and stream reads and changes.

A store is a folder of numbered versions.  A version's ``contents`` table names
the folders that hold each month of the ledger, and the records kept beside
it: the outcome of every delete request and every refused entry.  A change
writes new folders for the months it touches and then a new ``contents``.
Nothing is overwritten; readers take the newest complete version.

Every change that adds to a month gives it one more folder.  A month that has
``MOST_FOLDERS`` is merged by the next change, so that files stay few however
many small batches arrive.

A change is written to a folder of its own, which then takes the name of the next
version.  Of two changes made at the same time only one can have it; the other
fails without effect and can be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators.deletion import requested_ids
from sparkledger.operators.ingest import as_ledger_rows, from_ledger_rows, judged, stamp
from sparkledger.plans.versions import (
    VERSION,
    WRITING,
    Contents,
    current_contents,
    latest_contents,
    new_version_path,
    publish_contents,
    subfolders,
)
from sparkledger.schema import LEDGER_COLUMNS, STORED_LEDGER_SCHEMA
from sparkledger.sources.ledger import holds, partitioned_for_storage, read_stored, rebalanced_by_month

MOST_FOLDERS = 8
STORED_COLUMNS = ["entry_id", *LEDGER_COLUMNS]

_MONTH = "month_start="
# The part of ledger files that are not split by month.
_WHOLE = "whole"
_RECORDS = {
    "requests": "transaction_id string, part string, entry_id long, removed_count long",
    "quarantine": "entry_id long, received_at timestamp_ntz, channel string, type string, category string, "
    "amount_text string, description string, date_text string, reject_reason string",
}

def _ledger_parts(contents: Contents) -> Contents:
    return {part: folders for part, folders in contents.items() if part == _WHOLE or part.startswith(_MONTH)}


def _rows(spark: SparkSession, contents: Contents) -> DataFrame:
    """Ledger rows with the ``part`` that holds them."""
    whole = read_stored(spark, contents.get(_WHOLE, []), with_entry_id=True)
    rows = whole.select(*STORED_COLUMNS, F.lit(_WHOLE).alias("part"))
    folders = [f for part, found in contents.items() if part.startswith(_MONTH) for f in found]
    if not folders:
        return rows
    part = F.regexp_extract("_metadata.file_path", f"{_MONTH}[^/]+", 0)
    by_month = spark.read.schema(STORED_LEDGER_SCHEMA).parquet(*folders).select(*STORED_COLUMNS, part.alias("part"))
    return rows.unionByName(by_month) if _WHOLE in contents else by_month


def _records(spark: SparkSession, contents: Contents, kind: str) -> DataFrame:
    folders = contents.get(kind)
    if not folders:
        return spark.createDataFrame([], _RECORDS[kind])
    return spark.read.schema(_RECORDS[kind]).parquet(*folders)


def _record(spark: SparkSession, contents: Contents, kind: str, rows: DataFrame, target: str) -> DataFrame:
    """Adds ``rows`` to the records of one kind; returns them as written."""
    rows.write.parquet(f"{target}/{kind}")
    contents[kind] = [*contents.get(kind, []), f"{target}/{kind}"]
    if len(contents[kind]) > MOST_FOLDERS:
        _records(spark, contents, kind).write.parquet(f"{target}/all-{kind}")
        contents[kind] = [f"{target}/all-{kind}"]
    return spark.read.schema(_RECORDS[kind]).parquet(f"{target}/{kind}")


def begin(spark: SparkSession, store: str, *ledgers: str) -> None:
    """Starts a store with the rows of existing ledgers or stores, which stay as they are.

    Their files are referred to, not copied.  A store that exists is left alone.
    """
    if latest_contents(spark, store):
        return
    contents: Contents = {}
    for path in ledgers:
        if holds(spark, path, store):
            raise ValueError(f"refusing to keep a store inside the ledger it reads: {store}")
        months = {name: [folder] for name, folder in subfolders(spark, path) if name.startswith(_MONTH)}
        for part, folders in (current_contents(spark, path)[1] or months or {_WHOLE: [path]}).items():
            contents.setdefault(part, []).extend(folders)
    publish_contents(spark, store, new_version_path(store, WRITING, 0), 0, contents)


def change(
    spark: SparkSession,
    store: str,
    entries: DataFrame | None = None,
    removals: DataFrame | None = None,
    batch: tuple[str, int] | None = None,
    merge: bool = False,
) -> None:
    """Deletes what was requested, adds new accepted entries, and makes the result current.

    An entry whose id any stored or deleted row has is not added again.
    ``batch`` names a stream and its batch number: a batch that the store
    already has is skipped.  ``merge`` rewrites every month as one folder.
    """
    number, contents = current_contents(spark, store)
    if batch:
        seen = contents.get(f"stream {batch[0]}", ["-1"])
        if int(seen[0]) >= batch[1]:
            return
        contents[f"stream {batch[0]}"] = [str(batch[1])]
    target = new_version_path(store, WRITING, number + 1)
    parts = _ledger_parts(contents)
    ledger = _rows(spark, parts)
    rewritten = {part for part, folders in parts.items() if merge or part != _WHOLE and len(folders) >= MOST_FOLDERS}

    ids = None if removals is None else requested_ids(removals)
    added = None
    if entries is not None:
        outcomes, near = _judged(spark, entries, target)
        if ids is not None:
            ledger = _concerned(spark, ledger, ids, near, target)
        added = _new_rows(spark, contents, ledger, outcomes, near, target)
    if ids is not None:
        # Found once; tells the outcomes, the months to rewrite and the entries not to take again.
        hits = ledger.join(ids, "transaction_id", "left_semi") if entries is None else ledger.where("requested")
        hits = hits.groupBy("transaction_id", "part", "entry_id").count()
        found = ids.join(hits.withColumnRenamed("count", "removed_count"), "transaction_id", "left")
        found = _record(spark, contents, "requests", found.fillna(0, ["removed_count"]), target)
        rewritten |= {r.part for r in found.where("part IS NOT NULL").select("part").distinct().collect()}

    if rewritten or added is not None:
        rows = _rows(spark, {part: parts[part] for part in rewritten})
        if ids is not None:
            rows = rows.join(ids, "transaction_id", "left_anti")
        rows = rows.select(*STORED_COLUMNS)
        rows = rows if added is None else rows.unionByName(added)
        by_month = rebalanced_by_month(partitioned_for_storage(rows, ("entry_id",)))
        by_month.write.partitionBy("month_start").parquet(f"{target}/ledger")
        for part in rewritten:
            del contents[part]
        for part, folder in subfolders(spark, f"{target}/ledger"):
            contents[part] = [*contents.get(part, []), folder]
    publish_contents(spark, store, target, number + 1, contents)


def _judged(spark: SparkSession, entries: DataFrame, target: str) -> tuple[DataFrame, Column]:
    """The outcome of each entry, and whether an ``entry_id`` is within their range."""
    judged(entries).write.parquet(f"{target}/judged")
    outcomes = spark.read.parquet(f"{target}/judged")
    low, high = outcomes.agg(F.min("entry_id"), F.max("entry_id")).first()
    return outcomes, F.col("entry_id").between(low, high)


def _concerned(spark: SparkSession, ledger: DataFrame, ids: DataFrame, near: Column, target: str) -> DataFrame:
    """Ids and parts of the ledger rows that were ``requested`` or have an ``entry_id`` in range.

    One pass over the ledger finds both, and they are stored.
    """
    requested = ids.withColumn("requested", F.lit(True))
    rows = ledger.select("transaction_id", "part", "entry_id").join(requested, "transaction_id", "left")
    rows = rows.where(F.col("requested") | near)
    rows.write.parquet(f"{target}/concerned")
    return spark.read.schema(rows.schema).parquet(f"{target}/concerned")


def _new_rows(
    spark: SparkSession, contents: Contents, ledger: DataFrame, outcomes: DataFrame, near: Column, target: str
) -> DataFrame:
    """Accepted entries that the store has never had, as ledger rows; records the refused ones."""
    # Ids outside the batch's range need no look; file statistics skip most of them.
    known = ledger.select("entry_id").unionByName(_records(spark, contents, "requests").select("entry_id")).where(near)
    refused = _records(spark, contents, "quarantine").where(near)
    new = outcomes.where("accepted").join(known, "entry_id", "left_anti")
    rejected = outcomes.where("NOT accepted").join(refused, "entry_id", "left_anti")
    _record(spark, contents, "quarantine", rejected.select(refused.columns), target)
    return as_ledger_rows(stamp(new)).select(*STORED_COLUMNS)


def is_store(spark: SparkSession, folder: str) -> bool:
    return latest_contents(spark, folder) is not None


def current_ledger(spark: SparkSession, store: str, days: tuple[str, str] | None = None) -> DataFrame:
    """The stored ledger, with the ``entry_id`` of rows that came from submissions.

    With ``days``, the first and last day asked for, other months are not read.
    Rows of other days that are stored along with these still come back.
    """
    parts = _ledger_parts(current_contents(spark, store)[1])
    if days:
        first, last = (f"{_MONTH}{day[:7]}-01" for day in days)
        parts = {part: folders for part, folders in parts.items() if part == _WHOLE or first <= part <= last}
    return _rows(spark, parts).select(*STORED_COLUMNS)


def stored_submissions(spark: SparkSession, store: str, entries: DataFrame | None = None) -> DataFrame:
    """Stored rows that came from submissions (those in ``entries``), with typed columns."""
    rows = current_ledger(spark, store).where("entry_id IS NOT NULL")
    return from_ledger_rows(rows if entries is None else rows.join(entries, "entry_id", "left_semi"))


def read_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """For every id ever requested for deletion, how many rows it removed, and found."""
    requests = _records(spark, current_contents(spark, store)[1], "requests")
    removed = requests.groupBy("transaction_id").agg(F.sum("removed_count").alias("removed_count"))
    return removed.withColumn("found", F.col("removed_count") > 0)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Every refused entry once, with the reason."""
    return _records(spark, current_contents(spark, store)[1], "quarantine")


def unused_folders(spark: SparkSession, store: str) -> list[str]:
    """Version folders that the current version doesn't need.

    They can be deleted once no running job reads an older version.
    """
    latest = latest_contents(spark, store)
    if latest is None:
        return []
    used = {latest[1], *(f for folders in current_contents(spark, store)[1].values() for f in folders)}
    older = [(name, path) for name, path in subfolders(spark, store) if name.startswith(VERSION) and path < latest[1]]
    return [path for name, path in older if not any(f"/{name}/" in folder for folder in used)]
