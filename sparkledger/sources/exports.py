"""CSV and JSON exports of ledger rows, written by the executors.

No row passes through the driver: each export is a distributed write of a
sorted DataFrame.  A global sort range-partitions the rows, so part files
``part-00000``, ``part-00001``, ... hold consecutive stretches of the stated
order, and a category holding a large share of the ledger is split over as
many tasks as its size needs.

CSV files have a header, quote text that holds commas, quotes or line
breaks (quotes are doubled), keep leading and trailing spaces, and write a
null and an empty description alike as an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.text import category_slug
from sparkledger.operators.metrics import month_summary
from sparkledger.operators.selection import (
    days_between,
    filter_category,
    filter_type,
    newest_first,
    transaction_records,
    with_day,
)
from sparkledger.schema import LEDGER_COLUMNS, TRANSACTION_TYPES

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_BACK_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def number_text(c: Column | str) -> Column:
    """A double as the shortest plain decimal that reads back to it (``450.0``).

    At least one digit after the point.  A number too large or too fine for
    plain notation keeps the double's own text, with an exponent.
    """
    c = F.col(c) if isinstance(c, str) else c
    digits = c.try_cast("decimal(38,17)").cast("string")
    trimmed = F.regexp_replace(digits, r"0+$", "")
    plain = F.regexp_replace(trimmed, r"\.$", ".0")
    return F.when(plain.try_cast("double") == c, plain).otherwise(c.cast("string"))


def _csv_ready(df: DataFrame) -> DataFrame:
    out = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "double":
            out.append(number_text(field.name).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def write_csv(rows: DataFrame, dest: str, partition_by: list[str] | None = None) -> None:
    """Writes ``rows`` (already in their final order) as CSV with a header."""
    writer = _csv_ready(rows).write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(dest)


def _newest_first_rows(rows: DataFrame) -> DataFrame:
    return with_day(rows).orderBy(*newest_first()).select(*LEDGER_COLUMNS)


def _export(rows: DataFrame, dest: str) -> DataFrame:
    """Writes rows newest first unless there are none; returns the ordered rows."""
    rows = rows.select(*LEDGER_COLUMNS)
    ordered = _newest_first_rows(rows)
    if not rows.isEmpty():
        write_csv(ordered, dest)
    return ordered


def export_all(ledger: DataFrame, dest: str) -> DataFrame:
    """Every stored row as CSV, newest business day first (no file when empty)."""
    return _export(ledger, dest)


def export_by_type(ledger: DataFrame, type_: str, dest: str) -> DataFrame:
    """One type's rows as CSV; only ``income`` and ``expense`` are accepted."""
    if type_ not in TRANSACTION_TYPES:
        raise ValueError(f"type must be income or expense, not {type_!r}")
    return _export(filter_type(ledger, type_), dest)


def slug_of(category: str) -> str:
    """The folder name of a category: spaces to ``_``, ``&`` to ``and``."""
    return category.replace(" ", "_").replace("&", "and")


def export_by_category(ledger: DataFrame, category: str, dest_root: str) -> DataFrame:
    """One category's rows, either type, as CSV under ``dest_root/<slug>``."""
    return _export(filter_category(ledger, category), f"{dest_root.rstrip('/')}/{slug_of(category)}")


def export_every_category(ledger: DataFrame, dest: str) -> DataFrame:
    """All categories in one pass: one CSV folder per slug (``slug=<slug>``).

    Categories that share a slug share a folder.  Rows are sorted by slug and
    then newest first, and written partitioned by slug, so every folder holds
    its rows in order and a large category spans several part files.
    """
    rows = with_day(ledger).withColumn("slug", category_slug("category"))
    ordered = rows.orderBy(F.col("slug").asc(), *newest_first()).select("slug", *LEDGER_COLUMNS)
    if not ledger.isEmpty():
        write_csv(ordered, dest, partition_by=["slug"])
    return ordered


def export_date_range(ledger: DataFrame, start: str, end: str, dest: str) -> DataFrame:
    """Rows whose business day lies in the closed range, as CSV, newest first."""
    return _export(days_between(ledger, start, end), dest)


def export_monthly_summary(ledger: DataFrame, year: int, month: int, dest: str) -> DataFrame:
    """One month's totals, counts and means per type and category, as CSV."""
    summary = month_summary(ledger, year, month)
    if not summary.isEmpty():
        write_csv(summary, dest)
    return summary


def export_json_records(ledger: DataFrame, dest: str) -> DataFrame:
    """Every row as one JSON object per line, in the web listing's shape."""
    ordered = transaction_records(with_day(ledger).orderBy(*newest_first()))
    ordered.write.mode("errorifexists").json(dest)
    return ordered


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Reads an export back with the options it was written with."""
    return spark.read.schema(schema).options(**READ_BACK_OPTIONS).csv(path)
