"""Small helpers shared by the tests: building ledgers and comparing rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from sparkledger.schema import ENTRY_SCHEMA, LEDGER_SCHEMA, REMOVAL_SCHEMA


def norm(value):
    """A value in a form that compares equal across engines."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, Decimal):
        return str(value)
    return value


def as_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def same_rows(left, right) -> bool:
    return collections.Counter(as_rows(left)) == collections.Counter(as_rows(right))


def ledger_df(spark: SparkSession, rows) -> DataFrame:
    """A ledger in storage form from ``(id, date, type, category, amount, description, created_at)``."""
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def entries_df(spark: SparkSession, rows) -> DataFrame:
    """Raw entries from ``(entry_id, received_at, channel, type, category, amount, description, date)``."""
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def removals_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, REMOVAL_SCHEMA)


# A made-up ledger of one spring: 3 income and 8 expense rows, in entry order.
SAMPLE = [
    ("s01", "2023-04-03", "income", "Business", 2400.0, "April invoices"),
    ("s02", "2023-04-06", "expense", "Education", 320.0, "Pottery course"),
    ("s03", "2023-04-19", "expense", "Groceries", 85.5, "Market, vegetables"),
    ("s04", "2023-04-28", "expense", "Travel", 640.0, "Ferry and cabin"),
    ("s05", "2023-05-02", "income", "Gift", 150.0, "From aunt"),
    ("s06", "2023-05-11", "expense", "Groceries", 64.5, "Market, bread"),
    ("s07", "2023-05-30", "expense", "Healthcare", 210.0, "New glasses"),
    ("s08", "2023-06-01", "income", "Business", 1800.0, "June invoices"),
    ("s09", "2023-06-09", "expense", "Groceries", 90.0, "Market, fish"),
    ("s10", "2023-06-09", "expense", "Pets & Garden", 210.0, "Vet, vaccination"),
    ("s11", "2023-06-21", "expense", "Travel", 160.0, "Night train"),
]

# Rows on both sides of month and year boundaries.
BOUNDARY = [
    ("b1", "2024-12-31", "expense", "Groceries", 10.0),
    ("b2", "2025-01-01", "income", "Salary", 1000.0),
    ("b3", "2025-01-31", "expense", "Groceries", 100.0),
    ("b4", "2025-02-01", "expense", "Groceries", 40.0),
    ("b5", "2025-04-01", "income", "Gift", 50.0),
    ("b6", "2025-04-10", "expense", "Gift", 80.0),
    ("b7", "2026-01-01", "expense", "Travel", 7.0),
]


def entry_time(n: int) -> str:
    return (dt.datetime(2025, 4, 1) + dt.timedelta(seconds=n)).strftime("%Y-%m-%d %H:%M:%S")


def sample_ledger(spark: SparkSession) -> DataFrame:
    rows = [(i, d, t, c, a, desc, entry_time(n + 1)) for n, (i, d, t, c, a, desc) in enumerate(SAMPLE)]
    return ledger_df(spark, rows)


def boundary_ledger(spark: SparkSession) -> DataFrame:
    rows = [(i, d, t, c, a, None, entry_time(n + 1)) for n, (i, d, t, c, a) in enumerate(BOUNDARY)]
    return ledger_df(spark, rows)
