"""Column functions on hand-picked values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkledger.functions import (
    category_slug,
    clip,
    day_label,
    money_label,
    month_name,
    percent_label,
    short_id,
    short_month_name,
    signed_amount,
    type_label,
)
from sparkledger.sources.catalog import all_category_names, category_catalog


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_label(spark):
    got = one_column(spark, [1234.5, -5.0, 0.004, 22.915, 22.925, 4818046.44, 0.0], "double", money_label)
    assert got == ["$1234.50", "-$5.00", "$0.00", "$22.92", "$22.92", "$4818046.44", "$0.00"]


def test_percent_label(spark):
    got = one_column(spark, [40.4040404, 100.0, 0.0, 12.65, 12.75], "double", percent_label)
    assert got == ["40.4%", "100.0%", "0.0%", "12.6%", "12.8%"]


def test_category_slug(spark):
    got = one_column(spark, ["Food & Dining", "Bills & Utilities", "Café ☕ & more", "a&&b"], "string", category_slug)
    assert got == ["Food_and_Dining", "Bills_and_Utilities", "Café_☕_and_more", "aandandb"]


def test_short_id_clip_and_type_label(spark):
    assert one_column(spark, ["04262827-b33f-424b-8726-e6c3751a07ff", "abc"], "string", short_id) == [
        "04262827...",
        "abc...",
    ]
    assert one_column(spark, [None, "x" * 50], "string", lambda c: clip(c, 30)) == ["", "x" * 30]
    assert one_column(spark, ["expense", "INCOME", " expense", "refund"], "string", type_label) == [
        "Expense",
        "Income",
        " expense",
        "Refund",
    ]


def test_month_and_day_labels(spark):
    assert one_column(spark, [1, 3, 12], "int", month_name) == ["January", "March", "December"]
    assert one_column(spark, [1, 9], "int", short_month_name) == ["Jan", "Sep"]
    days = [dt.date(2025, 3, 5), dt.date(2024, 12, 31), None]
    assert one_column(spark, days, "date", day_label) == ["Mar 5, 2025", "Dec 31, 2024", None]


def test_signed_amount(spark):
    df = spark.createDataFrame(
        [(10.0, "income"), (10.0, "expense"), (10.0, "Income"), (10.0, "refund")], "amount double, type string"
    )
    assert [r[0] for r in df.select(signed_amount()).collect()] == [10.0, -10.0, -10.0, -10.0]


def test_category_catalog(spark):
    both = category_catalog(spark).collect()
    assert len(both) == 16
    expense = [r.category for r in category_catalog(spark, "expense").orderBy("ordinal").collect()]
    assert expense[:3] == ["Food & Dining", "Transportation", "Shopping"] and len(expense) == 10
    assert category_catalog(spark, "refund").count() == 16
    names = [r.category for r in all_category_names(category_catalog(spark)).collect()]
    assert names == sorted(set(names)) and len(names) == 16
