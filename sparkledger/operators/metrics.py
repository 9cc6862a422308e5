"""Totals, breakdowns and time series over stored ledger rows.

Every figure is one aggregation pass: conditional sums share a single
``agg`` so a report section costs one scan, and Spark's partial aggregation
combines rows inside each task before anything is shuffled.  Skewed
categories (one name may hold a large share of rows) are therefore absorbed
map-side: a shuffle carries one partial row per task and group.

Income and expense always mean a type of exactly ``income`` or ``expense``;
other stored types (``Expense``, ``refund``) count in neither total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.dates import month_name, period_of, short_month_name
from sparkledger.functions.money import (
    as_money,
    exact_sum,
    money_sum,
    percent_label,
    ratio_pct,
    savings_rate,
)
from sparkledger.operators.selection import (
    days_between,
    month_rows,
    ranked_top,
    with_day,
    year_rows,
)
from sparkledger.schema import EXPENSE, INCOME
from sparkledger.sources.catalog import all_category_names, category_catalog, is_standard

def _is_income() -> Column:
    return F.col("type") == F.lit(INCOME)


def _is_expense() -> Column:
    return F.col("type") == F.lit(EXPENSE)


def _known_type() -> Column:
    return _is_income() | _is_expense()


# ---------------------------------------------------------------- all time


def transaction_count(ledger: DataFrame) -> DataFrame:
    """Number of stored rows, any type or date, repeats included."""
    return ledger.agg(F.count(F.lit(1)).cast("bigint").alias("transaction_count"))


def _totals(ledger: DataFrame, with_count: bool = False) -> DataFrame:
    measures = [
        money_sum("amount", _is_income()).alias("total_income"),
        money_sum("amount", _is_expense()).alias("total_expenses"),
    ]
    if with_count:
        measures.append(F.count(F.lit(1)).cast("bigint").alias("transaction_count"))
    return ledger.agg(*measures)


def balance(ledger: DataFrame) -> DataFrame:
    """All-time income minus expenses; 0 for an empty ledger."""
    t = _totals(ledger)
    return t.select((F.col("total_income") - F.col("total_expenses")).alias("balance"))


def dashboard_stats(ledger: DataFrame) -> DataFrame:
    """All-time income, expenses, balance and row count in one pass."""
    t = _totals(ledger, with_count=True)
    return t.select(
        "total_income",
        "total_expenses",
        (F.col("total_income") - F.col("total_expenses")).alias("balance"),
        "transaction_count",
    )


def savings_overview(ledger: DataFrame) -> DataFrame:
    """All-time totals with the savings rate (0 without income, may be negative)."""
    t = _totals(ledger)
    return t.select(
        "total_income",
        "total_expenses",
        (F.col("total_income") - F.col("total_expenses")).alias("net_savings"),
        savings_rate("total_income", "total_expenses").alias("savings_rate"),
    )


def income_vs_expenses(ledger: DataFrame) -> DataFrame:
    """Three points: Income, Expenses and Net Savings, all time."""
    t = _totals(ledger)
    return t.select(
        F.inline(
            F.array(
                F.struct(F.lit("Income").alias("label"), F.col("total_income").alias("amount")),
                F.struct(F.lit("Expenses").alias("label"), F.col("total_expenses").alias("amount")),
                F.struct(
                    F.lit("Net Savings").alias("label"),
                    (F.col("total_income") - F.col("total_expenses")).alias("amount"),
                ),
            )
        )
    )


def period_totals(ledger: DataFrame, year: int, include_next_start: bool = False) -> DataFrame:
    """Income, expenses and net savings of one calendar year; always one row.

    ``include_next_start`` also counts 1 January of the next year (the
    legacy period rule); every row still counts once.
    """
    t = _totals(year_rows(ledger, year, include_next_start))
    return t.select(
        "total_income",
        "total_expenses",
        (F.col("total_income") - F.col("total_expenses")).alias("net_savings"),
    )


def used_categories(ledger: DataFrame) -> DataFrame:
    """Distinct category texts in the ledger, any type, unordered."""
    return ledger.select("category").distinct()


def category_filter_options(ledger: DataFrame) -> DataFrame:
    """Sorted, de-duplicated category names offered by a listing filter.

    The standard names of both types together with every category in use.
    The sixteen standard names are a fixed table; the names in use are
    de-duplicated with map-side combining before they meet.
    """
    spark = ledger.sparkSession
    standard = category_catalog(spark).select("category")
    return all_category_names(used_categories(ledger).unionByName(standard))


def expense_category_totals(ledger: DataFrame) -> DataFrame:
    """Exact all-time expense total per category, as ``total_x`` (decimal)."""
    return (
        ledger.where(_is_expense())
        .groupBy("category")
        .agg(exact_sum("amount").alias("total_x"))
    )


def _largest_first() -> list[Column]:
    return [F.col("total").desc(), F.col("category").asc()]


def expenses_by_category(ledger: DataFrame) -> DataFrame:
    """All-time expense total per category, largest first."""
    totals = expense_category_totals(ledger)
    return totals.select("category", as_money("total_x").alias("total")).orderBy(
        *_largest_first()
    )


def top_expense_categories(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` expense categories with the largest all-time totals."""
    totals = expense_category_totals(ledger).select(
        "category", as_money("total_x").alias("total")
    )
    return ranked_top(totals, _largest_first(), n).select("rank", "category", "total").orderBy(
        "rank"
    )


def category_comparison(ledger: DataFrame) -> DataFrame:
    """All-time total per stored type and category, other types included."""
    agg = ledger.groupBy("type", "category").agg(money_sum("amount").alias("total"))
    return agg.orderBy(F.col("type").asc(), F.col("total").desc(), F.col("category").asc())


def category_stats(ledger: DataFrame) -> DataFrame:
    """Count, sum, mean, largest and smallest amount per category, any type."""
    agg = ledger.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        money_sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )
    return agg.select(
        "category",
        "transaction_count",
        "total_amount",
        (F.col("total_amount") / F.col("transaction_count")).alias("average_amount"),
        "max_amount",
        "min_amount",
    )


def type_category_totals(ledger: DataFrame) -> DataFrame:
    """Exact totals (``total_x``) and row counts per known type and category."""
    return (
        ledger.where(_known_type())
        .groupBy("type", "category")
        .agg(
            exact_sum("amount").alias("total_x"),
            F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
        )
    )


def with_type_share(cats: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``pct_of_total``: each row's share of its type's total within ``keys``.

    Runs on aggregated rows, one per category, so each window partition holds
    a category list, never ledger rows.
    """
    w = Window.partitionBy(*keys, "type")
    type_total = F.sum("total_x").over(w)
    return cats.withColumn("pct_of_total", ratio_pct(F.col("total_x"), type_total))


def category_share(ledger: DataFrame) -> DataFrame:
    """Each category's percentage of its own type's all-time total, with a label."""
    shared = with_type_share(type_category_totals(ledger), [])
    return shared.select(
        "type",
        "category",
        as_money("total_x").alias("total"),
        "pct_of_total",
        percent_label("pct_of_total").alias("pct_label"),
    )


def custom_category_usage(ledger: DataFrame) -> DataFrame:
    """Non-standard categories per known type: row count and money carried."""
    rows = ledger.where(_known_type() & ~is_standard("type", "category"))
    agg = rows.groupBy("type", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        money_sum("amount").alias("total"),
    )
    return agg.orderBy(F.col("row_count").desc(), "type", "category")


# ---------------------------------------------------------------- by period


def category_breakdown(
    ledger: DataFrame, year: int, month: int, include_next_start: bool = False
) -> DataFrame:
    """One month's total and count per known type and category."""
    cats = type_category_totals(month_rows(ledger, year, month, include_next_start))
    out = cats.select(
        "type", "category", as_money("total_x").alias("total"), "transaction_count"
    )
    return out.orderBy(F.col("type").asc(), F.col("total").desc(), F.col("category").asc())


def dated_rows(ledger: DataFrame) -> DataFrame:
    """Rows with a readable business day, with ``day``, ``year`` and ``month``."""
    rows = with_day(ledger).where(F.col("day").isNotNull())
    return rows.withColumn("year", F.year("day").cast("int")).withColumn(
        "month", F.month("day").cast("int")
    )


def monthly_category_summary(ledger: DataFrame) -> DataFrame:
    """For every calendar month: total, count and mean per stored type and category."""
    agg = dated_rows(ledger).groupBy("year", "month", "type", "category").agg(
        money_sum("amount").alias("total_amount"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )
    out = agg.select(
        "year",
        "month",
        "type",
        "category",
        "total_amount",
        "transaction_count",
        (F.col("total_amount") / F.col("transaction_count")).alias("average_amount"),
    )
    return out.orderBy(
        "year", "month", "type", F.col("total_amount").desc(), F.col("category").asc()
    )


def month_summary(
    ledger: DataFrame, year: int, month: int, include_next_start: bool = False
) -> DataFrame:
    """One calendar month: total, count and mean per stored type and category."""
    agg = month_rows(ledger, year, month, include_next_start).groupBy("type", "category").agg(
        money_sum("amount").alias("total_amount"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )
    out = agg.select(
        "type",
        "category",
        "total_amount",
        "transaction_count",
        (F.col("total_amount") / F.col("transaction_count")).alias("average_amount"),
    )
    return out.orderBy("type", F.col("total_amount").desc(), F.col("category").asc())


def _month_measures() -> list[Column]:
    return [
        money_sum("amount", _is_income()).alias("income"),
        money_sum("amount", _is_expense()).alias("expenses"),
    ]


def monthly_breakdown(ledger: DataFrame, year: int, include_next_start: bool = False) -> DataFrame:
    """Income, expenses and savings per month of ``year`` that holds any row.

    With ``include_next_start`` each month also takes the first day of the
    next, so a row dated on the first of a month counts in two months.
    """
    rows = month_buckets(ledger, year, include_next_start)
    agg = rows.groupBy("month").agg(*_month_measures())
    return agg.select(
        F.lit(year).cast("int").alias("year"),
        "month",
        month_name("month").alias("month_name"),
        "income",
        "expenses",
        (F.col("income") - F.col("expenses")).alias("savings"),
    ).orderBy("month")


def monthly_trend(ledger: DataFrame, year: int | None = None, today: dt.date | None = None) -> DataFrame:
    """Income and expenses for all 12 months of ``year`` (by default, ``today``'s), zero-filled.

    No rows at all when the year holds no row.  The twelve-month calendar is
    a fixed twelve-row table joined to at most twelve aggregated rows.
    """
    spark = ledger.sparkSession
    year, _ = period_of(today, year)
    rows = year_rows(ledger, year).withColumn("month", F.month("day").cast("int"))
    agg = rows.groupBy("month").agg(*_month_measures(), F.count(F.lit(1)).alias("n"))
    calendar = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    joined = calendar.join(F.broadcast(agg), "month", "left")
    year_has_rows = F.sum(F.coalesce(F.col("n"), F.lit(0))).over(Window.partitionBy()) > 0
    return (
        joined.withColumn("has_rows", year_has_rows)
        .where("has_rows")
        .select(
            F.lit(year).cast("int").alias("year"),
            "month",
            short_month_name("month").alias("month_name"),
            F.coalesce("income", F.lit(0.0)).alias("income"),
            F.coalesce("expenses", F.lit(0.0)).alias("expenses"),
        )
        .orderBy("month")
    )


def balance_history(ledger: DataFrame) -> DataFrame:
    """Each day's income and expenses, with the balance at the end of that day.

    The running total passes over one row per day of the calendar.
    """
    days = with_day(ledger).where(F.col("day").isNotNull() & _known_type()).groupBy("day").agg(
        money_sum("amount", _is_income()).alias("income"),
        money_sum("amount", _is_expense()).alias("expenses"),
    )
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn(
        "balance", F.sum("income").over(until) - F.sum("expenses").over(until)
    ).orderBy("day")


def yearly_totals(ledger: DataFrame) -> DataFrame:
    """Each calendar year's totals and savings rate, every row counted once."""
    agg = dated_rows(ledger).groupBy("year").agg(
        money_sum("amount", _is_income()).alias("total_income"),
        money_sum("amount", _is_expense()).alias("total_expenses"),
    )
    return agg.select(
        "year",
        "total_income",
        "total_expenses",
        (F.col("total_income") - F.col("total_expenses")).alias("net_savings"),
        savings_rate("total_income", "total_expenses").alias("savings_rate"),
    ).orderBy("year")


def month_buckets(ledger: DataFrame, year: int, include_next_start: bool = False) -> DataFrame:
    """Rows of ``year`` with the ``month`` (1 to 12) they count in.

    Calendar months by default.  With ``include_next_start`` each month also
    takes the first day of the next, so a row dated on the first of a month
    appears twice: in its own month and in the one before.  Each row is
    expanded into at most two buckets, which equals twelve separate
    closed-range queries in one aggregation.
    """
    if not include_next_start:
        return year_rows(ledger, year).withColumn("month", F.month("day").cast("int"))
    rows = days_between(ledger, f"{year:04d}-01-01", f"{year + 1:04d}-01-01")
    own = F.trunc("day", "month")
    previous = F.when(F.dayofmonth("day") == 1, F.add_months(own, -1))
    buckets = F.filter(F.array(own, previous), lambda b: b.isNotNull() & (F.year(b) == year))
    exploded = rows.withColumn("bucket", F.explode(buckets))
    return exploded.withColumn("month", F.month("bucket").cast("int")).drop("bucket")


def overlapping_month_totals(ledger: DataFrame, year: int) -> DataFrame:
    """Month totals where each month also includes the first day of the next.

    A row dated on the first of a month counts in that month and in the one
    before; months without rows are left out.
    """
    rows = month_buckets(ledger, year, include_next_start=True)
    agg = rows.groupBy("month").agg(
        *_month_measures(), F.count(F.lit(1)).cast("bigint").alias("transaction_count")
    )
    return agg.select(
        F.lit(year).cast("int").alias("year"),
        "month",
        "income",
        "expenses",
        "transaction_count",
    ).orderBy("month")


def top_yearly_expenses(ledger: DataFrame, year: int, n: int = 10) -> DataFrame:
    """A year's ``n`` largest expense categories with their share of all its expenses."""
    cats = expense_category_totals(year_rows(ledger, year))
    # The window runs over one aggregated row per category, not over rows.
    shared = cats.withColumn("year_x", F.sum("total_x").over(Window.partitionBy())).select(
        "category",
        as_money("total_x").alias("total"),
        ratio_pct(F.col("total_x"), F.col("year_x")).alias("pct_of_total"),
    )
    return ranked_top(shared, _largest_first(), n).select(
        "rank", "category", "total", "pct_of_total"
    ).orderBy("rank")
