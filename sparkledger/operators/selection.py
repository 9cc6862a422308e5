"""Filters, orderings and top-k selections over stored ledger rows.

Every function takes the ledger in storage form (the seven stored columns,
optionally beside a ``month_start`` partition column) and returns a lazy
DataFrame.  Period filters read the business day with ``business_day`` and
also add predicates on the raw text that Parquet can use to skip row groups,
plus a partition filter when the ledger is stored by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.dates import business_day, day_label, month_bounds, period_of, year_bounds
from sparkledger.functions.money import money_label, signed_amount
from sparkledger.functions.text import clip, short_id, type_label
from sparkledger.schema import LEDGER_COLUMNS
from sparkledger.sources.ledger import prune_months


def newest_first() -> list[Column]:
    """Business day descending (no day last), then entry time, then id."""
    return [
        F.col("day").desc_nulls_last(),
        F.col("created_at").desc(),
        F.col("transaction_id").desc(),
    ]


def oldest_first() -> list[Column]:
    """Business day ascending, then entry time, then id."""
    return [F.col("day").asc(), F.col("created_at").asc(), F.col("transaction_id").asc()]


def with_day(ledger: DataFrame) -> DataFrame:
    """Adds ``day``, the parsed business date."""
    return ledger.withColumn("day", business_day("date"))


def _text_prefilter(first: dt.date, last: dt.date) -> Column:
    # Any text that parses to a day in [first, last] starts with a four-digit
    # year in [first.year, last.year]; string bounds on it reach the scan.
    after = F.col("date") >= F.lit(f"{first.year:04d}")
    if last.year == dt.MAXYEAR:
        return after
    return after & (F.col("date") < F.lit(f"{last.year + 1:04d}"))


def days_between(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose business day lies in ``[start, end]``, with a ``day`` column.

    Both ends are included; a reversed range selects nothing.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if last < first:
        return with_day(ledger).where(F.lit(False))
    pruned = prune_months(ledger, start, end).where(_text_prefilter(first, last))
    day = F.col("day")
    return with_day(pruned).where(day.between(F.lit(first), F.lit(last)))


def filter_date_range(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of any type whose business day lies in the closed range."""
    return days_between(ledger, start, end).select(*LEDGER_COLUMNS)


def _next_month_start(year: int, month: int) -> str:
    return f"{year + month // 12:04d}-{month % 12 + 1:02d}-01"


def month_rows(
    ledger: DataFrame, year: int, month: int, include_next_start: bool = False
) -> DataFrame:
    """One calendar month's rows, with ``day``.

    The month ends on its last day; the first of the next month is outside,
    unless ``include_next_start`` asks for the legacy period rule in which a
    month also takes the first day of the next (December the first of
    January).
    """
    start, end = month_bounds(year, month)
    if include_next_start:
        return days_between(ledger, start, _next_month_start(year, month))
    padded, unpadded = f"{year:04d}-{month:02d}-", f"{year:04d}-{month}-"
    rows = days_between(ledger, start, end)
    # Prefix tests push down to Parquet as string-starts-with filters.
    return rows.where(F.col("date").startswith(padded) | F.col("date").startswith(unpadded))


def filter_month(
    ledger: DataFrame,
    year: int | None = None,
    month: int | None = None,
    include_next_start: bool = False,
    today: dt.date | None = None,
) -> DataFrame:
    """One calendar month's rows, any type, seven stored columns; by default, those of ``today``'s month."""
    year, month = period_of(today, year, month)
    return month_rows(ledger, year, month, include_next_start).select(*LEDGER_COLUMNS)


def year_rows(ledger: DataFrame, year: int, include_next_start: bool = False) -> DataFrame:
    """One calendar year's rows, with ``day``; optionally also 1 January of the next."""
    start, end = year_bounds(year)
    if include_next_start:
        return days_between(ledger, start, f"{year + 1:04d}-01-01")
    return days_between(ledger, start, end).where(F.col("date").startswith(f"{year:04d}-"))


def filter_year(
    ledger: DataFrame, year: int | None = None, include_next_start: bool = False, today: dt.date | None = None
) -> DataFrame:
    """One calendar year's rows, any type, seven stored columns; by default, those of ``today``'s year."""
    year, _ = period_of(today, year)
    return year_rows(ledger, year, include_next_start).select(*LEDGER_COLUMNS)


def _blank(value: str | None) -> bool:
    return value is None or value == ""


def filter_type(ledger: DataFrame, type_: str) -> DataFrame:
    """Rows whose type equals ``type_`` exactly; the argument is not checked."""
    return ledger.where(F.col("type") == F.lit(type_))


def filter_category(ledger: DataFrame, category: str) -> DataFrame:
    """Rows whose category equals ``category`` exactly, of either type."""
    return ledger.where(F.col("category") == F.lit(category))


def filter_transactions(
    ledger: DataFrame, type_: str | None = None, category: str | None = None
) -> DataFrame:
    """Optional exact type AND optional exact category; null or empty means any."""
    out = ledger
    if not _blank(type_):
        out = filter_type(out, type_)
    if not _blank(category):
        out = filter_category(out, category)
    return out.select(*LEDGER_COLUMNS)


def list_transactions(
    ledger: DataFrame,
    type_: str | None = None,
    category: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filtered rows, newest business day first, at most ``limit`` of them.

    ``limit`` of None or 0 means every row; a negative limit is refused.
    With a limit the plan is a distributed top-k: each task keeps its own
    best ``limit`` rows and only those meet in the final merge.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, not {limit}")
    rows = with_day(filter_transactions(ledger, type_, category)).orderBy(*newest_first())
    if limit:
        rows = rows.limit(limit)
    return rows.select(*LEDGER_COLUMNS)


def search_transactions(ledger: DataFrame, keyword: str) -> DataFrame:
    """Rows whose description or category holds ``keyword`` literally.

    Case, accents and spaces count; ``%`` and ``_`` are plain characters.  A
    null description cannot match, but the category still can.  An empty
    keyword matches every row.  Newest business day first.
    """
    kw = F.lit(keyword)
    hit = F.col("description").contains(kw) | F.col("category").contains(kw)
    return with_day(ledger.where(hit)).orderBy(*newest_first()).select(*LEDGER_COLUMNS)


def ranked_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``order`` with their position ``1..n``.

    The limit runs first as a distributed top-k; the ranking window then sees
    at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_transactions(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows entered last, by entry time, with their rank.

    Entry time (``created_at``), not the business date, decides.
    """
    order = [F.col("created_at").desc(), F.col("transaction_id").desc()]
    top = ranked_top(ledger.select(*LEDGER_COLUMNS), order, n)
    return top.select(
        "rank",
        F.col("transaction_id").alias("id"),
        "date",
        "type",
        "category",
        "amount",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    ).orderBy("rank")


def newest_per_category(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Each category's ``n`` newest rows by business day, with ``rank``.

    A ranking window with a rank limit: Spark keeps only ``n`` rows per
    category in each task before the shuffle, so a category holding a large
    share of the ledger sends no more than ``n`` rows per task.
    """
    w = Window.partitionBy("category").orderBy(*newest_first())
    ranked = with_day(ledger).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def recent_in_category(ledger: DataFrame, n: int = 10) -> DataFrame:
    """For every category, its ``n`` newest rows by business day."""
    return newest_per_category(ledger, n).select(
        "category", "rank", "transaction_id", "date", "type", "amount", "description"
    )


def spending_timeline(ledger: DataFrame, category: str) -> DataFrame:
    """One point per dated row of a category, oldest first, not summed by day."""
    rows = with_day(filter_category(ledger, category)).where(F.col("day").isNotNull())
    return rows.orderBy(*oldest_first()).select("day", "type", "amount")


def statement_lines(ledger: DataFrame) -> DataFrame:
    """Readable statement lines for every row, newest business day first."""
    rows = with_day(ledger).orderBy(*newest_first())
    return rows.select(
        short_id("transaction_id").alias("short_id"),
        "date",
        day_label("day").alias("date_label"),
        type_label("type").alias("type_label"),
        "category",
        money_label("amount").alias("amount_label"),
        signed_amount("amount", "type").alias("signed_amount"),
        clip("description", 30).alias("description"),
    )


def transaction_records(ledger: DataFrame) -> DataFrame:
    """Rows in the web listing's shape: ``id`` for the id, no null description."""
    return ledger.select(
        F.col("transaction_id").alias("id"),
        "date",
        "type",
        "category",
        "amount",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "created_at",
    )
