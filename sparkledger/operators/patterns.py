"""Patterns across transactions: transfers between own pockets, and recurring payments."""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkledger.functions.dates import business_day
from sparkledger.functions.money import exact_amount
from sparkledger.functions.text import strip_space
from sparkledger.schema import EXPENSE, INCOME, LEDGER_COLUMNS

#: Days between the two sides of a transfer, at most.
REACH = 3

# Days between successive payments, and how many payments the gap skips.
RHYTHMS = [("weekly", 5, 9, 0), ("weekly", 12, 16, 1), ("monthly", 26, 33, 0), ("monthly", 57, 64, 1)]

_PAIR = "expense_id string, income_id string, amount double, expense_day date, income_day date"


def _single_rows(ledger: DataFrame) -> DataFrame:
    """One row per id whose stored rows are all equal; ids of differing rows are left out."""
    whole = F.xxhash64(*LEDGER_COLUMNS)
    rows = ledger.select("transaction_id", "type", "amount", business_day("date").alias("day"), whole.alias("whole"))
    values = [F.first(c).alias(c) for c in ("type", "amount", "day")]
    ids = rows.groupBy("transaction_id").agg(F.min("whole").alias("low"), F.max("whole").alias("high"), *values)
    return ids.where("low = high").drop("low", "high")


def _match_nearest(rows: pa.Table) -> pa.Table:
    """Pairs rows of one amount on different days: nearest days first, then smallest ids."""
    waiting: dict[bool, dict[int, deque]] = {True: {}, False: {}}
    days = rows["day"].cast(pa.int32()).to_pylist()
    for name, day, spent in sorted(zip(rows["transaction_id"].to_pylist(), days, rows["spent"].to_pylist())):
        waiting[spent].setdefault(day, deque()).append(name)
    incomes, found = waiting[False], []
    for apart in range(1, REACH + 1):
        left: dict[int, deque] = {}
        for name, day in sorted((name, day) for day, names in waiting[True].items() for name in names):
            near = [d for d in (day - apart, day + apart) if incomes.get(d)]
            if near:
                other = min(near, key=lambda d: incomes[d][0])
                found.append((name, incomes[other].popleft(), rows["amount"][0].as_py(), day, other))
            else:
                left.setdefault(day, deque()).append(name)
        waiting[True] = left
    kinds = {"expense_id": pa.string(), "income_id": pa.string(), "amount": pa.float64(), "expense_day": pa.int32(), "income_day": pa.int32()}
    columns = zip(*found) if found else [[]] * len(kinds)
    table = pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})
    dates = pa.schema([(n, pa.date32() if n.endswith("day") else k) for n, k in kinds.items()])
    return table.cast(dates)


def match_transfers(ledger: DataFrame) -> DataFrame:
    """Expenses and incomes of equal amount within three days, paired one to one.

    Pairs are made in order of the days between them, then of their ids, so no
    row is in two pairs and no two rows left over could be paired.  Stored
    copies count once; an id that different rows share takes no part.

    Rows of the same day pair by rank, however many there are.  What is left on
    a day is of one type only, and no more of it can find a partner than the
    other type has around it; the rest is dropped before rows of an amount on
    neighbouring days are brought together.
    """
    sides = _single_rows(ledger).where(
        F.col("type").isin(INCOME, EXPENSE) & F.col("day").isNotNull()
        & (F.col("amount") > 0) & (F.col("amount") < float("inf"))
    ).select("transaction_id", "amount", "day", (F.col("type") == EXPENSE).alias("spent"))
    days = sides.groupBy("amount", "day").agg(F.count_if("spent").alias("expenses"), F.count_if(~F.col("spent")).alias("incomes"))
    nearby = Window.partitionBy("amount").orderBy(F.unix_date("day")).rangeBetween(-REACH, REACH)
    run = Window.partitionBy("amount").orderBy("day")
    apart = F.coalesce(F.datediff("day", F.lag("day").over(run)) > REACH, F.lit(True))
    days = days.select(
        "*",
        F.when(F.col("expenses") > F.col("incomes"), F.sum("incomes").over(nearby)).otherwise(F.sum("expenses").over(nearby)).alias("partners"),
        F.least("expenses", "incomes").alias("paired"),
        apart.cast("int").alias("apart"),
    ).withColumn("run", F.sum("apart").over(run)).where("partners > 0")
    rank = F.row_number().over(Window.partitionBy("amount", "day", "spent").orderBy("transaction_id"))
    ranked = sides.join(days.select("amount", "day", "partners", "paired", "run"), ["amount", "day"]).withColumn("rank", rank)

    same_day = ranked.where("rank <= paired").groupBy("amount", "day", "rank").agg(
        F.max(F.when(F.col("spent"), F.col("transaction_id"))).alias("expense_id"),
        F.max(F.when(~F.col("spent"), F.col("transaction_id"))).alias("income_id"),
    ).select("expense_id", "income_id", "amount", F.col("day").alias("expense_day"), F.col("day").alias("income_day"))
    left = ranked.where("rank > paired AND rank <= paired + partners").select("transaction_id", "amount", "day", "spent", "run")
    later = left.groupBy("amount", "run").applyInArrow(_match_nearest, _PAIR)
    pairs = same_day.unionByName(later)
    return pairs.withColumn("days_apart", F.abs(F.datediff("expense_day", "income_day")))


def recurring_payments(ledger: DataFrame) -> DataFrame:
    """Series of three or more expenses at weekly or monthly intervals.

    Payments belong together by category and description; those of a day are
    one.  A payment may come up to two days early or late, and one may be missed
    between two others.  Windows run over days with a payment, so a very common
    description has no more rows than the calendar has days.
    """
    rows = ledger.select(*LEDGER_COLUMNS, business_day("date").alias("day")).where(
        (F.col("type") == EXPENSE) & F.col("day").isNotNull() & (strip_space("description") != "")
    )
    keys = ["category", "description"]
    paid = rows.distinct().groupBy(*keys, "day").agg(F.sum(exact_amount("amount")).alias("paid"))
    order = Window.partitionBy(*keys).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(order))
    rhythm, missed = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, least, most, skipped in RHYTHMS:
        rhythm = F.when(gap.between(least, most), F.lit(name)).otherwise(rhythm)
        missed = F.when(gap.between(least, most), F.lit(skipped)).otherwise(missed)
    gaps = paid.select(
        *keys, "day", "paid", rhythm.alias("rhythm"), missed.alias("missed"),
        F.lag("day").over(order).alias("day_before"), F.lag("paid").over(order).alias("paid_before"),
    )
    begins = ~F.col("rhythm").eqNullSafe(F.lag("rhythm").over(order))
    series = gaps.withColumn("series", F.sum(begins.cast("int")).over(order)).where("rhythm IS NOT NULL")
    return series.groupBy(*keys, "rhythm", "series").agg(
        F.min("day_before").alias("first_day"),
        F.max("day").alias("last_day"),
        (F.count(F.lit(1)) + 1).alias("payment_count"),
        F.sum("missed").alias("missed_count"),
        (F.sum("paid") + F.min_by("paid_before", "day")).cast("double").alias("total"),
    ).where("payment_count >= 3").select(
        *keys, "rhythm", "first_day", "last_day", "payment_count", "missed_count",
        (F.col("total") / F.col("payment_count")).alias("average_amount"),
    )
