"""Typical amounts for any range of months, from one stored summary per month.

A summary holds a quantile sketch per type and category.  Sketches of several
months merge into one, so a question about any range reads no transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.dates import business_day, month_start
from sparkledger.schema import EXPENSE, INCOME

#: Size of a sketch: shares are right to about 0.3 % of the rows, well under the 1 % that reports allow.
SKETCH_SIZE = 1200
QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}


def monthly_amounts(ledger: DataFrame) -> DataFrame:
    """A sketch of the amounts, and their number, per month, type and category."""
    rows = ledger.withColumn("month_start", month_start(business_day("date"))).where(
        F.col("month_start").isNotNull() & F.col("type").isin(INCOME, EXPENSE) & (F.abs("amount") < float("inf"))
    )
    return rows.groupBy("month_start", "type", "category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("amounts"),
    )


def typical_amounts(summaries: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Number of transactions, median and quartiles per type and category from month ``first`` to ``last``.

    ``summaries`` comes from ``monthly_amounts``.  Each figure is an amount that
    occurs in the range.
    """
    begin, end = (F.make_date(F.lit(year), F.lit(month), F.lit(1)) for year, month in (first, last))
    merged = summaries.where(F.col("month_start").between(begin, end)).groupBy("type", "category").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts"),
    )
    figures = [F.kll_sketch_get_quantile_double("amounts", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return merged.select("type", "category", "transaction_count", *figures)
