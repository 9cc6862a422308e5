"""The ledger as its books stood at earlier moments.

A row is valid from its entry to the first request to delete it.  Each row
therefore changes the books at most twice, and one sum per month over those
changes gives every month's end; rows are never matched with moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkledger.functions.dates import entry_time
from sparkledger.functions.money import exact_amount
from sparkledger.schema import EXPENSE, INCOME


def validity_periods(ledger: DataFrame, removals: DataFrame) -> DataFrame:
    """Rows with a readable entry time, beside ``entered`` and ``removed``, the first request for their exact id."""
    requested = removals.groupBy("transaction_id").agg(F.min("requested_at").alias("removed"))
    rows = ledger.withColumn("entered", entry_time("created_at")).where("entered IS NOT NULL")
    return rows.join(requested, "transaction_id", "left")


def month_end_balances(ledger: DataFrame, removals: DataFrame) -> DataFrame:
    """Income, expenses, balance and rows as the books showed them at each month's end.

    A row counts once it is entered and until somebody asks to delete it,
    whatever its business date.  There is a row for every month from the first
    entry to the last.  Amounts that are no number count as nothing.
    """
    rows = validity_periods(ledger.select("transaction_id", "type", "amount", "created_at"), removals)
    begin, end = F.trunc("entered", "month"), F.trunc("removed", "month")

    def change(month: Column, sign: int) -> Column:
        return F.struct(month.alias("month"), F.lit(sign).alias("sign"))

    # Rows removed in the month of their entry are in no month's books, but still date the first and last entry.
    changes = (
        F.when(end > begin, F.array(change(begin, 1), change(end, -1)))
        .when(end <= begin, F.array(change(begin, 0)))
        .otherwise(F.array(change(begin, 1)))
    )
    amount = exact_amount("amount")
    signed = F.when(F.col("sign") > 0, amount).when(F.col("sign") < 0, -amount)
    monthly = rows.select("type", "amount", F.explode(changes).alias("change")).select("type", "amount", "change.*")
    monthly = monthly.groupBy("month").agg(
        F.sum(F.when(F.col("type") == INCOME, signed)).alias("income"),
        F.sum(F.when(F.col("type") == EXPENSE, signed)).alias("expenses"),
        F.sum("sign").alias("transaction_count"),
        F.max(F.col("sign") >= 0).alias("has_entries"),
    )
    # From here on there is one row per month of the calendar.
    entries = F.when(F.col("has_entries"), F.col("month"))
    months = monthly.agg(F.min(entries).alias("first"), F.max(entries).alias("last")).where("first IS NOT NULL")
    months = months.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(until), F.lit(0)) for c in ("income", "expenses", "transaction_count")}
    return months.join(monthly, "month", "left").withColumns(sums).select(
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        F.col("income").cast("double").alias("income"),
        F.col("expenses").cast("double").alias("expenses"),
        (F.col("income") - F.col("expenses")).cast("double").alias("balance"),
        F.col("transaction_count").cast("long").alias("transaction_count"),
    ).orderBy("year", "month")
