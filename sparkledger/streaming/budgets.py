"""Alerts for categories that exceed their monthly budget, as entries arrive.

The state of a category and month is what was spent so far and whether its alert
is out.  It is kept in the stream's checkpoint, as are the ids of all entries, so
neither a restart nor a redelivered entry repeats an alert.  No entry is too late.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkledger.functions.dates import strict_iso_day
from sparkledger.functions.money import parse_amount
from sparkledger.functions.text import blank_to_null, strip_space
from sparkledger.schema import EXPENSE
from sparkledger.sources.raw import stream_entries

ALERT = "year int, month int, category string, spent decimal(28,2)"


def dated_expenses(entries: DataFrame) -> DataFrame:
    """``entry_id, year, month, category, amount`` of entries that are sound expenses.

    An entry without a date counts on the day it arrived.
    """
    typed = blank_to_null("date")
    rows = entries.select(
        "entry_id",
        F.when(typed.isNull(), F.to_date("received_at")).otherwise(strict_iso_day(typed)).alias("day"),
        blank_to_null("category").alias("category"),
        parse_amount(strip_space("amount")).alias("amount"),
        strip_space("type").alias("type"),
    )
    sound = (F.col("type") == EXPENSE) & (F.col("amount") > 0)
    return rows.where(sound & F.col("day").isNotNull() & F.col("category").isNotNull()).select(
        "entry_id", F.year("day").alias("year"), F.month("day").alias("month"), "category", "amount"
    )


def budget_alerts(entries: DataFrame, budget: Decimal) -> DataFrame:
    """One row per category and month, once its expenses in the stream ``entries`` exceed ``budget``."""

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spent, alerted = (Decimal(state.get[0]), state.get[1]) if state.exists else (Decimal(0), False)
        spent += sum((batch["amount"].sum() for batch in batches), Decimal(0))
        if spent > budget and not alerted:
            yield pd.DataFrame([(*key, spent)], columns=["year", "month", "category", "spent"])
            alerted = True
        state.update((str(spent), alerted))

    # Copies are told apart before anything is summed; only an id's first delivery goes on.
    return dated_expenses(entries).dropDuplicates(["entry_id"]).groupBy("year", "month", "category").applyInPandasWithState(
        watch, ALERT, "spent string, alerted boolean", "append", GroupStateTimeout.NoTimeout
    )


def start_budget_alerts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    budget: Decimal,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    every: str = "1 minute",
) -> StreamingQuery:
    """Starts writing alerts for the entries that arrive at ``source_dir`` to ``out_dir``.

    The file sink notes which files belong to a finished batch, so readers of
    ``out_dir`` see every alert once.
    """
    alerts = budget_alerts(stream_entries(spark, source_dir, max_files_per_trigger), budget)
    writer = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return writer.format("parquet").option("path", out_dir).trigger(**trigger).start()
