"""Figures and alerts that changes and streams keep current."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from helpers import entries_df, ledger_df, removals_df
from sparkledger.plans import current_reports
from sparkledger.plans.current_reports import change_reports, current_monthly_reports
from sparkledger.streaming.budgets import start_budget_alerts

NOW = dt.datetime(2025, 10, 1, 12)


def test_a_deletion_opens_only_the_buckets_of_its_ids(spark, out_dir, monkeypatch):
    rows = [(f"t{n}", "2025-01-05", "income", "Gift", 1.0, None, "") for n in range(300)]
    change_reports(spark, out_dir, added=ledger_df(spark, rows))
    opened = []
    kept = current_reports._kept
    monkeypatch.setattr(current_reports, "_kept", lambda *args: opened.append(kept(*args)) or opened[-1])
    change_reports(spark, out_dir, removals=removals_df(spark, [("t7", NOW)]))
    plan = opened[1]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ (=|IN) \(?\d+\)?\]", plan), plan
    assert current_monthly_reports(spark, out_dir).first().transaction_count == 299


def test_an_alert_is_given_once_across_restarts(spark, out_dir):
    def entry(number, amount, category="Travel", day="2025-03-01", type_="expense"):
        return (number, NOW, "web", type_, category, amount, None, day)

    batches = [
        [entry(1, "60"), entry(2, "40"), entry(3, "500", type_="income"), entry(4, "99", "Gift")],
        [entry(1, "60"), entry(4, "99", "Gift"), entry(5, " 0.01 ", " Travel ")],
        [entry(6, "70"), entry(7, "101", day=None), entry(8, "1,000"), entry(9, "101", "Gift", "2024-01-31")],
    ]
    told = []
    for batch in batches:
        entries_df(spark, batch).coalesce(1).write.mode("append").parquet(f"{out_dir}/entries")
        start_budget_alerts(
            spark, f"{out_dir}/entries", f"{out_dir}/alerts", f"{out_dir}/checkpoint", Decimal(100), available_now=True
        ).awaitTermination()
        told.append({tuple(r) for r in spark.read.parquet(f"{out_dir}/alerts").collect()} if told or batch is batches[1] else set())
    first = (2025, 3, "Travel", Decimal("100.01"))
    assert told[1] == {first}
    assert told[2] == {first, (2025, 10, "Travel", Decimal("101.00")), (2024, 1, "Gift", Decimal("101.00"))}
    assert spark.read.parquet(f"{out_dir}/alerts").count() == 3
