"""Default periods, and reports that open only the months they need."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import ledger_df, removals_df
from sparkledger import jobs
from sparkledger.functions.money import whole_dollar_label
from sparkledger.functions.text import description_label
from sparkledger.operators.metrics import monthly_trend
from sparkledger.operators.selection import filter_month, filter_year
from sparkledger.plans import store
from sparkledger.sources.ledger import save_ledger

TODAY = dt.date(2025, 4, 20)


def test_a_period_of_a_store_opens_its_own_months(spark, out_dir, monkeypatch):
    rows = [(f"t{n}", f"2024-{n:02d}-15", "income", "Gift", 1.0, None, "") for n in range(1, 13)]
    save_ledger(ledger_df(spark, [*rows, ("x", "soon", "income", "Gift", 1.0, None, "")]), f"{out_dir}/first")
    store.begin(spark, f"{out_dir}/store", f"{out_dir}/first")
    root = f"{out_dir}/store"

    def months(report):
        return sorted(f.split("month_start=")[1][:7] for f in report.inputFiles())

    assert months(jobs.filter_month(spark, root, 2024, 3)) == ["2024-03"]
    assert months(jobs.monthly_report(spark, root, 2024, 12)) == ["2024-12"]
    assert months(jobs.range_report(spark, root, "2024-05-20", "2024-07-01")) == ["2024-05", "2024-06", "2024-07"]
    assert len(months(jobs.yearly_report(spark, root, 2024))) == 12
    assert jobs.filter_year(spark, root, 2023).count() == 0
    assert jobs.transaction_count(spark, root).first()[0] == 13


def test_of_two_changes_at_once_one_fails(spark, out_dir, monkeypatch):
    """The other change comes between this one's last look and its own end."""
    root = f"{out_dir}/store"
    save_ledger(ledger_df(spark, [(t, "2024-01-15", "income", "Gift", 1.0, None, "") for t in "abc"]), f"{out_dir}/first")
    store.begin(spark, root, f"{out_dir}/first")
    now = dt.datetime(2025, 1, 1)
    from sparkledger.plans import versions

    publish = versions.publish

    def overtaken(*args):
        monkeypatch.undo()
        store.change(spark, root, removals=removals_df(spark, [("a", now)]))
        return publish(*args)

    monkeypatch.setattr(versions, "publish", overtaken)
    with pytest.raises(RuntimeError, match="run this change again"):
        store.change(spark, root, removals=removals_df(spark, [("b", now)]))
    assert sorted(r.transaction_id for r in store.current_ledger(spark, root).collect()) == ["b", "c"]
    store.change(spark, root, removals=removals_df(spark, [("b", now)]))
    assert [r.transaction_id for r in store.current_ledger(spark, root).collect()] == ["c"]


def test_labels_of_charts_and_listings(spark):
    rows = spark.createDataFrame([(1234.5, ""), (-0.4, None), (-99.6, " x")], "a double, d string")
    found = rows.select(whole_dollar_label("a"), description_label("d")).collect()
    assert [tuple(r) for r in found] == [("$1,234", "-"), ("$0", "-"), ("-$100", " x")]
