"""Moving older ledgers into typed storage and uniting spellings of categories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import ledger_df
from sparkledger.plans import migration

TIME = "2024-03-01 10:00:00"


def test_migrated_and_refused_rows(spark, out_dir):
    good = ("a", "2024-3-7", " income ", " Gift ", 2.675, None, TIME)
    rows = [
        good,
        good,
        ("a", "2024-03-07", "expense", "Gift", 1e15, "x ", TIME),
        ("b", "2024-03-07", "Income", "", -1.0, None, TIME),
        ("c", "2024-03-07", "income", "", 0.004, None, TIME),
        ("d", "2024-03-07", "income", "Gift", float("nan"), None, TIME),
        ("e", "2024-03-07", "income", "Gift", 1e16, None, TIME),
        ("f", "soon", "income", "　", 1.0, None, TIME),
        ("g", "2023-02-29", "income", "Gift", 1.0, None, "now"),
        ("h", "2024-02-29", "income", "Gift", 1.0, None, "2024-02-30 10:00:00"),
    ]
    moved = migration.migrate(ledger_df(spark, rows), f"{out_dir}/typed", f"{out_dir}/refused")
    day, time = dt.date(2024, 3, 7), dt.datetime(2024, 3, 1, 10)
    assert sorted(tuple(r) for r in moved.collect()) == [
        ("a", day, "expense", "Gift", Decimal("1000000000000000.00"), "x ", time),
        ("a", day, "income", "Gift", Decimal("2.68"), "", time),
    ]
    refused = spark.read.parquet(f"{out_dir}/refused").collect()
    assert {r.transaction_id: r.reject_reason for r in refused} == {
        "b": "invalid_type",
        "c": "invalid_amount",
        "d": "invalid_amount",
        "e": "invalid_amount",
        "f": "missing_category",
        "g": "invalid_date",
        "h": "invalid_time",
    }


def test_spellings_are_united(spark):
    names = [
        "food &AMP; dining", "Food and  Dining", "Food & Dining",
        "Café", "Café", "Café", "Cafe",
        "pets", "Pets", " gift ", "Other",
    ]
    rows = [(str(n), "2024-03-01", "income", name, 1.5, None, TIME) for n, name in enumerate(names)]
    ledger = ledger_df(spark, rows)
    found = migration.preferred_names(ledger)
    assert {tuple(r) for r in found.collect()} == {
        ("food &AMP; dining", "Food & Dining", 1, 1.5),
        ("Food and  Dining", "Food & Dining", 1, 1.5),
        ("Café", "Café", 1, 1.5),
        ("pets", "Pets", 1, 1.5),
        (" gift ", "Gift", 1, 1.5),
    }
    united = migration.with_preferred_names(ledger, found)
    assert united.columns == ledger.columns
    assert [r.category for r in united.orderBy(united.transaction_id.cast("int")).collect()] == [
        "Food & Dining", "Food & Dining", "Food & Dining",
        "Café", "Café", "Café", "Cafe",
        "Pets", "Pets", "Gift", "Other",
    ]
