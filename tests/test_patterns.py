"""Transfers, recurring payments and typical amounts, against plain Python."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import random

import pytest

from helpers import ledger_df
from sparkledger import jobs
from sparkledger.operators.patterns import match_transfers, recurring_payments

START = dt.date(2024, 1, 1)


def row(name, day, type_="expense", amount=10.0, description="Rent", category="Travel"):
    return (name, str(START + dt.timedelta(day)), type_, category, amount, description, "2024-01-01 00:00:00")


@pytest.mark.parametrize("seed", range(3))
def test_transfers_are_those_found_one_by_one(spark, seed):
    """Few amounts and days, so that many rows compete for each partner."""
    rng = random.Random(seed)
    rows = [
        row(f"t{rng.random():.12f}", rng.randrange(40), rng.choice(["income", "expense"]), rng.choice([5.0, 7.5, 20.0]))
        for _ in range(240)
    ]
    spent, earned = ([r for r in rows if r[2] == t] for t in ("expense", "income"))
    candidates = sorted(
        (abs(dt.date.fromisoformat(e[1]) - dt.date.fromisoformat(i[1])).days, e[0], i[0])
        for e in spent for i in earned if e[4] == i[4]
    )
    want, used = set(), set()
    for apart, expense, income in candidates:
        if apart <= 3 and not {expense, income} & used:
            want.add((expense, income, apart))
            used |= {expense, income}
    # A stored copy changes nothing; an id with two different rows takes no part.
    extra = [rows[0], row("twice", 3), row("twice", 4), row("day", 0)[:1] + ("soon",) + row("day", 0, "income")[2:]]
    found = match_transfers(ledger_df(spark, rows + extra)).collect()
    assert {(r.expense_id, r.income_id, r.days_apart) for r in found} == want and len(found) == len(want)


def test_a_series_survives_a_missed_and_a_shifted_payment(spark):
    weekly = [row(f"w{k}", day) for k, day in enumerate((0, 7, 16, 21, 35))]
    monthly = [row(f"m{k}", day, description="Gym", amount=30.0) for k, day in enumerate((0, 31, 60, 120))]
    others = [row("a", 1, description=" "), row("b", 8, description=" "), row("c", 15, description=" "), row("d", 50)]
    found = recurring_payments(ledger_df(spark, weekly + monthly + others + weekly[:1])).collect()
    assert {(r.description, r.rhythm, r.payment_count, r.missed_count, r.average_amount) for r in found} == {
        ("Rent", "weekly", 6, 2, 10.0), ("Gym", "monthly", 4, 1, 30.0),
    }


@pytest.mark.parametrize("period", [((2024, 7), (2025, 6)), ((2023, 2), (2023, 2))])
def test_typical_amounts_come_from_stored_months(spark, data_root, out_dir, period):
    data = str(data_root / "sf0.001")
    jobs.typical_amounts(spark, data, out_dir=out_dir)
    amounts = collections.defaultdict(list)
    for r in jobs.load_ledger(spark, data).where("day IS NOT NULL AND type IN ('income', 'expense')").collect():
        if period[0] <= (r.day.year, r.day.month) <= period[1]:
            amounts[r.type, r.category].append(r.amount)
    # The second question is answered without the ledger.
    found = jobs.typical_amounts(spark, f"{out_dir}/nothing", *period, out_dir=out_dir).collect()
    assert {(r.type, r.category): r.transaction_count for r in found} == {k: len(v) for k, v in amounts.items()}
    for r in found:
        values = sorted(amounts[r.type, r.category])
        for share, figure in ((0.25, r.lower_quartile), (0.5, r.median), (0.75, r.upper_quartile)):
            assert figure in values
            assert bisect.bisect_left(values, figure) / len(values) <= share + 0.01
            assert bisect.bisect_right(values, figure) / len(values) >= share - 0.01
