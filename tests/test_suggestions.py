"""Category suggestions: accuracy on tables of entries, and odd descriptions."""

from __future__ import annotations

import pytest

from helpers import entries_df, ledger_df
from sparkledger import jobs
from sparkledger.operators.suggestions import suggest_categories
from sparkledger.schema import EXPENSE_CATEGORIES, INCOME_CATEGORIES


def entry(k, type_, category, description):
    return (k, None, "web", type_, category, "1", description, None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_most_entries_are_given_their_own_category(spark, data_root, tables):
    folder = str(data_root / tables)
    names = {"expense": EXPENSE_CATEGORIES, "income": INCOME_CATEGORIES}
    own = {r.entry_id: (r.category or "").strip() for r in jobs.coerce_entries(spark, folder).collect()}
    found = jobs.suggest_categories(spark, folder).collect()
    assert len({r.entry_id for r in found}) == len(found)
    assert all(r.suggested_category in [None, *names[r.type]] for r in found)
    known = [r for r in found if r.suggested_category and own[r.entry_id] in names[r.type]]
    assert sum(r.suggested_category == own[r.entry_id] for r in known) >= 0.9 * len(known) > 0


def test_words_decide_and_an_entrys_own_category_does_not(spark):
    rows = [
        ("1", "expense", "Travel", "Night train"), ("2", "expense", "Travel", "Train ticket #12"),
        ("3", "expense", " Groceries ", "Market"), ("4", "income", "Gift", "Train set"), ("5", "expense", "Groceries", None),
        ("6", "expense", "Trains", "train"), ("7", "refund", "Travel", "Market"),
    ]
    ledger = ledger_df(spark, [(i, "2024-01-01", t, c, 1.0, d, "2024-01-01 00:00:00") for i, t, c, d in rows])
    entries = entries_df(spark, [
        entry(1, " expense", None, "TRAIN, again"), entry(1, " expense", None, "TRAIN, again"),
        entry(2, "expense", "Travel", "the market"), entry(3, "income", " ", "train"),
        entry(4, "expense", "Travel", "  "), entry(5, "expense", "Travel", None), entry(6, "expense", "x", "#99"),
        entry(7, "Expense", "Travel", "train"), entry(8, None, "Travel", "train"), entry(9, "expense", "x", "market " * 50_000),
    ])
    got = {r.entry_id: tuple(r)[1:] for r in suggest_categories(ledger, entries).collect()}
    assert got == {
        1: ("expense", True, "Travel"), 2: ("expense", False, "Groceries"), 3: ("income", True, "Gift"),
        4: ("expense", False, None), 5: ("expense", False, None), 6: ("expense", False, "Travel"),
        9: ("expense", False, "Groceries"),
    }
    untaught = {r.entry_id: r.suggested_category for r in suggest_categories(ledger.limit(0), entries).collect()}
    assert untaught == {1: "Food & Dining", 2: "Food & Dining", 3: "Salary", 4: None, 5: None, 6: "Food & Dining", 9: "Food & Dining"}
    assert suggest_categories(ledger, entries.limit(0)).count() == 0
