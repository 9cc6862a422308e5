"""Known answers on a small ledger and on a ledger of boundary dates."""

from __future__ import annotations

import pytest

from helpers import boundary_ledger, sample_ledger
from sparkledger.operators import metrics, selection


@pytest.fixture(scope="module")
def sample(spark):
    return sample_ledger(spark)


@pytest.fixture(scope="module")
def boundary(spark):
    return boundary_ledger(spark)


def test_year_totals_and_rate(sample):
    row = metrics.period_totals(sample, 2023).first()
    assert (row.total_income, row.total_expenses, row.net_savings) == (4350, 1780, 2570)
    rate = metrics.yearly_totals(sample).first().savings_rate
    assert round(rate, 1) == 59.1


def test_expenses_by_category_order(sample):
    got = [(r.category, r.total) for r in metrics.expenses_by_category(sample).collect()]
    assert got == [
        ("Travel", 800),
        ("Education", 320),
        ("Groceries", 240),
        ("Healthcare", 210),
        ("Pets & Garden", 210),
    ]


def test_top_four_breaks_ties_by_name(sample):
    got = [r.category for r in metrics.top_expense_categories(sample, 4).collect()]
    assert got == ["Travel", "Education", "Groceries", "Healthcare"]


def test_income_side_of_comparison(sample):
    got = {
        (r.category, r.total)
        for r in metrics.category_comparison(sample).collect()
        if r.type == "income"
    }
    assert got == {("Business", 4200), ("Gift", 150)}


def test_category_statistics(sample):
    row = metrics.category_stats(sample).where("category = 'Groceries'").first()
    assert row.transaction_count == 3
    assert row.total_amount == 240
    assert row.average_amount == 80
    assert (row.max_amount, row.min_amount) == (90, 64.5)


def test_row_counts_of_listings(sample):
    assert metrics.used_categories(sample).count() == 7
    assert metrics.monthly_breakdown(sample, 2023).count() == 3
    assert metrics.monthly_trend(sample, 2023).count() == 12


def test_list_newest_business_day_first(sample):
    ids = [r.transaction_id for r in selection.list_transactions(sample, limit=5).collect()]
    assert ids == ["s11", "s10", "s09", "s08", "s07"]


def test_recent_by_entry_time(sample):
    ids = [r.id for r in selection.recent_transactions(sample).collect()]
    assert ids == [f"s{n:02d}" for n in range(11, 1, -1)]


@pytest.mark.parametrize(
    "keyword, count",
    [("Market", 3), ("market", 0), ("invoices", 2), ("Gro", 3), (",", 4), ("%", 0), ("", 11)],
)
def test_search_counts(sample, keyword, count):
    assert selection.search_transactions(sample, keyword).count() == count


def test_calendar_months_at_boundaries(boundary):
    got = {
        r.month: (r.income, r.expenses) for r in metrics.monthly_breakdown(boundary, 2025).collect()
    }
    assert got == {1: (1000, 100), 2: (0, 40), 4: (50, 80)}
    year = metrics.period_totals(boundary, 2025).first()
    assert (year.total_income, year.total_expenses) == (1050, 220)


def test_overlapping_months_take_next_first_day(boundary):
    got = {
        r.month: (r.income, r.expenses)
        for r in metrics.overlapping_month_totals(boundary, 2025).collect()
    }
    assert got == {1: (1000, 140), 2: (0, 40), 3: (50, 0), 4: (50, 80), 12: (0, 7)}


def test_category_stats_ignore_type(boundary):
    row = metrics.category_stats(boundary).where("category = 'Gift'").first()
    assert (row.transaction_count, row.total_amount, row.average_amount) == (2, 130, 65)


def test_trend_zero_fills_and_empty_year(boundary):
    trend = metrics.monthly_trend(boundary, 2025).collect()
    assert [r.month for r in trend] == list(range(1, 13))
    assert trend[2].month_name == "Mar" and trend[2].income == 0
    assert metrics.monthly_trend(boundary, 2019).count() == 0


def test_empty_screens(sample):
    from sparkledger.plans import pages

    empty = sample.limit(0)
    vis = pages.visualizations_refresh(empty, 2025).collect()
    assert [(r.section, r.income, r.expenses, r.net, r.savings_rate) for r in vis] == [
        ("totals", 0, 0, 0, 0)
    ]
    dash = pages.dashboard_refresh(empty).collect()
    assert [(r.section, r.total_income, r.transaction_count) for r in dash] == [("stats", 0, 0)]


def test_screens_on_sample(sample):
    from sparkledger.plans import pages

    vis = pages.visualizations_refresh(sample, 2023).collect()
    top5 = [r.category for r in sorted((r for r in vis if r.section == "top5"), key=lambda r: r.rank)]
    assert top5 == ["Travel", "Education", "Groceries", "Healthcare", "Pets & Garden"]
    assert sorted(r.month for r in vis if r.section == "months") == [4, 5, 6]
    dash = pages.dashboard_refresh(sample).collect()
    stats = [r for r in dash if r.section == "stats"][0]
    assert (stats.total_income, stats.total_expenses, stats.transaction_count) == (4350, 1780, 11)
    assert [r.id for r in sorted((r for r in dash if r.section == "recent"), key=lambda r: r.rank)][:2] == [
        "s11",
        "s10",
    ]


def test_filter_options_add_unused_standard_names(sample):
    names = [r.category for r in metrics.category_filter_options(sample).collect()]
    assert names == sorted(names)
    assert "Business" in names and "Other Expenses" in names  # standard, not in the sample
    assert len(names) == len(set(names)) == 17  # 16 standard names and one more


def test_categories_are_exact_text(spark):
    from helpers import ledger_df

    # Made-up rows: one accent composed, one decomposed, one padded, one cased.
    rows = [
        (f"u{n}", "2025-01-01", "expense", c, 1.0, None, "2025-01-01 00:00:00")
        for n, c in enumerate(["Café", "Café", " Groceries", "groceries", "Groceries"])
    ]
    ledger = ledger_df(spark, rows)
    assert metrics.used_categories(ledger).count() == 5
    custom = {r.category for r in metrics.custom_category_usage(ledger).collect()}
    assert custom == {"Café", "Café", " Groceries", "groceries"}


def test_balance_and_savings(sample):
    assert metrics.balance(sample).first().balance == 2570
    row = metrics.savings_overview(sample).first()
    assert (row.total_income, row.total_expenses, row.net_savings) == (4350, 1780, 2570)
    assert round(row.savings_rate, 2) == 59.08


def test_share_of_all_time_expenses(sample):
    rows = {r.category: r for r in metrics.category_share(sample).collect() if r.type == "expense"}
    assert round(rows["Travel"].pct_of_total, 2) == 44.94
    assert "44.9%" in tuple(rows["Travel"])


def test_selections_by_period_and_kind(sample):
    def ids(rows):
        return sorted(r.transaction_id for r in rows.collect())

    assert ids(selection.filter_date_range(sample, "2023-04-28", "2023-05-11")) == ["s04", "s05", "s06"]
    assert ids(selection.filter_transactions(sample, "expense", "Travel")) == ["s04", "s11"]
    assert len(ids(selection.filter_year(sample, 2023))) == 11
    assert ids(selection.filter_year(sample, 2024)) == []


def test_a_range_may_end_in_the_last_year(sample):
    assert selection.filter_date_range(sample, "2023-06-01", "9999-12-31").count() == 4


def test_balance_after_each_day(boundary):
    got = [(str(r.day), r.income, r.expenses, r.balance) for r in metrics.balance_history(boundary).collect()]
    assert got[:3] == [
        ("2024-12-31", 0, 10, -10),
        ("2025-01-01", 1000, 0, 990),
        ("2025-01-31", 0, 100, 890),
    ]
    assert got[-1] == ("2026-01-01", 0, 7, 813)


def test_every_amount_counts(spark):
    from helpers import ledger_df

    # Made-up amounts that no money column should hold, but a sum must not lose.
    rows = [
        (f"x{n}", "2024-01-01", "income", "Gift", a, None, "2024-01-01 00:00:00")
        for n, a in enumerate([1e25, 5.0, 0.0000001])
    ]
    assert metrics.balance(ledger_df(spark, rows)).first().balance == 1e25
    assert metrics.balance(ledger_df(spark, rows[1:])).first().balance == 5.0000001
