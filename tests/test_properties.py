"""Properties that hold for any ledger, checked on generated ones.

Generated rows mix valid, unpadded and impossible dates, odd types and
repeated rows; all of it is made up for the test.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import ledger_df
from sparkledger.operators import metrics
from sparkledger.schema import LEDGER_COLUMNS

DATES = st.one_of(
    st.dates(min_value=__import__("datetime").date(2023, 11, 1), max_value=__import__("datetime").date(2025, 2, 28)).map(
        lambda d: d.isoformat()
    ),
    st.sampled_from(["2024-3-1", "2024-12-1", "2023-04-31", "2024/03/07", "2025-1-1"]),
)
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", "e", "f"]),
        DATES,
        st.sampled_from(["income", "expense", "expense", "Expense", "refund"]),
        st.sampled_from(["Food & Dining", "Salary", "Gift", " Gift", "Pets"]),
        st.integers(min_value=1, max_value=2_000_000).map(lambda c: c / 1000),
        st.sampled_from([None, "", "lunch"]),
        st.sampled_from(["2025-01-01 10:00:00", "2025-01-02 11:00:00"]),
    ),
    min_size=0,
    max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def close(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(rows=ROWS)
def test_months_add_up_to_the_year(spark, rows):
    ledger = ledger_df(spark, rows)
    months = metrics.monthly_breakdown(ledger, 2024).collect()
    year = metrics.period_totals(ledger, 2024).first()
    assert close(sum(m.income for m in months), year.total_income)
    assert close(sum(m.expenses for m in months), year.total_expenses)


@SETTINGS
@given(rows=ROWS)
def test_years_add_up_to_all_dated_rows(spark, rows):
    ledger = ledger_df(spark, rows)
    years = metrics.yearly_totals(ledger).collect()
    dated = metrics.dated_rows(ledger)
    total = metrics.dashboard_stats(dated.select(*LEDGER_COLUMNS)).first()
    assert close(sum(y.total_income for y in years), total.total_income)
    assert close(sum(y.total_expenses for y in years), total.total_expenses)


@SETTINGS
@given(rows=ROWS)
def test_shares_add_up_to_a_hundred(spark, rows):
    shares = metrics.category_share(ledger_df(spark, rows)).collect()
    for type_ in ("income", "expense"):
        part = [s.pct_of_total for s in shares if s.type == type_]
        if part:
            assert close(sum(part), 100.0)


@SETTINGS
@given(rows=ROWS)
def test_overlapping_months_count_first_days_twice(spark, rows):
    ledger = ledger_df(spark, rows)
    calendar = metrics.dated_rows(ledger).where("year = 2024")
    firsts = metrics.dated_rows(ledger).where(
        "(year = 2024 and month > 1 and dayofmonth(day) = 1) or (year = 2025 and month = 1 and dayofmonth(day) = 1)"
    )
    overlapping = metrics.overlapping_month_totals(ledger, 2024).collect()
    assert sum(m.transaction_count for m in overlapping) == calendar.count() + firsts.count()
