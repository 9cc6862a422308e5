"""Every query with reference SQL returns what the SQL returns.

Each job runs on Spark over a table set, and the same tables are queried
with the reference SQL in DuckDB.  Rows are compared as multisets; where the
query defines an order, the order is compared too.
"""

from __future__ import annotations

import duckdb
import pytest

from helpers import as_rows, same_rows
from sparkledger import jobs
from sparkledger.reference_sql import reference_sql

SQL = reference_sql()

# Queries whose output order is part of their definition (a total order).
ORDERED = {
    "list_transactions",
    "search_transactions",
    "recent_transactions",
    "spending_timeline",
    "statement_lines",
    "expenses_by_category",
    "top_expense_categories",
    "category_breakdown",
    "category_comparison",
    "custom_category_usage",
    "monthly_category_summary",
    "monthly_breakdown",
    "monthly_trend",
    "yearly_totals",
    "balance_history",
    "monthly_reports_range",
    "overlapping_month_totals",
    "top_yearly_expenses",
    "export_all",
    "export_by_type",
    "export_by_category",
    "export_every_category",
    "export_date_range",
    "export_monthly_summary",
    "export_json_records",
    "category_filter_options",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, data_root):
    folder = data_root / request.param
    con = duckdb.connect()
    for t in ("ledger", "entries", "removals", "booked"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / t}.parquet')")
    yield str(folder), con
    con.close()


def test_every_reference_names_a_job():
    assert SQL, "no reference SQL found"
    for name in SQL:
        assert callable(getattr(jobs, name, None)), name


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, table_set, name):
    folder, con = table_set
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    rel = con.sql(SQL[name])
    want = rel.fetchall()
    assert df.columns == rel.columns
    assert len(got) == len(want)
    assert same_rows(got, want)
    if name in ORDERED:
        assert as_rows(got) == as_rows(want)
