"""The physical plans have the shape the library promises.

These run each job on the sf0.01 tables and inspect Spark's executed plan.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from helpers import ledger_df
from sparkledger import jobs
from sparkledger.operators import quality

READ_ONLY_JOBS = [
    "load_ledger", "filter_date_range", "filter_month", "filter_year", "filter_transactions",
    "list_transactions", "search_transactions", "recent_transactions", "recent_in_category",
    "spending_timeline", "statement_lines", "transaction_count", "period_totals", "balance",
    "dashboard_stats", "savings_overview", "income_vs_expenses", "expenses_by_category",
    "top_expense_categories", "category_breakdown", "category_comparison", "category_stats",
    "category_share", "custom_category_usage", "used_categories", "category_filter_options",
    "monthly_category_summary", "monthly_breakdown", "monthly_trend", "yearly_totals",
    "overlapping_month_totals", "top_yearly_expenses", "duplicate_transactions",
    "ledger_quality_audit", "monthly_report", "monthly_reports_all", "yearly_report",
    "yearly_reports_all", "category_report", "category_reports_all", "range_report",
    "report_documents", "dashboard_refresh", "visualizations_refresh", "coerce_entries",
    "validate_entries", "stamp_entries", "flag_custom_categories", "rejection_summary",
    "delete_outcomes",
]

SINGLE_SCAN = [
    "monthly_report", "monthly_reports_all", "yearly_report", "yearly_reports_all",
    "range_report", "visualizations_refresh", "category_share", "category_breakdown",
    "monthly_trend", "top_yearly_expenses", "overlapping_month_totals", "dashboard_stats",
    "report_documents",
]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, folder, name):
    plan = executed_plan(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", SINGLE_SCAN)
def test_report_scans_ledger_once(spark, folder, name):
    plan = executed_plan(getattr(jobs, name)(spark, folder))
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_limit_is_distributed_top_k(spark, folder):
    plan = executed_plan(jobs.list_transactions(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_per_category_top_k_limits_before_shuffle(spark, folder):
    plan = executed_plan(jobs.recent_in_category(spark, folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_filter_reaches_the_scan(spark, folder):
    df = jobs.filter_month(spark, folder, 2024, 3)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", formatted_plan(df)).group(1)
    assert "StringStartsWith(date,2024-03-)" in pushed
    assert "GreaterThanOrEqual(date,2024)" in pushed


def test_only_needed_columns_are_read(spark, folder):
    plan = formatted_plan(jobs.balance(spark, folder))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"type", "amount"}


def test_aggregations_combine_before_the_shuffle(spark, folder):
    plan = executed_plan(jobs.category_comparison(spark, folder))
    assert "partial_sum" in plan


def test_duplicate_search_shuffles_hashes_first(spark, folder):
    plan = executed_plan(jobs.duplicate_transactions(spark, folder))
    assert "xxhash64(transaction_id" in plan
    assert re.search(r"FileScan parquet \[transaction_id#\d+\]", plan)


def test_rows_of_single_ids_are_dropped_where_they_are_read(spark):
    rows = [(i, "2024-01-01", "expense", "Travel", 1.0, "", "") for i in ("a", "a", "b", "c")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for check in (quality.duplicate_transactions, quality.ledger_quality_audit):
            assert "SortMergeJoin" not in executed_plan(check(ledger_df(spark, rows)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
