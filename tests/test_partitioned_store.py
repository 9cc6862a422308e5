"""Jobs give the same answers over a month-partitioned copy of the ledger."""

from __future__ import annotations

import os

import pytest

from helpers import same_rows
from sparkledger import jobs
from sparkledger.sources.ledger import read_stored, save_ledger

JOBS = [
    "filter_month",
    "filter_date_range",
    "list_transactions",
    "monthly_report",
    "yearly_report",
    "range_report",
    "visualizations_refresh",
    "category_reports_all",
    "duplicate_transactions",
    "ledger_quality_audit",
    "delete_outcomes",
    "stream_deletions",
]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    source = data_root / "odd"
    copy = tmp_path_factory.mktemp("by-month")
    save_ledger(read_stored(spark, str(source / "ledger.parquet")), str(copy / "ledger.parquet"))
    for table in ("entries", "removals"):
        os.symlink(source / f"{table}.parquet", copy / f"{table}.parquet")
    return str(source), str(copy)


@pytest.mark.parametrize("name", JOBS)
def test_same_answer_by_month(spark, folders, name):
    single, by_month = folders
    want = getattr(jobs, name)(spark, single)
    got = getattr(jobs, name)(spark, by_month)
    assert got.columns == want.columns
    assert same_rows(got.collect(), want.collect())
