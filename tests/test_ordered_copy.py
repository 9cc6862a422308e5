"""Files of the ordered copy that each kind of filter can skip."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from helpers import ledger_df, same_rows
from sparkledger import jobs
from sparkledger.plans.ordered_copy import save_ordered, with_position


def opened(folder: str, column: str, low, high) -> float:
    """The share of files whose smallest and largest values leave room for ``low`` to ``high``."""
    files = [pq.ParquetFile(f) for f in Path(folder).glob("*.parquet")]
    assert len(files) > 100
    found = 0
    for f in files:
        place = f.schema_arrow.names.index(column)
        kept = [f.metadata.row_group(k).column(place).statistics for k in range(f.num_row_groups)]
        found += any(s.min <= high and s.max >= low for s in kept)
    return found / len(files)


def test_each_filter_skips_files(spark, data_root, out_dir):
    ledger = jobs.stored_ledger(spark, str(data_root / "sf0.01"))
    save_ordered(ledger, f"{out_dir}/ordered", rows_per_file=100)
    assert same_rows(spark.read.parquet(f"{out_dir}/ordered").collect(), ledger.collect())
    assert opened(f"{out_dir}/ordered", "date", "2023-03-01", "2023-03-31") < 1 / 3
    assert opened(f"{out_dir}/ordered", "category", "Healthcare", "Healthcare") < 1 / 3
    assert opened(f"{out_dir}/ordered", "amount", 900.0, 1000.0) < 1 / 3


def test_odd_rows_are_kept(spark, out_dir):
    rows = [("a", None, None, None, None, None, None), ("b", "soon", "income", "", float("nan"), "", ""), ("b", "2024-1-1", "x", "é", -1.0, "", "")]
    save_ordered(ledger_df(spark, rows), f"{out_dir}/odd")
    assert same_rows(spark.read.parquet(f"{out_dir}/odd").collect(), rows)
    save_ordered(ledger_df(spark, rows[:1]), f"{out_dir}/nulls")
    assert spark.read.parquet(f"{out_dir}/nulls").count() == 1
    save_ordered(ledger_df(spark, []), f"{out_dir}/empty")
    assert spark.read.schema("amount double").parquet(f"{out_dir}/empty").count() == 0


def test_each_date_is_read_once(spark):
    placed = with_position(ledger_df(spark, [("a", "2024-01-01", "expense", "Travel", 1.0, "", "")]))
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unix_date(") == 1
    assert "lambda" not in plan


def test_positions_follow_the_values(spark):
    rows = [(str(n), f"2024-01-{n:02d}", "expense", "Travel", float(n), "", "") for n in range(1, 29)]
    placed = with_position(ledger_df(spark, rows)).orderBy("date").collect()
    positions = [r.position for r in placed]
    assert positions == sorted(set(positions))
