"""Round trips through storage and export files."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import ledger_df, same_rows, sample_ledger
from sparkledger.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from sparkledger.sources import exports
from sparkledger.sources.ledger import load_ledger, read_stored, save_ledger
from sparkledger.operators.selection import filter_month

# Descriptions that stress the file formats; made up for the test.
AWKWARD = [
    ("a1", "2025-03-01", "expense", "Food & Dining", 450.0, None, "2025-03-01 10:00:00"),
    ("a2", "2025-03-02", "expense", "Food & Dining", 12.5, "", "2025-03-02 10:00:00"),
    ("a3", "2025-03-03", "expense", "Travel", 7.125, "  padded  ", "2025-03-03 10:00:00"),
    ("a4", "2025-3-4", "income", "Salary", 4818046.44, 'comma, "quote" and \\ slash', "2025-03-04 10:00:00"),
    ("a5", "2025-03-05", "expense", "Café ☕", 1e7, "two\nlines", "2025-03-05 10:00:00"),
    ("a6", "2023-04-31", "expense", "Travel", 0.001, "日本語のテキスト", "2025-03-06 10:00:00"),
]


@pytest.fixture(scope="module")
def awkward(spark):
    return ledger_df(spark, AWKWARD)


def test_load_missing_location_is_empty(spark, out_dir):
    df = load_ledger(spark, os.path.join(out_dir, "nothing-here"))
    assert df.count() == 0
    assert df.columns == [
        "transaction_id", "date", "day", "type", "category", "amount", "description",
        "created_at", "created_ts",
    ]


def test_load_other_failures_raise(spark, out_dir):
    bad = os.path.join(out_dir, "not-parquet")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as fh:
        fh.write("this is not parquet")
    with pytest.raises(Exception):
        load_ledger(spark, bad).collect()


def test_save_round_trip_and_partitions(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "saved")
    written = save_ledger(awkward, dest)
    assert same_rows(written.select(*LEDGER_COLUMNS).collect(), awkward.collect())
    months = {r.month_start for r in written.select("month_start").distinct().collect()}
    assert None in months  # the impossible date goes to the unknown month
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(dest, "month_start=*")))
    assert "month_start=2025-03-01" in folders


def test_save_refuses_its_own_input(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "saved")
    save_ledger(awkward, dest)
    again = read_stored(spark, dest)
    with pytest.raises(ValueError):
        save_ledger(again, dest)


def test_save_empty_ledger(spark, out_dir):
    dest = os.path.join(out_dir, "empty")
    written = save_ledger(spark.createDataFrame([], LEDGER_SCHEMA), dest)
    assert written.count() == 0
    assert os.path.exists(os.path.join(dest, "_SUCCESS"))
    assert read_stored(spark, dest).count() == 0


def test_month_filter_prunes_partitions(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "saved")
    save_ledger(awkward, dest)
    march = filter_month(read_stored(spark, dest), 2025, 3)
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert march.count() == 5


def _parts(dest):
    return sorted(glob.glob(os.path.join(dest, "part-*")))


def test_csv_export_reads_back_unchanged(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "csv")
    exports.export_all(awkward, dest)
    back = exports.read_csv_export(spark, dest, LEDGER_SCHEMA)
    expected = awkward.withColumn("description", F.coalesce("description", F.lit("")))
    got = back.withColumn("description", F.coalesce("description", F.lit("")))
    assert same_rows(got.collect(), expected.collect())
    text = "".join(open(p, encoding="utf-8").read() for p in _parts(dest))
    assert text.startswith("transaction_id,date,type,category,amount,description,created_at\n")
    assert ",450.0," in text and ",10000000.0," in text and "1.0E7" not in text
    assert '"comma, ""quote"" and \\ slash"' in text
    assert ",  padded  ," in text


def test_csv_export_order_across_parts(spark, out_dir):
    rows = [
        (f"t{n:03d}", f"2025-{1 + n % 12:02d}-{1 + n % 28:02d}", "expense", "Travel", float(n), None,
         f"2025-01-01 00:00:{n % 60:02d}")
        for n in range(200)
    ]
    ledger = ledger_df(spark, rows).repartition(7)
    dest = os.path.join(out_dir, "ordered")
    exports.export_all(ledger, dest)
    lines = []
    for p in _parts(dest):
        lines += open(p, encoding="utf-8").read().splitlines()[1:]
    dates = [line.split(",")[1] for line in lines]
    assert len(dates) == 200
    assert dates == sorted(dates, reverse=True)


def test_empty_export_writes_nothing(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "none")
    out = exports.export_by_type(awkward.where("false"), "expense", dest)
    assert out.count() == 0
    assert not os.path.exists(dest)


def test_export_refuses_unknown_type(awkward, out_dir):
    with pytest.raises(ValueError):
        exports.export_by_type(awkward, "Expense", out_dir)


def test_category_export_is_named_by_slug(spark, out_dir):
    ledger = sample_ledger(spark)
    exports.export_by_category(ledger, "Pets & Garden", out_dir)
    assert os.path.isdir(os.path.join(out_dir, "Pets_and_Garden"))


def test_every_category_export(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "cats")
    exports.export_every_category(awkward, dest)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(dest, "slug=*")))
    assert "slug=Food_and_Dining" in folders and "slug=Travel" in folders
    for folder in folders:
        for part in glob.glob(os.path.join(dest, folder, "part-*")):
            assert open(part, encoding="utf-8").readline().startswith("transaction_id,")


def test_json_export_round_trip(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "json")
    exports.export_json_records(awkward, dest)
    records = []
    for p in _parts(dest):
        records += [json.loads(line) for line in open(p, encoding="utf-8")]
    by_id = {r["id"]: r for r in records}
    assert by_id["a1"]["description"] == ""
    assert by_id["a4"]["description"] == 'comma, "quote" and \\ slash'
    assert by_id["a5"]["description"] == "two\nlines" and by_id["a5"]["category"] == "Café ☕"
    assert by_id["a4"]["amount"] == 4818046.44


def test_monthly_summary_export_file(spark, out_dir):
    from pyspark.sql import types as T

    ledger = sample_ledger(spark)
    dest = os.path.join(out_dir, "summary")
    exports.export_monthly_summary(ledger, 2023, 6, dest)
    header = open(_parts(dest)[0], encoding="utf-8").readline().strip()
    assert header == "type,category,total_amount,transaction_count,average_amount"
    schema = T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("total_amount", T.DoubleType()),
            T.StructField("transaction_count", T.LongType()),
            T.StructField("average_amount", T.DoubleType()),
        ]
    )
    back = {(r.type, r.category): r.total_amount for r in exports.read_csv_export(spark, dest, schema).collect()}
    assert back[("expense", "Travel")] == 160 and back[("income", "Business")] == 1800
    empty = os.path.join(out_dir, "empty-summary")
    assert exports.export_monthly_summary(ledger, 2019, 1, empty).count() == 0
    assert not os.path.exists(empty)


def test_date_range_export_file(spark, awkward, out_dir):
    dest = os.path.join(out_dir, "range")
    exports.export_date_range(awkward, "2025-03-01", "2025-03-04", dest)
    back = exports.read_csv_export(spark, dest, LEDGER_SCHEMA).collect()
    assert sorted(r.transaction_id for r in back) == ["a1", "a2", "a3", "a4"]
    lines = "".join(open(p, encoding="utf-8").read() for p in _parts(dest)).splitlines()
    assert lines[0].startswith("transaction_id,")
    assert [line.split(",")[0] for line in lines[1:4]] == ["a4", "a3", "a2"]
