"""Values at the edges of what text and numbers can hold.  All of them are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from helpers import ledger_df
from sparkledger.functions.dates import business_day
from sparkledger.functions.money import money_label, parse_amount, percent_label
from sparkledger.operators.quality import ledger_quality_audit
from sparkledger.sources.exports import number_text


def value(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


@pytest.mark.parametrize(
    "text, want",
    [("1e-999999999", 0), ("1e-20000000", 0), ("1e999999999", None), ("0.005", 0.01), ("1e16", None), ("-3.005", -3.01)],
)
def test_numerals_with_any_exponent_are_read_at_once(spark, text, want):
    began = time.monotonic()
    got = value(spark, parse_amount(F.lit(text)))
    assert (None if got is None else float(got)) == want
    assert time.monotonic() - began < 5


@pytest.mark.parametrize("label, number, want", [
    (percent_label, 12.2500003, "12.3%"),
    (money_label, 0.0050000001, "$0.01"),
    (money_label, 22.915, "$22.92"),
    (money_label, 1e25, "$10000000000000000000000000.00"),
])
def test_labels_round_once(spark, label, number, want):
    assert value(spark, label(F.lit(number))) == want


@pytest.mark.parametrize("number", [450.0, 1e22, 1.5e-20, 0.012345678901234567, 0.1])
def test_exported_numbers_read_back(spark, number):
    assert float(value(spark, number_text(F.lit(number)))) == number


def test_a_line_break_after_a_date_is_no_day(spark):
    assert value(spark, business_day(F.lit("2024-03-02\n"))) is None


def test_fine_fractions_are_below_a_cent(spark):
    row = ("a", "2024-01-01", "income", "Gift", 0.30000000000000004, None, "2024-01-01 00:00:00")
    counts = {r.check_name: r.row_count for r in ledger_quality_audit(ledger_df(spark, [row])).collect()}
    assert counts["sub_cent"] == 1
