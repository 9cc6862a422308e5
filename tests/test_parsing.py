"""Column parsers agree with plain-Python statements of the same rules.

Texts are generated from pieces that real submissions contain (digits,
signs, separators, words, Unicode spaces and digits); they are made up for
the test.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkledger.functions.dates import business_day, strict_iso_day
from sparkledger.functions.money import parse_amount
from sparkledger.functions.text import blank_to_null

NUMERAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
LOOSE_DAY = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
STRICT_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def python_amount(text: str | None) -> Decimal | None:
    if text is None:
        return None
    t = text.strip()
    if not t or not NUMERAL.fullmatch(t):
        return None
    try:
        cents = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return cents if abs(cents) < Decimal(10) ** 16 else None


def python_day(text: str | None, pattern: re.Pattern) -> dt.date | None:
    if text is None or not pattern.fullmatch(text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


PIECES = st.sampled_from(
    ["0", "1", "2", "5", "9", "12", "007", ".", ",", "-", "+", "e", "E", "$", " ", " ",
     "　", "\n", "\t", "１", "nan", "inf", "x", "12.345", "1e3", "99999999999999999", ""]
)
AMOUNTS = st.lists(PIECES, min_size=0, max_size=6).map("".join)
DATE_PIECES = st.sampled_from(
    ["2024", "2023", "0000", "0001", "-", "/", "1", "01", "2", "02", "29", "30", "31", "12", "13",
     "3", " ", "T10:00", "7", "002"]
)
DATES = st.lists(DATE_PIECES, min_size=1, max_size=6).map("".join)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(texts=st.lists(AMOUNTS, min_size=1, max_size=60))
def test_amounts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(blank_to_null("t"))).collect()]
    assert got == [python_amount(t) for t in texts]


@SETTINGS
@given(texts=st.lists(DATES, min_size=1, max_size=60))
def test_days_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(business_day("t"), strict_iso_day("t")).collect()
    assert [r[0] for r in rows] == [python_day(t, LOOSE_DAY) for t in texts]
    assert [r[1] for r in rows] == [python_day(t, STRICT_DAY) for t in texts]


def test_trimming_matches_python_strip(spark):
    # Every code point that Python treats as white space, around a word.
    spaces = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())
    texts = [spaces + "word" + spaces, spaces, "inner  space", "​zero-width"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(blank_to_null("t")).collect()]
    assert got == [t.strip() or None for t in texts]


def test_no_year_zero(spark):
    df = spark.createDataFrame([("0000-01-01",), ("0001-01-01",)], "t string")
    assert [r[0] for r in df.select(business_day(F.col("t"))).collect()] == [None, dt.date(1, 1, 1)]
