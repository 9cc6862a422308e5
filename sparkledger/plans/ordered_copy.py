"""A copy of the ledger whose files suit filters on day, category and amount alike.

Rows follow a curve through the three values: each is cut into ranges that hold
about equally many rows, and the ranges' numbers are interleaved bit by bit.
Every file then spans a small part of all three, so the smallest and largest
values that Parquet keeps let any of the filters skip most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.dates import business_day
from sparkledger.schema import LEDGER_COLUMNS

#: Each value is cut into two to the power of so many ranges.
BITS = 6


def _values() -> list[Column]:
    """Day, category and amount as numbers in the same order; a category by its first six bytes."""
    first_bytes = F.rpad(F.substring(F.hex(F.col("category").cast("binary")), 1, 12), 12, "0")
    return [
        F.unix_date(business_day("date")).cast("double"),
        F.conv(first_bytes, 16, 10).cast("double"),
        F.col("amount"),
    ]


def _with_range(rows: DataFrame, value: str, cuts: list[float] | None, place: str) -> DataFrame:
    """``rows`` with ``place``, how many of the sorted ``cuts`` are below ``value``, found by halving.

    Each halving is a column of its own, so that none is computed twice.  A missing value lies before every cut.
    """
    rows = rows.withColumn(place, F.lit(0))
    for bit in reversed(range(BITS)) if cuts else ():
        below = F.element_at(F.lit(cuts), F.col(place) + 2**bit) < F.col(value)
        rows = rows.withColumn(place, F.col(place) + F.when(below, 2**bit).otherwise(0))
    return rows


def with_position(ledger: DataFrame) -> DataFrame:
    """``ledger`` with each row's ``position`` on the curve.  Takes one pass over the ledger for the ranges.

    Rows without a readable day come before all others: their date texts sort
    anywhere and would widen the range of every file they are in.
    """
    values = {f"curve_value_{k}": value for k, value in enumerate(_values())}
    placed = ledger.withColumns(values)
    shares = [k / 2**BITS for k in range(1, 2**BITS)]
    borders = placed.agg(*[F.percentile_approx(name, shares, 1000) for name in values]).first()
    bits = []
    for k, (name, cuts) in enumerate(zip(values, borders)):
        place = f"curve_place_{k}"
        placed = _with_range(placed, name, cuts, place)
        bits += [F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), 3 * bit + 2 - k) for bit in range(BITS)]
    position = F.when(F.col("curve_value_0").isNull(), -1).otherwise(reduce(Column.__add__, bits))
    return placed.select(*ledger.columns, position.alias("position"))


def save_ordered(ledger: DataFrame, dest: str, rows_per_file: int = 500_000) -> None:
    """Writes every row of ``ledger`` to ``dest``, a new folder, in the order of the curve."""
    rows = ledger.select(*LEDGER_COLUMNS)
    files = -(-rows.count() // rows_per_file) or 1
    with_position(rows).repartitionByRange(files, "position", "transaction_id").drop("position").write.parquet(dest)
