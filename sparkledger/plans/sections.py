"""Helpers for reports whose sections come from one grouping-sets pass.

A report with a totals section, a per-month section and a per-category
section needs three groupings of the same rows.  ``GROUPING SETS`` computes
all of them in one aggregation over one scan: each output row carries a
grouping id telling which set it belongs to, and windows partitioned by that
id then rank or share rows within a section.  The windows see aggregated
rows only (a month list, a category list), never ledger rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "_counted"


def with_neutral_row(rows: DataFrame) -> DataFrame:
    """``rows`` plus one row of nulls, so that a grand total always exists.

    A grouping-sets aggregate over no rows has no grand-total row; the
    neutral row guarantees one (its null amount adds nothing to sums).
    Real rows carry ``_counted = 1`` so that counts can leave it out.
    """
    spark = rows.sparkSession
    marked = rows.withColumn(MARK, F.lit(1))
    neutral = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in marked.schema.fields]
    )
    return marked.unionByName(neutral)


def real_rows() -> Column:
    """Counts the rows of the input, leaving the neutral row out."""
    return F.count(F.col(MARK))


def grouping_id(sets_columns: list[str], present: list[str]) -> int:
    """The ``grouping_id()`` of a grouping set, for columns in ``sets_columns`` order.

    A bit is 1 for a column that is aggregated away (absent from the set),
    most significant bit first.
    """
    gid = 0
    for name in sets_columns:
        gid = (gid << 1) | (0 if name in present else 1)
    return gid
