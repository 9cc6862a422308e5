"""Checks of the stored ledger against its own conventions.

Rows are never edited in place, but the same transaction can be stored
twice, dates can be unreadable and types can stray.  These operators count
such rows without changing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.dates import business_day
from sparkledger.schema import LEDGER_COLUMNS, TRANSACTION_TYPES
from sparkledger.sources.catalog import is_standard

_PADDED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


#: Hashes of repeated ids are cut to so many values, which bounds what every task is sent.
ID_BUCKETS = 1 << 22


def repeated_id_rows(ledger: DataFrame) -> DataFrame:
    """The rows whose transaction id may be stored more than once.

    First pass: count rows per 64-bit hash of the id, with map-side
    combining, so the shuffle carries eight-byte hashes and counts instead
    of 36-character ids.  Second pass: keep the rows in a bucket with a
    repeated hash.  The buckets are few enough to be sent to every task, so
    the other rows are dropped where they are read, whatever the ledger's size.
    Sharing a bucket only adds candidates; callers group by the exact id.
    """
    id_hash = F.xxhash64("transaction_id")
    hot = (
        ledger.groupBy(id_hash.alias("id_hash"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.pmod("id_hash", F.lit(ID_BUCKETS)).alias("id_bucket"))
        .distinct()
    )
    placed = ledger.withColumn("id_bucket", F.pmod(id_hash, F.lit(ID_BUCKETS)))
    return placed.join(F.broadcast(hot), "id_bucket", "left_semi").drop("id_bucket")


def repeated_ids(ledger: DataFrame) -> DataFrame:
    """Ids stored in more than one row: ``row_count``, and ``versions``, how many of the rows differ.

    Equal rows are counted first, so that an id with very many copies doesn't burden one task.
    """
    versions = repeated_id_rows(ledger).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") > 1)
    )


def duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Ids stored more than once, and whether all their copies are identical (nulls compare equal)."""
    return repeated_ids(ledger).select(
        "transaction_id", "row_count", (F.col("versions") == 1).alias("identical")
    )


def _not_positive() -> F.Column:
    a = F.col("amount")
    non_finite = F.isnan(a) | (F.abs(a) == F.lit(float("inf")))
    return F.coalesce(non_finite | (a <= 0), F.lit(False))


def _sub_cent() -> F.Column:
    a = F.col("amount")
    finite = ~(F.isnan(a) | (F.abs(a) == F.lit(float("inf"))))
    return F.coalesce(finite & (a > 0) & (a != F.round(a, 2)), F.lit(False))


def ledger_quality_audit(ledger: DataFrame) -> DataFrame:
    """Ten named counts of rows that break the ledger's conventions.

    Eight checks are conditional counts in one pass; the two repeat checks
    come from the rows of repeated ids.
    """
    day = business_day("date")
    known = F.col("type").isin(*TRANSACTION_TYPES)

    def count_if(cond: F.Column) -> F.Column:
        return F.count(F.when(F.coalesce(cond, F.lit(False)), F.lit(1)))

    single = ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(day.isNull()).alias("no_day"),
        count_if(day.isNotNull() & ~F.col("date").rlike(_PADDED_DAY)).alias("unpadded_date"),
        count_if(~known | F.col("type").isNull()).alias("other_type"),
        count_if(known & ~is_standard("type", "category")).alias("non_standard_category"),
        count_if(F.col("description").isNull() | (F.col("description") == "")).alias(
            "empty_description"
        ),
        count_if(_not_positive()).alias("not_positive"),
        count_if(_sub_cent()).alias("sub_cent"),
    )

    repeated = repeated_ids(ledger).agg(
        F.sum(F.col("row_count") - F.col("versions")).alias("repeated_rows"),
        F.sum(F.col("row_count") - 1).alias("repeated_ids"),
    )

    def as_checks(figures: DataFrame, names: list[str]) -> DataFrame:
        pairs = F.array(
            *[
                F.struct(
                    F.lit(n).alias("check_name"),
                    F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("row_count"),
                )
                for n in names
            ]
        )
        return figures.select(F.inline(pairs))

    per_row = as_checks(
        single,
        [
            "rows",
            "no_day",
            "unpadded_date",
            "other_type",
            "non_standard_category",
            "empty_description",
            "not_positive",
            "sub_cent",
        ],
    )
    return per_row.unionByName(as_checks(repeated, ["repeated_rows", "repeated_ids"]))
