"""Bringing older ledgers into order: typed storage and one spelling per category."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.functions.dates import business_day, entry_time
from sparkledger.functions.money import money_sum, parse_amount
from sparkledger.functions.text import single_spaced, strip_space
from sparkledger.schema import EXPENSE_CATEGORIES, INCOME_CATEGORIES, LEDGER_COLUMNS, TRANSACTION_TYPES


def checked_rows(ledger: DataFrame) -> DataFrame:
    """Each stored row with its ``typed`` form and, if it breaks an entry rule, a ``reject_reason``."""
    typed = F.struct(
        "transaction_id",
        business_day("date").alias("date"),
        strip_space("type").alias("type"),
        strip_space("category").alias("category"),
        parse_amount(F.col("amount").cast("string")).alias("amount"),
        F.coalesce("description", F.lit("")).alias("description"),
        entry_time("created_at").alias("created_at"),
    )
    t = F.col("typed")
    reason = (
        F.when(~F.coalesce(t["type"].isin(*TRANSACTION_TYPES), F.lit(False)), "invalid_type")
        .when(~F.coalesce(t["amount"] > 0, F.lit(False)), "invalid_amount")
        .when(F.coalesce(t["category"], F.lit("")) == "", "missing_category")
        .when(t["date"].isNull(), "invalid_date")
        .when(t["created_at"].isNull(), "invalid_time")
    )
    return ledger.select(*LEDGER_COLUMNS, typed.alias("typed")).withColumn("reject_reason", reason)


def migrate(ledger: DataFrame, dest: str, quarantine_dest: str) -> DataFrame:
    """Writes valid rows typed to ``dest`` and the others, as stored, to ``quarantine_dest``.

    Rows equal in every stored column are written once.  Both places must be new.
    """
    rows = checked_rows(ledger)
    refused = rows.where("reject_reason IS NOT NULL").select(*LEDGER_COLUMNS, "reject_reason")
    refused.distinct().write.parquet(quarantine_dest)
    valid = rows.where("reject_reason IS NULL").select(*LEDGER_COLUMNS).distinct()
    checked_rows(valid).select("typed.*").write.parquet(dest)
    return ledger.sparkSession.read.parquet(dest)


@F.pandas_udf(T.StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def spelling_key(name: Column | str) -> Column:
    """What alike category names have in common: case, spacing and ``&`` don't count."""
    plain = F.regexp_replace(name, "(?i)&amp;", "&")
    return single_spaced(_composed(F.lower(F.replace(plain, F.lit("&"), F.lit(" and ")))))


def preferred_names(ledger: DataFrame) -> DataFrame:
    """``category, preferred, row_count, total`` of every category with a better spelling.

    The standard spelling is preferred, or else the one with most rows.
    """
    used = ledger.groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"), money_sum("amount").alias("total")
    )
    used = used.withColumn("key", spelling_key("category"))
    standard = ledger.sparkSession.createDataFrame(
        [(name,) for name in EXPENSE_CATEGORIES + INCOME_CATEGORIES], "category string"
    )
    names = used.select("key", F.struct(F.lit(1).alias("rank"), -F.col("row_count"), "category").alias("name"))
    standard = standard.select(
        spelling_key("category").alias("key"), F.struct(F.lit(0), F.lit(0).cast("long"), "category").alias("name")
    )
    best = names.union(standard).groupBy("key").agg(F.min("name").getField("category").alias("preferred"))
    return used.join(best, "key").where("category <> preferred").select("category", "preferred", "row_count", "total")


def with_preferred_names(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """The ledger with every category in ``names`` replaced by its preferred spelling."""
    renamed = ledger.join(names.select("category", "preferred"), "category", "left")
    return renamed.withColumn("category", F.coalesce("preferred", "category")).select(*ledger.columns)
