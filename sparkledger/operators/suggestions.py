"""Suggesting categories for entries from what their descriptions say.

A naive Bayes model over the words of stored descriptions.  Words are counted
in a fixed number of hashed bins, so the model has the same size for any
ledger and can be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkledger.functions.text import blank_to_null
from sparkledger.operators.ingest import distinct_entries
from sparkledger.schema import EXPENSE, EXPENSE_CATEGORIES, INCOME, INCOME_CATEGORIES, TRANSACTION_TYPES

#: Bins that words are hashed to; at most so many model rows exist per type.
BINS = 1 << 16
#: Added to every count, so that a word unseen in a category does not rule it out.
SMOOTHING = 0.1

# The bin that every description has; its counts are the sizes of the categories.
_ANY = -1
_NAMES = {EXPENSE: EXPENSE_CATEGORIES, INCOME: INCOME_CATEGORIES}
_PLACES = range(max(map(len, _NAMES.values())))


def _bins(description: Column) -> Column:
    """The bins of the distinct words of a description, letters only, and the one that all have."""
    words = F.array_distinct(F.split(F.lower(description), r"[^\p{L}\p{M}]+"))
    hashed = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.pmod(F.xxhash64(w), F.lit(BINS)).cast("int"))
    return F.concat(F.array(F.lit(_ANY)), F.array_distinct(hashed))


def category_model(ledger: DataFrame) -> DataFrame:
    """``type, bin`` and a weight for each standard category of the type, by its place in the standard order.

    Learns from rows with a description whose category is a standard name of their type.
    """
    place = F.lit(None).cast("int")
    for type_, names in _NAMES.items():
        found = F.array_position(F.array(*map(F.lit, names)), blank_to_null("category"))
        place = F.when(F.col("type") == type_, found.cast("int") - 1).otherwise(place)
    rows = ledger.where(blank_to_null("description").isNotNull()).select("type", place.alias("place"), "description")
    counts = rows.where("place >= 0").select("type", "place", F.explode(_bins(F.col("description"))).alias("bin")).groupBy(
        "type", "bin"
    ).agg(*[F.count_if(F.col("place") == k).alias(f"n{k}") for k in _PLACES])
    of_type = Window.partitionBy("type")
    any_word = F.col("bin") == _ANY

    def weight(k: int) -> Column:
        size = F.max(F.when(any_word, F.col(f"n{k}"))).over(of_type)
        seen = F.col(f"n{k}") + SMOOTHING
        return F.log(F.when(any_word, seen).otherwise(seen / (size + 2 * SMOOTHING))).alias(f"w{k}")

    return counts.select("type", "bin", *map(weight, _PLACES))


def suggest_categories(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """The standard category that each income or expense entry's description suggests.

    The entry's own category has no influence.  There is no suggestion without
    a description.  Where the ledger says nothing, or as much for two
    categories, the first in the standard order is suggested.
    """
    asked = distinct_entries(entries).select(
        "entry_id",
        blank_to_null("type").alias("type"),
        blank_to_null("category").isNull().alias("category_missing"),
        blank_to_null("description").alias("description"),
    ).where(F.col("type").isin(*TRANSACTION_TYPES))
    words = asked.select(
        "entry_id", "type", "category_missing",
        F.col("description").isNotNull().alias("described"),
        F.explode(_bins(F.coalesce("description", F.lit("")))).alias("bin"),
    )
    scored = words.join(F.broadcast(category_model(ledger)), ["type", "bin"], "left").groupBy("entry_id").agg(
        *[F.first(c).alias(c) for c in ("type", "category_missing", "described")],
        *[F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"w{k}") for k in _PLACES],
    )
    suggested = F.lit(None).cast("string")
    for type_, names in _NAMES.items():
        weights = F.array(*[F.col(f"w{k}") for k in range(len(names))])
        best = F.element_at(F.array(*map(F.lit, names)), F.array_position(weights, F.array_max(weights)).cast("int"))
        suggested = F.when(F.col("type") == type_, best).otherwise(suggested)
    return scored.select(
        "entry_id", "type", "category_missing", F.when(F.col("described"), suggested).alias("suggested_category")
    )
