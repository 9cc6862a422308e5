"""Category names that look like misspellings of a more common one.

Names are never compared with each other.  Each is filed under itself with one
letter left out, for every letter; two names one edit apart always meet under
such a key, and only names that are so close meet there.  A key therefore has
no more names than one letter has places and alternatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Keys of names of equal length say which letter is left out.  Under place 0 a
# name meets those that have one letter more.
_KEYS = """
array_distinct(concat(
    array(struct(0 AS place, category AS rest, true AS whole)),
    flatten(transform(sequence(1, length(category)), k -> transform(array(k, 0), place ->
        struct(place, concat(left(category, k - 1), substring(category, k + 1)) AS rest, false AS whole))))
))
"""


def misspelt_categories(ledger: DataFrame, times: int = 10, shortest: int = 4) -> DataFrame:
    """Categories one letter away from a name used at least ``times`` as often.

    The letter is changed, missing or too many.  Of several such names the most
    used is given, then the first in text order.  Names under ``shortest``
    letters are left out: too many of them are real words one letter apart.
    """
    if times < 2:
        raise ValueError(f"times must be at least 2, not {times}")
    names = ledger.where(F.length("category") >= max(shortest, 1)).groupBy("category").agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    filed = names.select("*", F.explode(F.expr(_KEYS)).alias("key")).select("category", "transaction_count", "key.*")
    name = F.struct((-F.col("transaction_count")).alias("order"), F.col("category").alias("name"))
    together = Window.partitionBy("place", "rest")
    longer, whole = (F.min(F.when(F.col("whole") == is_whole, name)).over(together) for is_whole in (False, True))
    # Keys with a place hold no whole names.
    met = F.when(F.col("whole") | (F.col("place") > 0), longer).otherwise(whole)
    best = filed.withColumn("met", met).groupBy("category", "transaction_count").agg(F.min("met").alias("best"))
    return best.select(
        "category",
        F.col("best.name").alias("suggestion"),
        "transaction_count",
        (-F.col("best.order")).alias("suggestion_count"),
    ).where(F.col("suggestion_count") >= times * F.col("transaction_count"))
