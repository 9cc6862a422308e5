"""Dealing documents to shards of near-equal size by a histogram sort.

Shards are ranges of doc_id.  The boundaries are found without sorting: the
exact number of bytes below a set of candidate keys is counted over all
partitions, the candidates around each wanted boundary are refined, and the
count is repeated until every boundary is close enough.  Then the documents
move once, straight to their final place.
"""

from __future__ import annotations

import bisect
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.storage import stored

PROBES = 4096
#: Parts that a shard is cut into, at most; beyond it parts grow instead.
MOST_PIECES = 1000
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def long_array(values: list[int]) -> Column:
    """A constant array, made from one text so that long ones stay cheap to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def splits_reached(key: Column, splits: list[int]) -> Column:
    """How many of the sorted ``splits`` are at most ``key``, by binary search."""
    if not splits:
        return F.lit(0).cast("long")
    table = long_array(splits)
    steps = long_array([1 << k for k in reversed(range(len(splits).bit_length()))])

    def step(reached: Column, jump: Column) -> Column:
        passed = F.get(table, (reached + jump - 1).cast("int")) <= key
        return F.when(passed, reached + jump).otherwise(reached)

    return F.aggregate(steps, F.lit(0).cast("long"), step)


def splitters(keys: DataFrame, shares: list[float], tolerance: float = 0.0) -> list[int]:
    """For each share of the total ``size``, the ``key`` with that much below it.

    ``keys`` has the columns ``key`` and ``size``.  A boundary is settled when
    what lies below it is within ``tolerance``, a share of the total, of the
    wanted amount, or when no key lies between the candidates on both sides.
    Rows with the same key are never parted.  Without rows there is no key.
    """
    low, high, total = keys.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if total is None:
        return []
    wanted = [round(total * share) for share in shares]
    # Candidate keys with the exact bytes below them.
    known = {low: 0, high + 1 if high < HIGHEST else high: total}
    while True:
        marks = sorted(known)
        below = [known[m] for m in marks]
        chosen, probes = [], set()
        for aim in wanted:
            right = min(max(1, bisect.bisect_left(below, aim)), len(marks) - 1)
            near = min((right - 1, right), key=lambda k: abs(below[k] - aim))
            chosen.append(marks[near])
            gap = marks[right] - marks[right - 1]
            if abs(below[near] - aim) > tolerance * total and gap > 1:
                count = min(gap - 1, max(2, PROBES // len(shares)))
                probes |= {marks[right - 1] + gap * k // (count + 1) for k in range(1, count + 1)}
        probes = sorted(probes - known.keys())
        if not probes:
            return chosen
        counted = keys.groupBy(splits_reached(F.col("key"), probes).alias("cell")).agg(F.sum("size").alias("size"))
        sizes = dict(counted.collect())
        running = 0
        for k, probe in enumerate(probes):
            running += sizes.get(k, 0)
            known[probe] = running


def shard_documents(docs: DataFrame, shards: int = 24, part_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8; shards are numbered in doc_id
    order and have near-equal sizes; slots count a shard's documents from 0
    without a gap.  A null text has size 8, a null doc_id sorts first, rows
    that repeat a doc_id stay together.  Columns of these names are replaced.

    Large shards are cut into parts of about ``part_bytes``, each sorted by
    one task; a count per part turns places in parts into slots.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "sizes")
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = min(MOST_PIECES, max(1, math.ceil(total / shards / part_bytes)))
    parts = shards * pieces
    splits = splitters(keys, [k / parts for k in range(1, parts)], 0.002 / parts)

    counts = dict(keys.groupBy(splits_reached(F.col("key"), splits).alias("part")).count().collect())
    before, first_slots = 0, []
    for part in range(parts):
        before = 0 if part % pieces == 0 else before
        first_slots.append(before)
        before += counts.get(part, 0)

    placed = docs.drop("size", "shard", "slot").withColumn("__part", splits_reached(key, splits))
    in_part = Window.partitionBy("__part").orderBy(key)
    return (
        placed.withColumn("__place", F.row_number().over(in_part) - 1)
        .withColumn("size", size)
        .withColumn("shard", F.floor(F.col("__part") / pieces).cast("int"))
        .withColumn("slot", F.get(long_array(first_slots), F.col("__part").cast("int")) + F.col("__place"))
        .drop("__part", "__place")
    )
