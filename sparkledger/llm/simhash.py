"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint has one bit per position, set when over half of its
shingle hashes have that bit.  Documents are linked when their fingerprints
differ in at most ``max_bits`` bits.

The index is a tree of shared bit patterns.  An upper node fixes the bits
under a mask: the 64 positions are cut into ``max_bits + 1`` ranges, and two
linked fingerprints agree on one range at least, so they meet under one node.
A node with too many members is replaced by nodes that fix a further range of
what is left, so no task holds an unbounded group.  Inside a node the members
are sorted by Gray rank, where neighbours share long bit patterns; the shared
patterns are factored into a hierarchy of groups, and a pair of groups whose
patterns already differ in more than ``max_bits`` bits is dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.components import connected_components, local_roots
from sparkledger.llm.storage import stored
from sparkledger.llm.words import word_blocks

FANOUT = 8


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and A-Z counts as a-z.  Shingles
    are hashed with XXH64, seed 42, repeats included; a text with fewer words
    than a shingle is one shingle.
    """
    digest = partial(xxhash.xxh64_digest, seed=42)
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or b"").lower()):
        words = carried + block
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        hashes = b"".join(map(digest, shingles))
        ones += _bit_counts(hashes)
        total += len(hashes) // 8
        carried = words[-(shingle_words - 1) :] if shingle_words > 1 else []
    if not total and carried:
        ones, total = _bit_counts(digest(b" ".join(carried))), 1
    bits = np.packbits(2 * ones > total)
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def _bit_counts(hashes: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return bits.sum(axis=0, dtype=np.int64)


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return of(text.cast("binary"))


def gray_ranks(values: np.ndarray) -> np.ndarray:
    """The position of each 64-bit pattern in Gray order."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def near_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions in ``values`` that differ in at most ``max_bits`` bits."""
    order = np.argsort(gray_ranks(values), kind="stable")
    # Per level: the bits that all members of a group have set, and have clear.
    levels = [(values[order], ~values[order])]
    while len(levels[-1][0]) > FANOUT:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append(tuple(np.bitwise_and.reduceat(side, starts) for side in levels[-1]))

    i, j = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        ones, zeros = levels[depth]
        differing = np.bitwise_count((ones[i] & zeros[j]) | (zeros[i] & ones[j]))
        near = differing <= max_bits
        i, j = i[near], j[near]
        if depth:
            steps = np.arange(FANOUT)
            i, j = np.broadcast_arrays(
                i[:, None, None] * FANOUT + steps[:, None], j[:, None, None] * FANOUT + steps
            )
            size = len(levels[depth - 1][0])
            inside = (i <= j) & (j < size)
            i, j = i[inside], j[inside]
    apart = i < j
    return order[i[apart]], order[j[apart]]


def _ranges(mask: int, parts: int) -> list[int]:
    """Masks that fix, beyond ``mask``, one of ``parts`` ranges of the free bits."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _children(members: DataFrame, masks: list[int], parts: int) -> tuple[DataFrame, list[int]]:
    """Members of the nodes under ``masks``, dealt to the nodes one level down."""
    split = {m: _ranges(m, parts) for m in masks}
    choices = F.create_map(
        *[x for m, kids in split.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in kids]))]
    )
    dealt = members.select("bits", "doc_id", F.explode(choices[F.col("mask")]).alias("mask"))
    return (
        dealt.withColumn("pattern", F.col("bits").bitwiseAND(F.col("mask"))),
        sorted({k for kids in split.values() for k in kids}),
    )


def fingerprint_links(distinct: DataFrame, max_bits: int, node_size: int = 2048) -> DataFrame:
    """Links ``a, b`` that connect all near fingerprints of ``distinct`` (``bits, doc_id``).

    Each node yields a spanning forest of its near pairs, not the pairs
    themselves, so a large group of near copies stays linear.
    """

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def joined(bits: pd.Series, ids: pd.Series) -> pd.Series:
        found = []
        for values, names in zip(bits, ids):
            values = np.asarray(values, np.int64).view(np.uint64)
            roots = local_roots(len(values), *near_pairs(values, max_bits))
            names = np.asarray(names)
            moved = np.flatnonzero(roots != np.arange(len(roots)))
            found.append([{"a": a, "b": b} for a, b in zip(names[roots[moved]].tolist(), names[moved].tolist())])
        return pd.Series(found)

    parts = max_bits + 1
    members, masks = _children(distinct.withColumn("mask", F.lit(0).cast("long")), [0], parts)
    links = None
    while masks:
        sizes = members.groupBy("mask", "pattern").count().where("count > 1")
        sizes = stored(sizes, "node-sizes")
        small = members.join(sizes.where(F.col("count") <= node_size), ["mask", "pattern"])
        found = (
            small.groupBy("mask", "pattern")
            .agg(F.collect_list("bits").alias("bits"), F.collect_list("doc_id").alias("ids"))
            .select(F.explode(joined("bits", "ids")).alias("x"))
            .select("x.*")
        )
        links = found if links is None else links.unionByName(found)
        large = sizes.where(F.col("count") > node_size).drop("count")
        if large.isEmpty():
            break
        members, masks = _children(members.join(large, ["mask", "pattern"]), masks, parts)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, bits, component_id`` for every document.

    ``bits`` is the fingerprint, ``component_id`` the smallest doc_id that
    links reach, the document's own included.  A null or empty text has
    fingerprint 0 and is linked like any other.  A null doc_id keeps its
    fingerprint's component.  Other columns of ``docs`` are not used.
    """
    marked = stored(
        docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("bits")), "fingerprints"
    )
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.where("doc_id IS NOT NULL"), max_bits)
    components = connected_components(links)
    classes = distinct.join(components, distinct.doc_id == components.node, "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    return marked.join(classes, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Documents without a doc_id can't be told apart and all stay.
    """
    spare = (
        near_duplicates(docs, shingle_words, max_bits)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)
