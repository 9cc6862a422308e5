"""Removing passages that repeat across documents.

Two passages of 50 words or more whose five-word shingles have a Jaccard
similarity of 0.8 have ``RUN`` equal words in a row somewhere.  Each text gives
the hashes of ``SEED``-word runs that are smallest within their surroundings;
every ``RUN`` words hold a whole one, the same wherever they are repeated, so
no such pair goes unseen.

A document is compared with the first one that has the same seed, over the
whole of both texts: equal runs that follow each other in both are joined
across changed words as long as the similarity holds.

That first document may hold a different text around the seed.  Seeds that no
match explains are therefore compared again, with the first of those documents
that share the ``RUN`` words around them, and at last the ``SEEN`` words.
Documents that share so many always match, so no exact repeat is left.

Texts are compared as one-byte codes of their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.storage import stored
from sparkledger.llm.words import ngram_hashes, sliding, word_hashes

SHINGLE = 5
RUN = 25
SEED = 9
#: Longer insertions between two repeated runs are text of their own and stay.
GAP = 5
#: Equal words from the first to the last that a similar passage of 50 words has at least.
SEEN = 45

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def least_within(order: np.ndarray, spacing: int) -> np.ndarray:
    """Positions that have the smallest value within some run of ``spacing``."""
    spacing = min(spacing, len(order))
    least = sliding(order, spacing, np.minimum)
    # A value is the least of a run exactly if it is the greatest least value of the runs around it.
    around = np.pad(least, spacing - 1)
    return np.flatnonzero(sliding(around, spacing, np.maximum) == order)


def word_codes(text: bytes) -> np.ndarray:
    """One byte for each word of ``text``, whatever its case."""
    return (word_hashes(text.lower()) % np.uint64(255)).astype(np.uint8)


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the chosen ``SEED``-word runs."""
    keys = ngram_hashes(codes.astype(np.uint64), SEED)
    at = least_within(keys, RUN - SEED + 1) if len(keys) else np.empty(0, np.int64)
    return keys[at], at


def runs_around(codes: np.ndarray, at: np.ndarray, part: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of all runs of ``width`` words that hold one of ``part`` words at one of ``at``."""
    keys = ngram_hashes(codes.astype(np.uint64), width)
    starts = np.unique(at[:, None] - np.arange(width - part + 1))
    starts = starts[(starts >= 0) & (starts < len(keys))]
    return keys[starts], starts


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from the start."""
    size = min(len(a), len(b))
    other = a[:size] != b[:size]
    first = int(other.argmax()) if size else 0
    return first if size and other[first] else size


def _equal_runs(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, end`` in ``a`` and start in ``b`` of runs of equal words, in the order of ``a``."""
    one, two = (
        sum(codes[k : len(codes) - SHINGLE + 1 + k].astype(np.int64) << 8 * k for k in range(SHINGLE)) for codes in (a, b)
    )
    order = np.argsort(two, kind="stable")
    low, high = (np.searchsorted(two[order], one, side) for side in ("left", "right"))
    hits = np.flatnonzero(high > low)
    runs, k = [], 0
    while k < len(hits):
        i = int(hits[k])
        start, end, other = max(
            ((i - (back := _equal(a[:i][::-1], b[:j][::-1])), i + _equal(a[i:], b[j:]), j - back)
             for j in order[low[i] : high[i]].tolist()),
            key=lambda run: run[1] - run[0],
        )
        runs.append((start, end, other))
        k = int(np.searchsorted(hits, end))
    return runs


def shared_passages(a: np.ndarray, b: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Word ranges of ``a`` that ``b`` has too, but for a few changed words."""
    if np.array_equal(a, b):
        return [(0, len(a))]
    groups: list[list[tuple[int, int, int, int]]] = []
    for start, end, other in _equal_runs(a, b):
        stop = other + end - start
        if groups:
            _, before, _, before_other = groups[-1][-1]
            twice = max(0, before - start, before_other - other)
            if twice < end - start and max(start - before, other - before_other) + twice <= GAP:
                groups[-1].append((start + twice, end, other + twice, stop))
                continue
        groups.append([(start, end, other, stop)])
    found = []
    for group in groups:
        start, end, other, stop = np.array(group).T
        equal = np.concatenate(([0], np.cumsum(np.maximum(end - start - SHINGLE + 1, 0))))
        k = 0
        while k < len(group):
            both = equal[k + 1 :] - equal[k]
            either = end[k:] - start[k] + stop[k:] - other[k] - 2 * (SHINGLE - 1) - both
            fits = np.flatnonzero((both >= similarity * either) & (end[k:] - start[k] >= SEEN))
            if len(fits):
                found.append((int(start[k]), int(end[k + fits[-1]])))
                k += int(fits[-1])
            k += 1
    return found


def _coded(docs: DataFrame) -> DataFrame:
    """``doc_id, codes`` of every text that is long enough to hold a passage."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_codes(text.as_py()).tobytes() for text in batch.column("text")]
            coded = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.binary())], ["doc_id", "codes"])
            yield coded.filter(pa.array([len(c) >= SEEN for c in codes], pa.bool_()))

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(code, "doc_id long, codes binary")


def _keyed(coded: DataFrame, part: int, width: int) -> DataFrame:
    """``key, doc_id, at`` of the seeds of ``coded``, or of longer runs around the ``part`` words at its ``at``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                texts = [np.frombuffer(c.as_py(), np.uint8) for c in rows.column("codes")]
                if width > SEED:
                    found = [runs_around(c, np.array(at.as_py()), part, width) for c, at in zip(texts, rows.column("at"))]
                else:
                    found = [seeds(c) for c in texts]
                hashes, at = (np.concatenate(column) for column in zip(*found))
                ids = np.repeat(np.asarray(rows.column("doc_id")), [len(f[0]) for f in found])
                columns = [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "at"])

    return coded.mapInArrow(keys, "key long, doc_id long, at int")


def _matches(pairs: DataFrame, coded: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, start, end, kept_in``: what the documents of each pair have in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, kept, *codes in zip(*(batch.column(c) for c in ("doc_id", "kept_in", "codes", "kept_codes"))):
                a, b = (np.frombuffer(c.as_py(), np.uint8) for c in codes)
                rows += [(doc.as_py(), start, end, kept.as_py()) for start, end in shared_passages(a, b, similarity)]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "kept_in"])

    kept = coded.select(F.col("doc_id").alias("kept_in"), F.col("codes").alias("kept_codes"))
    both = pairs.join(coded, "doc_id").join(kept, "kept_in")
    return both.mapInArrow(compare, "doc_id long, start int, end int, kept_in long")


def repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, start, end, kept_in``: word ranges that an earlier document has too.

    ``kept_in`` is the document whose copy is kept.  Ranges of one document
    may overlap.
    """
    coded = stored(_coded(docs), "word-codes")
    found: list[DataFrame] = []
    part = 0
    for width in (SEED, RUN, SEEN):
        keyed = _keyed(coded, part, width)
        first = (
            keyed.groupBy("key").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"))
            .where("last > kept_in").select("key", "kept_in")
        )
        shared = stored(keyed.join(stored(first, "first-holders"), "key").where("doc_id > kept_in"), "shared-runs")
        pairs = shared.select("doc_id", "kept_in").distinct()
        found.append(stored(_matches(pairs, coded.select("doc_id", "codes"), similarity), "matches"))
        if width < SEEN:
            matches = reduce(DataFrame.unionAll, found)
            # A document that shares runs with an earlier one may not keep its copy.
            kept = matches.join(shared.select(F.col("doc_id").alias("kept_in")), "kept_in", "left_anti")
            ranges = kept.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
            # A match explains the runs whose middle it covers; those at its ends may go on for a word by chance.
            unexplained = shared.groupBy("doc_id").agg(F.collect_set("at").alias("at")).join(ranges, "doc_id", "left").select(
                "doc_id",
                F.expr(f"filter(at, x -> ranges IS NULL OR NOT exists(ranges, r -> r.start <= x + {width // 2} AND x + {width // 2} < r.end))").alias("at"),
            )
            coded = stored(unexplained.where("size(at) > 0").join(coded.select("doc_id", "codes"), "doc_id"), "unexplained-runs")
        part = width
    return reduce(DataFrame.unionAll, found)


def _chosen(ranges: list, words: int) -> tuple[list[list[int]], list[int]]:
    """Ranges to cut from a text of so many words, joined, and the documents that keep their copies.

    The earliest document comes first.  A later one has to add more than a few
    words, which can follow a passage twice by chance, or hold the whole text.
    """
    covered, kept_in = np.zeros(words + 1, bool), []
    for kept, start, end in sorted((r["kept_in"], r["start"], r["end"]) for r in ranges):
        new = end - start - int(covered[start:end].sum())
        if new > GAP or new and end - start == words:
            covered[start:end] = True
            kept_in.append(kept)
    edges = np.flatnonzero(np.diff(covered, prepend=False))
    return edges.reshape(-1, 2).tolist(), sorted(set(kept_in))


def _cut(text: bytes, ranges: list) -> tuple[str, list[dict], int, list[int]]:
    """The text without the ranges, those ranges, their number of words, and who keeps them."""
    spans, kept_in = _chosen(ranges, len(text.split())) if len(ranges) else ([], [])
    kept, reached, span = [], 0, 0
    for k, word in enumerate(_WORD.finditer(text) if spans else ()):
        if k == spans[span][0]:
            kept.append(text[reached : word.start()])
        if k == spans[span][1] - 1:
            reached = word.end()
            span += 1
            if span == len(spans):
                break
    cut = b"".join((*kept, text[reached:])).decode("utf-8", "replace")
    return cut, [{"start": a, "end": b} for a, b in spans], sum(b - a for a, b in spans), kept_in


def without_repeated_passages(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, but for their first copy.

    Adds ``removed`` (word ranges of the original text), ``removed_words`` and
    ``kept_in`` (the documents that keep the copies, in order).  Passages of 50
    words or more are found, also with a few words changed; repeats under 45
    words stay.  A copy of a whole document is left with an empty text.  Null
    texts, texts under 45 words and rows without a doc_id stay as they are.  Columns of these names are replaced.
    """

    @F.pandas_udf("struct<text:string,removed:array<struct<start:int,end:int>>,words:int,kept_in:array<long>>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = [_cut(text, found) for text, found in zip(texts, ranges)]
        return pd.DataFrame(rows, columns=["text", "removed", "words", "kept_in"])

    found = repeated_passages(docs, similarity).groupBy(F.col("doc_id").alias("__doc")).agg(
        F.collect_list(F.struct("start", "end", "kept_in")).alias("__ranges")
    )
    joined = docs.drop("removed", "removed_words", "kept_in").join(found, F.col("doc_id") == F.col("__doc"), "left")
    empty = F.array().cast("array<struct<start:int,end:int,kept_in:bigint>>")
    result = cut.asNondeterministic()(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.coalesce("__ranges", empty))
    joined = joined.withColumn("__cut", result)
    changed: Column = F.col("__cut.words") > 0
    return joined.select(
        *[F.when(changed, F.col("__cut.text")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
          for c in docs.columns if c not in ("removed", "removed_words", "kept_in")],
        F.col("__cut.removed").alias("removed"),
        F.col("__cut.words").alias("removed_words"),
        F.col("__cut.kept_in").alias("kept_in"),
    )
