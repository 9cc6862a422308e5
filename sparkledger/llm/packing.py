"""Packing tokenised documents into training sequences of near-equal length.

Stretches of a document that fill a sequence alone are cut off first.  The
remainders are packed by multiway differencing (Karmarkar and Karp): every
remainder starts as a partial partition over all sequences of its batch, and
the two partitions that are most uneven are merged with their imbalances
opposed, largest against smallest, until one is left.  What is still over
capacity in a sequence is cut off and fills others; the number of sequences
rises when there is no room for it.

Each task packs the documents it reads, in batches of bounded size, so tokens
are never shuffled and a lost task is redone on its own.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.tokens import default_tokenizer, encoder

BATCH = 1024
#: Sequence ids of a task start at its partition number times this.
TASK_STRIDE = 1 << 36


def even_windows(lengths: list[int], capacity: int, fill: float = 0.995) -> list[list[tuple[int, int, int]]]:
    """``lengths`` dealt to windows of near-equal size, as (position, start, end).

    There are as many windows as the sum needs at that ``fill``.  What
    differencing leaves over capacity in a window is cut off and fills windows
    with room; if none has room, there is one window more.
    """
    count = max(1, math.ceil(sum(lengths) / (capacity * fill)))
    windows, excess = [], []
    for total, members in _differenced(lengths, count):
        window = [(k, 0, lengths[k]) for k in members]
        while total > capacity:
            k, start, end = window.pop()
            kept = max(start, end - (total - capacity))
            excess.append((k, kept, end))
            total -= end - kept
            if kept > start:
                window.append((k, start, kept))
        windows.append((total, window))
    for k, start, end in excess:
        while start < end:
            if not windows or min(windows, key=lambda w: w[0])[0] >= capacity:
                windows.append((0, []))
            place = min(range(len(windows)), key=lambda w: windows[w][0])
            total, window = windows[place]
            cut = min(end, start + capacity - total)
            windows[place] = (total + cut - start, [*window, (k, start, cut)])
            start = cut
    return [window for _, window in windows]


def _differenced(lengths: list[int], count: int) -> list[tuple[int, list[int]]]:
    """``count`` windows at most, by multiway differencing; empty windows are left out."""
    # A partition: (minus its spread, tie-breaker, its windows, smallest first).
    heap = [(-n, k, [(n, [k])]) for k, n in enumerate(lengths)] if count > 1 else []
    if count == 1:
        return [(sum(lengths), list(range(len(lengths))))] if lengths else []
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        # Windows beyond the empty ones are joined, the largest of one with the smallest of two.
        shared = max(0, len(one) + len(two) - count)
        joined = [
            (a + b, more + others)
            for (a, more), (b, others) in zip(one[:shared], reversed(two[:shared]))
        ]
        merged = sorted(one[shared:] + two[shared:] + joined, key=lambda w: w[0])
        least = merged[0][0] if len(merged) == count else 0
        heapq.heappush(heap, (least - merged[-1][0], tie, merged))
    return heap[0][2] if heap else []


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1, with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence.

    A document is the ids of its text, then ``end_id``; a null text counts as
    empty.  ``start`` and ``length`` bound the piece in its document,
    ``doc_tokens`` is the document's length, ``offset`` the piece's place in
    ``sequence_id``; ``ids_crc32`` is the checksum of its ids as little-endian
    unsigned 32-bit numbers, and ``ids`` holds them unless ``with_ids`` is off.
    """
    path = tokenizer or default_tokenizer()
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{c} long" for c in columns) + (", ids array<int>" if with_ids else "")

    def row(doc_id, ids, first, total, sequence, offset):
        """The piece ``ids``, which starts at ``first`` of a document of ``total`` ids."""
        found = [doc_id, first, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset]
        return found + [ids.astype("int32")] if with_ids else found

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        following = TaskContext.get().partitionId() * TASK_STRIDE
        waiting: list[tuple] = []
        ready: list[list] = []

        def table(rows: list[list]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns + ["ids"] * with_ids).astype({"doc_id": "Int64"})

        def packed() -> list[list]:
            nonlocal following
            rows = []
            for window in even_windows([len(ids) for _, ids, _, _ in waiting], capacity):
                offset = 0
                for k, start, end in window:
                    doc_id, ids, first, total = waiting[k]
                    rows.append(row(doc_id, ids[start:end], first + start, total, following, offset))
                    offset += end - start
                following += 1
            waiting.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_id = None if doc_id is pd.NA else int(doc_id)
                ids = encode(text, end_id)
                full = len(ids) // capacity * capacity
                for first in range(0, full, capacity):
                    ready.append(row(doc_id, ids[first : first + capacity], first, len(ids), following, 0))
                    following += 1
                    if len(ready) == BATCH:
                        yield table(ready)
                        ready.clear()
                if full < len(ids):
                    waiting.append((doc_id, ids[full:].copy(), full, len(ids)))
                if len(waiting) == BATCH:
                    yield table(packed())
        if waiting or ready:
            yield table(ready + packed())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, schema)
