"""Finding and removing benchmark text in training documents.

All benchmark items go into one generalised suffix automaton over words.  A
document's words are streamed through it while the length of the longest
benchmark passage ending at each word is tracked; where that length reaches
the window, the window's words are hit.  An item shorter than the window
counts as one window by itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.storage import stored
from sparkledger.llm.words import word_blocks

# Digits and letters make words, A-Z in lower case; other ASCII characters separate them.
_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# Byte ranges of a text's words, in the same alphabet.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOUND = "struct<words:long,starts:array<long>,ends:array<long>,items:array<string>,rest:string>"


@dataclass
class PassageIndex:
    """A generalised suffix automaton over the words of benchmark items.

    ``steps[s]`` maps a word to the next state, ``links[s]`` is the state of
    the longest proper suffix kept apart, ``lengths[s]`` the longest passage
    of state ``s``.  ``windows[s]`` lists, for the state of a whole window,
    its length and the items that hold it.
    """

    window: int
    steps: list[dict] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, dict[int, set]] = field(default_factory=dict)
    ending: list[tuple] = field(default_factory=list)

    def _new(self, length: int, steps: dict, link: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state that holds exactly the passages of ``state`` followed by ``word``."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._new(self.lengths[state] + 1, dict(self.steps[target]), self.links[target])
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, word) -> int:
        if (known := self.steps[last].get(word)) is not None:
            return self._split(last, word, known)
        state = self._new(self.lengths[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.links[last]
        if last >= 0:
            self.links[state] = self._split(last, word, self.steps[last][word])
        return state

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def mark(self, item, words: list[bytes]) -> None:
        """Notes which windows belong to ``item``; call when all items are added."""
        size = min(self.window, len(words))
        for position, state, length in self.matches(words):
            if position + 1 >= size and length >= size:
                while self.lengths[self.links[state]] >= size:
                    state = self.links[state]
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def close(self) -> PassageIndex:
        """Gathers for every state the windows that end there."""
        self.ending = [()] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            own = tuple((size, frozenset(items)) for size, items in self.windows.get(state, {}).items())
            self.ending[state] = self.ending[self.links[state]] + own
        return self

    def matches(self, words: list[bytes], state: int = 0, length: int = 0) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest passage ending at each word that has one."""
        steps, links, lengths = self.steps, self.links, self.lengths
        for position, word in enumerate(words):
            after = steps[state].get(word)
            while after is None and state:
                state = links[state]
                length = lengths[state]
                after = steps[state].get(word)
            if after is None:
                continue
            state = after
            length += 1
            yield position, state, length

    def hits(self, text: bytes) -> tuple[int, np.ndarray, set]:
        """Number of words, hit word ranges (start, end; merged) and items found in a text."""
        total, ranges, items = 0, [], set()
        state, length = 0, 0
        for words in word_blocks(text.translate(_FOLDED)):
            last = -1
            for last, state, length in self.matches(words, state, length):
                for size, found in self.ending[state]:
                    if size <= length:
                        end = total + last + 1
                        while ranges and ranges[-1][0] >= end - size:
                            ranges.pop()
                        if ranges and ranges[-1][1] >= end - size:
                            ranges[-1][1] = end
                        else:
                            ranges.append([end - size, end])
                        items |= found
            if last != len(words) - 1:
                state, length = 0, 0
            total += len(words)
        return total, np.array(ranges, np.int64).reshape(-1, 2), items


def passage_index(items: list[tuple], window: int) -> PassageIndex:
    """The index of ``(item_id, text)`` pairs; null or wordless texts add nothing."""
    index = PassageIndex(window)
    split = [(item, (text or "").encode().translate(_FOLDED).split()) for item, text in items]
    for _, words in split:
        index.add(words)
    for item, words in split:
        if words:
            index.mark(item, words)
    return index.close()


def merged_ranges(ranges: np.ndarray) -> np.ndarray:
    """Ranges (start, end) in order, overlapping and touching ones joined."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1]) if len(ranges) else ranges[:, 1]
    first = np.concatenate(([True], ranges[1:, 0] > reach[:-1]))[: len(ranges)]
    return np.stack((ranges[first, 0], reach[np.append(np.flatnonzero(first)[1:], 0) - 1]), axis=1)


def _search(index: Broadcast) -> Callable[[Column, Column], Column]:
    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            rows = []
            for text, starts, ends, items in zip(texts, earlier["starts"], earlier["ends"], earlier["items"]):
                words, ranges, found = index.value.hits(text or b"")
                if starts is not None and len(starts):
                    ranges = merged_ranges(np.concatenate((ranges, np.stack((starts, ends), axis=1))))
                    found = found | set(items)
                rest = _without_spans(text, ranges[:, 0], ranges[:, 1]) if len(ranges) else None
                rows.append((words, ranges[:, 0], ranges[:, 1], sorted(found - {None}), rest))
            yield pd.DataFrame(rows, columns=["words", "starts", "ends", "items", "rest"])

    # A filter on the result would otherwise run the search a second time.
    return search.asNondeterministic()


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2 << 20
) -> DataFrame:
    """``docs`` with a struct column ``found``: words, hit word ranges, items and the rest.

    ``found.starts`` and ``found.ends`` bound the hit words, counted from 0;
    ``found.items`` lists the ids, as text, of items with an occurring window;
    ``found.rest`` is the text without the hit ranges, null where there are none.
    Null and wordless texts have none.  An item without an id is found like any
    other but not listed; items that share an id are listed once.  The benchmark is searched in blocks of
    about ``block_bytes`` of text, each broadcast on its own; the documents are
    passed over once per block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = F.lit(None).cast(_FOUND)
    marked = docs.drop("found")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        index = passage_index([tuple(r) for r in block.toLocalIterator()], window)
        if k:
            marked = stored(marked, "benchmark-hits")
            found = F.col("found")
        search = _search(spark.sparkContext.broadcast(index))
        marked = marked.withColumn("found", search(F.col("text").cast("binary"), found))
    return marked


def hit_words(found: str = "found") -> Column:
    """Number of hit words."""
    spans = F.zip_with(f"{found}.starts", f"{found}.ends", lambda a, b: b - a)
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)


def _without_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    kept, reached, span = [], 0, 0
    for k, word in enumerate(_WORD.finditer(text)):
        if span < len(starts) and k == starts[span]:
            kept.append(text[reached : word.start()])
        if span < len(starts) and k == ends[span] - 1:
            reached = word.end()
            span += 1
    return b"".join((*kept, text[reached:])).decode("utf-8", "replace")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark text, in their own columns.

    Hit spans are cut out of the text.  A document with more than
    ``max_coverage`` of its words hit is removed whole.  Documents without a
    hit, null texts among them, stay as they are.
    """
    marked = with_benchmark_hits(docs, benchmark, window).withColumn("__hit", hit_words())
    kept = marked.where(F.col("__hit") <= F.col("found.words") * max_coverage)
    return kept.withColumn("text", F.coalesce("found.rest", "text")).select(*docs.columns)
