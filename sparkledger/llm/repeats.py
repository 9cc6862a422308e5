"""Removing every byte of a string that an earlier document has too.

All strings of ``LENGTH`` bytes are compared, byte for byte, by sorting suffixes.
Two equal strings have the same key, the least hash of the shorter pieces inside
them, so only suffixes with a key in common have to be sorted together:

1. Documents are dealt to blocks, and each block tells which keys it has.
2. Keys that several documents have go back to their blocks, which send the text
   around them, each stretch once, with the smallest document that holds it.
3. Stretches with the same key meet, and all their suffixes are sorted: by
   quicksort on eight bytes at a time to a shallow depth, then by blind tries,
   which look only at the bytes where suffixes part.
4. Each block learns which of its strings an earlier document has, and cuts them.

A stretch that thousands of copies share is thus sorted once per block.  A key in
very many different stretches would still bring them all to one task; its strings
are dealt out one by one instead, by a hash of the whole string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import byte_sums, mixed, sliding, span_hashes

LENGTH = 50
#: Length of the pieces whose least hash is a string's key.
PIECE = 24

_SHALLOW = 16
_CHUNK = 1 << 18
# Stretches overlap, which general compression of shuffled rows hardly uses.
_CODEC = pa.Codec("zstd", compression_level=1)
_BYTE_LIMITS = np.array([1 << 8 * k for k in range(1, 8)], np.uint64)


class Stretches:
    """Runs of strings with the same key in the texts of one block.

    A run of ``count`` strings begins at ``start`` in ``data``, all texts in a
    row, and covers ``count + LENGTH - 1`` bytes of document number ``doc``.
    ``name`` is a hash of these bytes.
    """

    def __init__(self, texts: list[bytes], split: np.ndarray | None = None):
        """``split``, sorted, has keys whose strings are taken one by one."""
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(text) for text in texts])
        found = [
            self._runs(at, split)
            for at in range(0, max(len(self.data) - LENGTH + 1, 0), _CHUNK)
        ]
        empty = [np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64)]
        self.key, self.name, self.start, self.count = (np.concatenate(c) for c in zip(empty, *found))
        self.doc = np.searchsorted(self.ends, self.start, "right")

    def _runs(self, at: int, split: np.ndarray | None) -> tuple[np.ndarray, ...]:
        piece = self.data[at : at + _CHUNK + LENGTH - 1]
        sums = byte_sums(piece)
        keys = sliding(span_hashes(sums, slice(-PIECE), slice(PIECE, None)), LENGTH - PIECE + 1, np.minimum)
        inside = np.ones(len(keys) + 2, bool)
        inside[[0, -1]] = False
        # Strings don't go on from one text into the next.
        first, last = np.searchsorted(self.ends, (at, at + len(keys) + LENGTH), "right")
        for end in self.ends[first : last + 1].tolist():
            inside[max(end - at - LENGTH + 2, 0) : max(end - at + 1, 0)] = False
        inside[-1] = False
        change = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        start = np.flatnonzero(inside[1:-1] & (change[:-1] | ~inside[:-2]))
        stop = np.flatnonzero(inside[1:-1] & (change[1:] | ~inside[2:])) + 1
        key = mixed(keys[start])
        if split is not None and len(split):
            alone = among(key, split)
            single = ranges(start[alone], stop[alone] - start[alone])
            start, stop = (np.concatenate((x[~alone], single + k)) for k, x in enumerate((start, stop)))
            key = np.concatenate((key[~alone], mixed(span_hashes(sums, single, single + LENGTH))))
        return key, span_hashes(sums, start, stop + LENGTH - 1), start + at, stop - start


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``start`` on, in a row."""
    before = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(start - before, count)


def sort_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings at ``starts``, and where in it a new string begins.

    ``data`` must go on for eight bytes after the last string.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    order = np.argsort(first := words[starts].astype(np.uint64))
    at, first = starts[order], first[order]
    new = np.concatenate(([True], first[1:] != first[:-1]))[: len(at)]
    for depth in range(8, _SHALLOW, 8):
        tied = _tied(new)
        group, word = np.cumsum(new)[tied], words[at[tied] + depth].astype(np.uint64)
        moved = np.lexsort((word, group))
        order[tied], at[tied], word = order[tied][moved], at[tied][moved], word[moved]
        new[tied[1:]] |= (word[1:] != word[:-1]) & (group[1:] == group[:-1])
    _sort_by_tries(data, words, order, at, new)
    return order, new


def _tied(new: np.ndarray) -> np.ndarray:
    """Places of strings that are not alone in their group."""
    return np.flatnonzero(~(new & np.append(new[1:], True)))


def _sort_by_tries(data: np.ndarray, words: np.ndarray, order: np.ndarray, at: np.ndarray, new: np.ndarray) -> None:
    """Orders groups of strings that begin alike, all groups at once.

    The first string of a group is a path down its trie.  The others leave the
    path at the first byte in which they differ from it; those that leave it at
    the same place by the same byte are a smaller group with a path of its own.
    """
    open_ = _tied(new)
    while len(open_):
        start = new[open_]
        group = np.cumsum(start)
        here, path = at[open_], at[open_][start][group - 1]
        common, left = np.full(len(open_), LENGTH), np.arange(len(open_))
        for depth in (*range(_SHALLOW, LENGTH - 8, 8), LENGTH - 8):
            differ = words[here[left] + depth].astype(np.uint64) ^ words[path[left] + depth].astype(np.uint64)
            parts = differ != 0
            common[left[parts]] = depth + 7 - np.searchsorted(_BYTE_LIMITS, differ[parts], "right")
            left = left[~parts]
        same = common == LENGTH
        byte, of_path = (np.where(same, 0, data[x + common]).astype(np.int64) for x in (here, path))
        # Smaller strings that leave the path early come first, greater ones last.
        branch = np.where(byte < of_path, common, 2 * LENGTH - common) << 8 | byte
        whole = group << 16 | branch
        moved = np.argsort(whole, kind="stable")
        order[open_], at[open_], whole, same = order[open_][moved], here[moved], whole[moved], same[moved]
        new[open_[1:]] |= whole[1:] != whole[:-1]
        begins = new[open_]
        alone = begins & np.append(begins[1:], True)
        open_ = open_[~same & ~alone]


def _texts(docs: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a block, smallest id first."""
    ids = np.asarray(docs["doc_id"])
    order = np.argsort(ids, kind="stable")
    texts = docs["text"].to_pylist()
    return ids[order], [texts[k] for k in order]


def _dealt(key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that ``key``, sorted, falls into, and where each one's keys begin and end."""
    bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    start = np.flatnonzero(np.diff(bucket, prepend=-1))
    return bucket[start], start, np.append(start[1:], len(key))


def _table(columns: dict[str, list], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(columns[name], schema.field(name).type) for name in schema.names], schema)


def _arrays(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


_KEYS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("stretches", pa.binary())])
_SHARED = pa.schema([("of", pa.int64()), ("keys", pa.binary()), ("split", pa.binary())])
_TEXTS = pa.schema([
    ("bucket", pa.int64()), ("block", pa.int64()), ("names", pa.binary()), ("counts", pa.binary()),
    ("docs", pa.binary()), ("text", pa.binary()), ("split", pa.binary()),
])
_EARLIER = pa.schema([
    ("of", pa.int64()), ("names", pa.binary()), ("counts", pa.binary()), ("earlier", pa.binary()), ("split", pa.binary()),
])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'long' if field.type == pa.int64() else 'binary'}" for field in schema)


def _block_keys(docs: pa.Table, buckets: int) -> pa.Table:
    """A block's keys by bucket, each with its number of different stretches, one more if documents share it."""
    ids, texts = _texts(docs)
    runs = Stretches(texts)
    order = np.lexsort((runs.name, runs.key))
    key, name, doc = runs.key[order], runs.name[order], ids[runs.doc[order]]
    start = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    rows: dict[str, list] = {name: [] for name in _KEYS.names}
    if len(start):
        stretches = np.add.reduceat(np.concatenate(([True], name[1:] != name[:-1])).astype(np.int64), start)
        stretches += np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)
        key = key[start]
        for bucket, a, b in zip(*(x.tolist() for x in _dealt(key, buckets))):
            values = (bucket, docs["block"][0].as_py(), key[a:b].tobytes(), stretches[a:b].astype("<u4").tobytes())
            for name, value in zip(_KEYS.names, values):
                rows[name].append(value)
    return _table(rows, _KEYS)


def _shared_keys(blocks: pa.Table, most: int) -> pa.Table:
    """For each block, those of its keys that more than one document has, and those to split."""
    key, at = np.unique(_arrays(blocks["keys"], "<u8"), return_inverse=True)
    total = np.bincount(at, _arrays(blocks["stretches"], "<u4"), len(key))
    rows: dict[str, list] = {name: [] for name in _SHARED.names}
    for block, keys in zip(blocks["block"].to_pylist(), blocks["keys"].to_pylist()):
        size = len(keys) // 8
        here, at = at[:size], at[size:]
        rows["of"].append(block)
        rows["keys"].append(key[here[total[here] > 1]].tobytes())
        rows["split"].append(key[here[total[here] > most]].tobytes())
    return _table(rows, _SHARED)


def _shared_texts(docs: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """A block's stretches with shared keys, each once with its smallest document."""
    rows: dict[str, list] = {name: [] for name in _TEXTS.names}
    if len(docs) and len(shared):
        ids, texts = _texts(docs)
        split = np.sort(_arrays(shared["split"], "<u8"))
        runs = Stretches(texts, split)
        known = np.sort(_arrays(shared["keys"], "<u8"))
        # Strings taken one by one have keys of their own.
        at = np.flatnonzero(among(runs.key, known) | (runs.count == 1) if len(split) else among(runs.key, known))
        at = at[np.unique(runs.name[at], return_index=True)[1]]
        at = at[np.argsort(runs.key[at])]
        for bucket, a, b in zip(*(x.tolist() for x in _dealt(runs.key[at], buckets))):
            here = at[a:b]
            text = _CODEC.compress(runs.data[ranges(runs.start[here], runs.count[here] + LENGTH - 1)], asbytes=True)
            values = (
                bucket, docs["block"][0].as_py(), runs.name[here].tobytes(), runs.count[here].astype("<u4").tobytes(),
                ids[runs.doc[here]].tobytes(), text, b"",
            )
            for name, value in zip(_TEXTS.names, values):
                rows[name].append(value)
        if rows["split"]:
            rows["split"][0] = split.tobytes()
    return _table(rows, _TEXTS)


def _covered(counts: np.ndarray) -> int:
    """Bytes of text in stretches of so many strings."""
    return int(counts.sum(dtype=np.int64)) + len(counts) * (LENGTH - 1)


def _earlier_strings(stretches: pa.Table) -> pa.Table:
    """For each stretch, which of its strings a document before its own has (one bit each)."""
    counts = _arrays(stretches["counts"], "<u4").astype(np.int64)
    sizes = counts + LENGTH - 1
    packed = zip(stretches["text"].to_pylist(), stretches["counts"].to_pylist())
    texts = [_CODEC.decompress(text, _covered(np.frombuffer(count, "<u4")), asbytes=True) for text, count in packed]
    data = np.frombuffer(b"".join((*texts, bytes(8))), np.uint8)
    starts = ranges(np.cumsum(sizes) - sizes, counts)
    doc = np.repeat(_arrays(stretches["docs"], "<i8"), counts)
    order, new = sort_suffixes(data, starts)
    doc, begins = doc[order], np.flatnonzero(new)
    smallest = np.repeat(np.minimum.reduceat(doc, begins), np.diff(np.append(begins, len(doc))))
    earlier = np.empty(len(doc), bool)
    earlier[order] = doc > smallest
    rows: dict[str, list] = {name: [] for name in _EARLIER.names}
    done = 0
    for block, names, count, split in zip(*(stretches[c].to_pylist() for c in ("block", "names", "counts", "split"))):
        size = int(np.frombuffer(count, "<u4").sum(dtype=np.int64))
        values = (block, names, count, np.packbits(earlier[done : done + size]).tobytes(), split)
        for name, value in zip(_EARLIER.names, values):
            rows[name].append(value)
        done += size
    return _table(rows, _EARLIER)


_CUT = pa.schema([
    ("doc_id", pa.int64()), ("kept", pa.binary()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _without_earlier(docs: pa.Table, found: pa.Table) -> pa.Table:
    """A block's documents without the strings that earlier documents have."""
    ids, texts = _texts(docs)
    runs = Stretches(texts, np.sort(_arrays(found["split"], "<u8")))
    name = _arrays(found["names"], "<u8")
    count = _arrays(found["counts"], "<u4").astype(np.int64)
    bits = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=int(np.frombuffer(size, "<u4").sum(dtype=np.int64)))
        for bits, size in zip(found["earlier"].to_pylist(), found["counts"].to_pylist())
    ]
    earlier = np.concatenate((*bits, np.empty(0, np.uint8))).astype(bool)
    order = np.argsort(name)
    at = np.flatnonzero(among(runs.name, name[order]))
    stretch = order[np.searchsorted(name[order], runs.name[at])]
    # The smallest document with a stretch asks which strings are in others; later ones in the block lose it all.
    _, first, same = np.unique(stretch, return_index=True, return_inverse=True)
    doc = ids[runs.doc[at]]
    later = doc > doc[first][same]
    strings = earlier[ranges((np.cumsum(count) - count)[stretch], runs.count[at])] | np.repeat(later, runs.count[at])
    marks = np.zeros(len(runs.data) + LENGTH, np.int32)
    marks[ranges(runs.start[at], runs.count[at])[strings] + LENGTH] = 1
    np.cumsum(marks, out=marks)
    covered = marks[LENGTH:] > marks[:-LENGTH]

    rows: dict[str, list] = {name: [] for name in _CUT.names}
    for doc, text, end in zip(ids.tolist(), texts, runs.ends.tolist()):
        cut = covered[end - len(text) : end]
        edges = np.flatnonzero(np.diff(cut, prepend=False, append=False)).tolist()
        rows["doc_id"].append(doc)
        rows["kept"].append(runs.data[end - len(text) : end][~cut].tobytes() if edges else text)
        rows["removed"].append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
    return _table(rows, _CUT)


def without_earlier_strings(docs: DataFrame, block_bytes: int = 8 << 20, most_stretches: int = 100_000) -> DataFrame:
    """``doc_id``, the bytes ``kept`` of its text, and the ranges ``removed``, for every row of ``docs``.

    A byte is removed where it lies in a string of ``LENGTH`` bytes that a
    document with a smaller ``doc_id`` has too, anywhere in its text as it came.
    Ranges are in bytes of the UTF-8 text; they never touch.  Null texts count
    as empty.  Rows that share a ``doc_id`` don't remove each other's text, and
    rows without one keep theirs and remove nothing.

    A task holds about ``block_bytes`` of text at a time.  The strings of a key
    with over ``most_stretches`` different texts around it are dealt out singly.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = docs.where("doc_id IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    by_block = dealt.groupBy("block")

    keys = by_block.applyInArrow(lambda block: _block_keys(block, blocks), _ddl(_KEYS))
    shared = keys.groupBy("bucket").applyInArrow(lambda found: _shared_keys(found, most_stretches), _ddl(_SHARED))
    texts = by_block.cogroup(shared.groupBy("of")).applyInArrow(
        lambda block, found: _shared_texts(block, found, blocks), _ddl(_TEXTS)
    )
    earlier = texts.groupBy("bucket").applyInArrow(_earlier_strings, _ddl(_EARLIER))
    ranges_ = "array<struct<start: bigint, end: bigint>>"
    cut = by_block.cogroup(earlier.groupBy("of")).applyInArrow(
        _without_earlier, f"doc_id long, kept binary, removed {ranges_}"
    )
    return cut.unionByName(
        docs.where("doc_id IS NULL").select("doc_id", F.col("text").alias("kept"), F.array().cast(ranges_).alias("removed"))
    )
