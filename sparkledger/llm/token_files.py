"""Token ids of documents in binary files with random access.

Ids are stored as directly addressable codes.  Every id is cut into bytes,
lowest first.  Level 0 has the first byte of each id and a bitmap that tells
which ids go on; level 1 has the next byte of those, and so on.  A directory
of running counts per bitmap gives an id's place on the next level, so any
single token is read from a few bytes without decoding what lies before it.

A file is, in little-endian numbers: the magic text, then the numbers of
documents and tokens as 64-bit integers; per document its doc_id and its first
token's place; per level the number of bytes, the bytes, the bitmap and the
directory.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.storage import stored
from sparkledger.llm.tokens import default_tokenizer, encoder

MAGIC = b"TOKDAC01"
#: Bitmap bits per entry of a directory.
STRETCH = 512
#: Stands for a null doc_id in a file.
NO_ID = -(1 << 63)
DOCS_AT_ONCE = 500


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``ids`` as levels of (bytes, continuation bitmap, directory)."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        padded = np.pad(bitmap, (0, -len(bitmap) % (STRETCH // 8)))
        counts = np.bitwise_count(padded.reshape(-1, STRETCH // 8)).sum(axis=1, dtype=np.uint64)
        levels.append((rest.astype(np.uint8), bitmap, np.cumsum(counts) - counts))
        rest = rest[more] >> 8
    return levels


def file_bytes(doc_ids: list[int], starts: list[int], ids: np.ndarray) -> bytes:
    """A whole token file."""
    parts = [MAGIC, np.array([len(doc_ids), len(ids)], "<i8"), np.array(doc_ids, "<i8"), np.array(starts, "<i8")]
    for digits, bitmap, directory in encode_levels(ids):
        parts += [np.array([len(digits)], "<i8"), digits, bitmap, directory.astype("<u8")]
    return b"".join(bytes(p) if isinstance(p, bytes) else p.tobytes() for p in parts)


class TokenFile:
    """Reads a token file held in memory or mapped from a disk."""

    def __init__(self, data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self.data, self.place = data, 8
        documents, self.tokens = self._take("<i8", 2).tolist()
        self.doc_ids, self.starts = self._take("<i8", documents), self._take("<i8", documents)
        self.levels = []
        while self.place < len(data):
            size = int(self._take("<i8", 1)[0])
            self.levels.append((
                self._take("u1", size), self._take("u1", -(-size // 8)), self._take("<u8", -(-size // STRETCH))
            ))

    def _take(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.place)
        self.place += found.nbytes
        return found

    def token(self, place: int) -> int:
        """The id at one place, read on its own."""
        value = 0
        for depth, (digits, bitmap, directory) in enumerate(self.levels):
            value |= int(digits[place]) << 8 * depth
            if not bitmap[place >> 3] >> (place & 7) & 1:
                break
            first = place // STRETCH * (STRETCH // 8)
            whole = int(np.bitwise_count(bitmap[first : place >> 3]).sum())
            part = int(bitmap[place >> 3]) & ((1 << (place & 7)) - 1)
            place = int(directory[place // STRETCH]) + whole + part.bit_count()
        return value

    def all_tokens(self) -> np.ndarray:
        """Every id, in order."""
        values = np.empty(0, np.uint32)
        for digits, bitmap, _ in reversed(self.levels):
            level = digits.astype(np.uint32)
            more = np.unpackbits(bitmap, count=len(digits), bitorder="little").astype(bool)
            level[more] |= values << 8
            values = level
        return values


def _open(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file, with ``file:/x`` read as ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", location))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0, file_tokens: int = 1 << 22
) -> DataFrame:
    """Writes every document's ids, each closed by ``end_id``, in doc_id order.

    ``folder`` must be shared storage that pyarrow can write.  A file is closed
    once it has ``file_tokens`` ids.  Every attempt of a task writes files with
    names of its own; the returned table, one row per file (``path``,
    ``tokens``, and ``start``: the ids in all files before it), names those
    that count.  A null text counts as empty; a null doc_id sorts first.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        part, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, starts, held = [], [], []

        def close() -> pd.DataFrame:
            nonlocal number, size
            name = f"{part:06d}-{number:06d}-{uuid4().hex}.tokens"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(file_bytes(doc_ids, starts, np.concatenate(held)))
            row = pd.DataFrame({"part": [part], "number": [number], "path": [f"{folder}/{name}"], "tokens": [size]})
            doc_ids.clear()
            starts.clear()
            held.clear()
            number, size = number + 1, 0
            return row

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text, end_id)
                doc_ids.append(doc_id)
                starts.append(size)
                held.append(ids)
                size += len(ids)
                if size >= file_tokens:
                    yield close()
        if doc_ids:
            yield close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInPandas(write, "part long, number long, path string, tokens long"), "token-files")
    # One row per file of millions of ids.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Each document of the files, in ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``files`` is the table that ``write_token_files`` returns.  ``start`` counts
    the ids of all documents before; the checksum is over little-endian
    unsigned 32-bit ids.  ``ids`` is left out if ``with_ids`` is off, which saves
    handing every id to Spark.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                system, name = _open(path)
                with system.open_input_file(name) as source:
                    file = TokenFile(source.read())
                ids = file.all_tokens().astype("<u4", copy=False)
                ends = np.append(file.starts[1:], len(ids))
                for first in range(0, len(ends), DOCS_AT_ONCE):
                    chosen = slice(first, first + DOCS_AT_ONCE)
                    texts = [ids[a:b] for a, b in zip(file.starts[chosen], ends[chosen])]
                    columns = {
                        "doc_id": [None if d == NO_ID else d for d in file.doc_ids[chosen].tolist()],
                        "start": start + file.starts[chosen],
                        "n_tokens": [len(t) for t in texts],
                        "ids_crc32": [zlib.crc32(t) for t in texts],
                    }
                    if with_ids:
                        columns["ids"] = [t.astype("int32") for t in texts]
                    yield pd.DataFrame(columns).astype({"doc_id": "Int64"})

    # The rows are small but the files are not: a task for each.
    spread = files.repartition(max(1, files.count()))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return spread.mapInPandas(read, schema)
