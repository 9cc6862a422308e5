"""How two tokenizers cut the same texts, and which of their tokens belong together.

Texts that are equal are brought together by a shuffle on the full text, and
each distinct one is tokenised and aligned once.  The tokens of both sides cover
the same bytes; a token of one side and a token of the other are linked where
their bytes overlap.  How often two ids are linked is counted over all texts,
each as often as it occurs, and the measures of a text then go to every document
that has it.

Texts are aligned in blocks of some megabytes.  A block counts each pair of ids
once, however often its texts hold it, so common pairs cost no more to bring
together than rare ones.

The links themselves, several for each word, are never shuffled.  Most of them
are links of common pairs.  These pairs are few at any size of the corpus, so
their counts go to every task and are summed where the links are.  Only links of
rare pairs are joined with their counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from sparkledger.llm.storage import stored
from sparkledger.llm.tokens import byte_letters, default_tokenizer

PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text that are aligned together.
BLOCK = 2 << 20
#: A pair of ids is common if more than one in so many links is its own; no more pairs than that can be.
COMMON = 1 << 20
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TEXT = pa.struct([
    ("digest", pa.binary()), *((name, pa.int64()) for name in MEASURES[:4]), ("groups_sha256", pa.string()),
])
_COLUMNS = "digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_BLOCKS = f"texts array<struct<{_COLUMNS}>>, links binary, pairs array<long>, copies array<long>"


def default_pieces() -> str:
    """The sentence piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


class Aligner:
    """Tokenises texts twice and aligns the tokens."""

    def __init__(self, tokenizer: str, pieces: str):
        self.b = SentencePieceProcessor(model_file=pieces)
        letters = byte_letters()
        vocabulary = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if set(token) <= letters.keys()}
        # Ids are numbered in the order of their merges, which is all that this faster encoder needs.
        self.a = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        tokens = {i: token for token, i in ranks.items()}
        self.bytes_a = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        # Ids as text with what follows them: more ids of the same side, or that side's end in a group.
        self.labels = [
            b"%d%c" % (i, end)
            for table, last in ((self.bytes_a, b"|"), (self.bytes_b, b";"))
            for end in (b",", last)
            for i in range(len(table))
        ]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both sides' ids; none unless both give back the text after a space."""
        a = np.array(self.a.encode_ordinary(" " + text), np.uint32)
        b = np.array(self.b.encode(text, num_threads=1), np.uint32)
        whole = b" " + text.encode()
        for found, table in ((a, self.bytes_a), (b, self.bytes_b)):
            if b"".join(map(table.__getitem__, found.tolist())) != whole:
                return None
        return a, b

    def align(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[tuple], np.ndarray]:
        """Measures of each text, and the linked pairs of ids of all of them in a row."""
        a, b = (np.concatenate(side).astype(np.int64) for side in zip(*texts))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # The token of the other side that holds a token's last byte.
        last_b, last_a = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
        closes_a, closes_b = end_b[last_b] == end_a, end_a[last_a] == end_b
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b

        first_b = np.searchsorted(end_b, end_a - self.sizes[0][a], "right")
        links = last_b - first_b + 1
        before = np.cumsum(links) - links
        other = np.arange(links.sum()) + np.repeat(first_b - before, links)
        pairs = np.repeat(a, links) << 32 | b[other]

        # Each group's ids of one side stand before those of the other.
        through_a = np.cumsum(np.bincount(group_a))
        through_b = np.concatenate(([0], np.cumsum(np.bincount(group_b))))
        labels = np.empty(len(a) + len(b), np.int64)
        labels[np.arange(len(a)) + through_b[group_a]] = a + closes_a * len(self.bytes_a)
        labels[np.arange(len(b)) + through_a[group_b]] = b + closes_b * len(self.bytes_b) + 2 * len(self.bytes_a)

        rows, i, j = [], 0, 0
        for text_a, text_b in texts:
            i, j, start, begun = i + len(text_a), j + len(text_b), i, j
            groups = b"".join(map(self.labels.__getitem__, labels[start + begun : i + j].tolist()))[:-1]
            rows.append((
                len(text_a), len(text_b), int(closes_a[start:i].sum()), int(links[start:i].sum()),
                hashlib.sha256(groups).hexdigest(),
            ))
        return rows, pairs


@lru_cache(maxsize=1)
def aligner(tokenizer: str, pieces: str) -> Aligner:
    """This process's aligner for two tokenizer files."""
    return Aligner(tokenizer, pieces)


def _aligned(texts: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Blocks of aligned texts from ``text, copies, digest``, with each block's pairs counted."""

    def block(found: list[tuple]) -> pa.RecordBatch:
        tool = aligner(tokenizer, pieces)
        rows, links = tool.align([ids for _, _, ids in found])
        coded = pa.array(links).dictionary_encode()
        pairs, at = np.asarray(coded.dictionary), np.asarray(coded.indices)
        copies = np.repeat([copies for _, copies, _ in found], [row[3] for row in rows])
        # Counts stay exact: a double holds whole numbers up to 2**53.
        counts = np.bincount(at, copies, len(pairs)).astype(np.int64)
        measures = [dict(zip(_TEXT.names, (digest, *row))) for (digest, _, _), row in zip(found, rows)]
        # Later steps hold several blocks in memory at once; compressed links take a third of the room.
        packed = pa.compress(at.astype("<u4"), "zstd", asbytes=True)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([measures], pa.list_(_TEXT)),
                pa.array([packed]),
                pa.array([pairs]),
                pa.array([counts]),
            ],
            ["texts", "links", "pairs", "copies"],
        )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, size, found = aligner(tokenizer, pieces), 0, []
        for batch in batches:
            for text, copies, digest in zip(*(batch.column(c) for c in ("text", "copies", "digest"))):
                ids = tool.ids(text.as_py())
                if ids is None:
                    continue
                found.append((digest.as_py(), copies.as_py(), ids))
                size += len(text.as_py())
                if size >= BLOCK:
                    yield block(found)
                    size, found = 0, []
        if found:
            yield block(found)

    return texts.mapInArrow(align, _BLOCKS)


def _common_summed(blocks: DataFrame, common: Broadcast[pd.DataFrame]) -> DataFrame:
    """The texts of ``blocks`` with the sums of their common links, and the pairs of their other links as ``rest``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, links, pairs in zip(*(batch.column(c) for c in ("texts", "links", "pairs"))):
                pairs, n_links = np.asarray(pairs.values), np.asarray(texts.values.field("n_links"))
                links = np.frombuffer(pa.decompress(links.as_py(), 4 * int(n_links.sum()), "zstd"), "<u4")
                starts = np.cumsum(n_links) - n_links
                scores = common.value.reindex(pairs, fill_value=0)
                best, count = (scores[name].to_numpy()[links] for name in ("best", "count"))
                sums = [np.add.reduceat(x, starts) for x in (best, count)]
                # A pair without a count is not common.
                ends = np.cumsum(np.add.reduceat(count == 0, starts, dtype=int))
                rest = pa.ListArray.from_arrays([0, *ends], pairs[links[count == 0]])
                yield pa.RecordBatch.from_arrays(
                    [*texts.values.flatten(), *map(pa.array, sums), rest],
                    [*_TEXT.names, "n_best", "count_sum", "rest"],
                )

    return blocks.select("texts", "links", "pairs").mapInArrow(
        add_up, f"{_COLUMNS}, n_best long, count_sum long, rest array<long>"
    )


def id_pairs(blocks: DataFrame) -> DataFrame:
    """``pair, count, best, common`` of every pair of ids that are linked.

    ``count`` says how many links hold it, ``best`` if its second id has no
    commoner one, and ``common`` if its links are more than one in ``COMMON``.
    """
    each = blocks.select(F.explode(F.arrays_zip("pairs", "copies")).alias("x")).select("x.*")
    counted = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("copies").alias("count"))
    counted = stored(counted, "pair-counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of a vocabulary at most.
    most = counted.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    both = counted.join(F.broadcast(most), second == F.col("second"))
    links = counted.agg(F.sum("count")).first()[0] or 0
    return both.select(
        "pair",
        "count",
        (F.col("count") == F.col("most")).cast("long").alias("best"),
        (F.col("count") > links / COMMON).alias("common"),
    )


def align_tokenizers(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """``doc_id``, ``MEASURES`` and ``groups_sha256`` of every row of ``docs`` (``doc_id, text``).

    ``tokenizer`` is a byte-level BPE file (side A) and ``pieces`` a sentence
    piece model (side B); both read a space before the text.  Where tokens of
    both sides end at the same byte, a group ends.  ``n_links`` counts the pairs
    of an A and a B token that share bytes.  ``count_sum`` adds up how often the
    ids of each link are linked in all documents, and ``n_best`` counts the
    links whose ids are linked as often as any pair with that B id.
    ``groups_sha256`` is the hash of the groups, written like ``1,2|3;4|5``.

    Texts that are null or empty, or that a tokenizer doesn't give back byte for
    byte, have zeros and an empty hash.  Rows that repeat are kept, and count as
    often as they occur.
    """
    tokenizer, pieces = tokenizer or default_tokenizer(), pieces or default_pieces()
    docs = docs.select("doc_id", "text")
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    blocks = stored(_aligned(distinct.select("text", "copies", digest), tokenizer, pieces), "aligned-texts")

    pairs = id_pairs(blocks)
    common = pairs.where("common").select("pair", "count", "best").toArrow().to_pandas().set_index("pair")
    texts = stored(_common_summed(blocks, docs.sparkSession.sparkContext.broadcast(common)), "text-measures")
    rare = texts.select("digest", F.explode("rest").alias("pair")).join(pairs.where("NOT common"), "pair")
    rare = rare.groupBy("digest").agg(F.sum("best").alias("rare_best"), F.sum("count").alias("rare_sum"))
    measures = (
        texts.join(rare, "digest", "left")
        .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
    )
    joined = docs.select("doc_id", digest).join(measures, "digest", "left")
    return joined.select(
        "doc_id",
        *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in MEASURES],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
