"""Token ids, packing, token files and shards: exact round trips."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Digits, Sequence

from sparkledger.llm import packing, sharding, token_files, tokens

DOC = "doc_id long, text string"
# Made-up texts with white space, marks and characters that a splitter could trip over.
ODD = [None, "", " ", "a  b", "a   b \n c", "don't 's", "é à　x", "\x1c a \x1d b", "<|endoftext|> a", "日本 語", "😀 😀  😀"]


@pytest.fixture(scope="module")
def encoder():
    return tokens.encoder(tokens.default_tokenizer())


def test_ids_equal_those_of_whole_texts(encoder):
    rng = random.Random(2)
    made = ["".join(rng.choices("ab '\n\t .é1\u0085😀<|", k=40)) for _ in range(500)]
    for text in [*ODD[1:], *made]:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text, 7).tolist() == [*whole, 7]


def test_new_words_go_straight_to_the_model():
    texts = ["The cat's  mat,\nnot 12 \n\n hats_ .", "élève naïve, ça: Größe!", " they'll 've''s x1y2", "\n", " a "]
    texts += ["".join(random.Random(n).choices("abst 'é9,._\n ", k=60)) for n in range(500)]
    encoder = tokens.TextEncoder(tokens.default_tokenizer(), remembered=10)
    whole, encoder.tokenizer = encoder.tokenizer, None
    for text in texts:
        assert encoder.encode(text, 7).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 7]
    assert len(encoder.known) <= 10


def test_a_tokenizer_that_splits_digits_keeps_its_rules(tmp_path):
    other = Tokenizer.from_file(tokens.default_tokenizer())
    other.pre_tokenizer = Sequence([Digits(individual_digits=True), ByteLevel(add_prefix_space=False)])
    other.save(str(tmp_path / "digits.json"))
    text = "in 1999 and 2024, 100 times"
    found = tokens.TextEncoder(str(tmp_path / "digits.json")).encode(text, 7).tolist()
    assert found == [*other.encode(text, add_special_tokens=False).ids, 7]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 700])
def test_windows_are_even_and_hold_everything_once(count):
    rng = random.Random(count)
    lengths = [rng.randint(1, 2047) for _ in range(count)]
    windows = packing.even_windows(lengths, 2048)
    held = collections.Counter((k, n) for w in windows for k, a, b in w for n in range(a, b))
    assert held == collections.Counter((k, n) for k, size in enumerate(lengths) for n in range(size))
    sums = [sum(b - a for _, a, b in w) for w in windows]
    assert max(sums, default=0) <= 2048
    assert len(windows) <= sum(lengths) / 2048 / 0.99 + 1


def test_packed_pieces_rebuild_every_document(spark, encoder):
    texts = [*ODD, "word " * 9000, *(f"text {n} " * n for n in range(60))]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], DOC + ", length int").repartition(2)
    rows = packing.pack_documents(docs).collect()
    by_doc, by_window = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for k, text in enumerate(texts):
        pieces = sorted(by_doc[k], key=lambda r: r.start)
        assert [i for r in pieces for i in r.ids] == encoder.encode(text, 1).tolist()
    for places in by_window.values():
        reached = 0
        for offset, length in sorted(places):
            assert offset == reached
            reached += length
        assert reached <= 2048
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, encoder, out_dir):
    texts = [*ODD, *(f"number {n} " * (n % 7) for n in range(80))]
    rows = [(3 * k, t) for k, t in enumerate(texts)] + [(None, "no id")]
    random.Random(1).shuffle(rows)
    files = token_files.write_token_files(spark.createDataFrame(rows, DOC), out_dir, file_tokens=100)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert files.count() > 3
    assert [r.doc_id for r in got] == [None, *(3 * k for k in range(len(texts)))]
    reached = 0
    for r, text in zip(got, ["no id", *texts]):
        assert (r.start, r.ids) == (reached, encoder.encode(text, 0).tolist())
        reached += r.n_tokens
    short = token_files.read_token_files(files, with_ids=False)
    assert short.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(short.collect(), key=lambda r: r.start) == [tuple(r)[:4] for r in got]
    nothing = token_files.write_token_files(spark.createDataFrame([], DOC), f"{out_dir}/none")
    assert token_files.read_token_files(nothing).count() == 0


def test_any_token_is_read_on_its_own():
    rng = np.random.default_rng(0)
    ids = np.concatenate((rng.integers(0, 300, 3000), rng.integers(0, 1 << 32, 500), rng.integers(0, 70000, 3000)))
    file = token_files.TokenFile(token_files.file_bytes([4, 9], [0, 10], ids.astype("<u4")))
    assert file.all_tokens().tolist() == ids.tolist()
    assert [file.token(k) for k in range(0, len(ids), 13)] == ids[::13].tolist()


def test_shards_are_even_and_slots_have_no_gap(spark):
    rng = random.Random(4)
    rows = [(n * n * 1000 - 5_000_000, "x" * rng.randint(0, 400), "y") for n in range(3000)] + [(1 << 62, None, "y")]
    docs = spark.createDataFrame(rows, DOC + ", slot string")
    got = sharding.shard_documents(docs, shards=5, part_bytes=30_000).toPandas()
    assert sorted(got["doc_id"]) == sorted(r[0] for r in rows)
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 5 and sums.max() - sums.min() < 1200
    ordered = got.sort_values(["shard", "slot"])
    assert ordered["doc_id"].is_monotonic_increasing
    assert all(g.tolist() == list(range(len(g))) for _, g in ordered.groupby("shard")["slot"])


def test_shards_of_odd_tables(spark):
    assert sharding.shard_documents(spark.createDataFrame([], DOC)).count() == 0
    same = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)], DOC)
    got = sharding.shard_documents(same, shards=3).toPandas()
    assert len(got) == 5 and not got.duplicated(["shard", "slot"]).any()
