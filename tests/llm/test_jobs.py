"""The ready-to-run jobs over a small made-up folder, column by column against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from sparkledger.llm import jobs
from sparkledger.llm.tokens import default_tokenizer


def made_up_documents() -> dict[int, str | None]:
    """Invented words, with copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeiklmnorstué", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 300]))) for _ in range(40)]
    texts += [texts[1], texts[2] + " End.", "Two words", None, "", " \n ", "123 !?", texts[3][:90] + " " + texts[4]]
    return {7 * k + 1: text for k, text in enumerate(texts)}


DOCS = made_up_documents()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def unsigned_crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("texts"))
    langs = ["aa", "bb", None]
    rows = [(k, text, langs[k % 3], "made-up", len(text or "")) for k, text in DOCS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    some = DOCS[8].split()
    items = [("b2", re.sub("[a-z]+", lambda m: m[0].upper(), " ".join(some[:12]))), ("a10", "two, WORDS!"), ("c", None), ("d", "not in any document"), ("e", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows(df) -> dict:
    found = {r.doc_id: r for r in df.collect()}
    assert sorted(found) == sorted(DOCS) and df.count() == len(found)
    return found


def test_benchmark_leaks(spark, folder):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    items = {r.item_id: split(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    found = rows(jobs.benchmark_leaks(spark, folder))
    for k, text in DOCS.items():
        own, hit, names = split(text), set(), set()
        for name, words in items.items():
            size = min(10, len(words))
            for window in [words[i : i + size] for i in range(len(words) - size + 1)] if words else []:
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == window:
                        hit |= set(range(at, at + size))
                        names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[k])[1:] == (len(own), len(hit), len(names), digest, bool(hit)), k
    assert sum(r.contaminated for r in found.values()) >= 2


def test_simhash_groups(spark, folder):
    prints = {}
    for k, text in DOCS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    found = rows(jobs.simhash_groups(spark, folder))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_document_shards(spark, folder):
    found = rows(jobs.document_shards(spark, folder))
    slots = {}
    for k, r in found.items():
        text = (DOCS[k] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, zlib.crc32(text), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_languages(spark, folder):
    for k, r in rows(jobs.document_languages(spark, folder)).items():
        assert r.held_out == (zlib.crc32(str(k).encode()) % 3 == 1)
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") if not re.search(r"[^\W\d_]", DOCS[k] or "") else r.lang_pred in ("aa", "bb", "und")


def test_repeated_strings_removed(spark, folder):
    found, seen = rows(jobs.repeated_strings_removed(spark, folder)), set()
    for k, text in sorted(DOCS.items()):
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, s in enumerate(strings) if s in seen for j in range(50)}
        seen |= set(strings)
        spans = sum(i - 1 not in gone for i in gone)
        kept = hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()
        assert tuple(found[k])[1:] == (len(data), len(gone), spans, kept), k


def test_token_files_and_packing(spark, folder, out_dir):
    encoder = Tokenizer.from_file(default_tokenizer())
    plain = {k: encoder.encode(text or "", add_special_tokens=False).ids for k, text in sorted(DOCS.items())}
    starts = dict(zip(plain, accumulate((len(ids) + 1 for ids in plain.values()), initial=0)))
    found = rows(jobs.token_file_contents(spark, folder, out_dir))
    assert {k: tuple(r)[1:] for k, r in found.items()} == {
        k: (starts[k], len(ids) + 1, unsigned_crc([*ids, 0])) for k, ids in plain.items()
    }

    pieces = jobs.packed_documents(spark, folder).collect()
    reached, filled = dict.fromkeys(plain, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = [*plain[p.doc_id], 1]
        assert p.start == reached[p.doc_id] and p.length > 0 and p.doc_tokens == len(ids)
        assert p.ids_crc32 == unsigned_crc(ids[p.start : p.start + p.length])
        reached[p.doc_id] += p.length
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert reached == {k: len(ids) + 1 for k, ids in plain.items()}
    for parts in filled.values():
        parts.sort()
        ends = list(accumulate((length for _, length in parts), initial=0))
        assert [offset for offset, _ in parts] == ends[:-1] and ends[-1] <= 2048
