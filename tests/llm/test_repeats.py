"""Removal of repeated strings against a plain comparison of all of them."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from sparkledger.llm.repeats import LENGTH, sort_suffixes, without_earlier_strings


def plain_removal(rows):
    first: dict[bytes, int] = {}
    for doc, text in rows:
        for k in range(len(text) - LENGTH + 1):
            string = text[k : k + LENGTH]
            first[string] = min(first.get(string, doc), doc)
    result = []
    for doc, text in rows:
        cut = bytearray(len(text))
        for k in range(len(text) - LENGTH + 1):
            if first[text[k : k + LENGTH]] < doc:
                cut[k : k + LENGTH] = b"\1" * LENGTH
        result.append((doc, bytes(x for x, gone in zip(text, cut) if not gone)))
    return collections.Counter(result)


def made_up_texts():
    """Random letters with shared passages, runs of one letter, copies, and texts around the limit."""
    rng = random.Random(3)

    def letters(n):
        return "".join(rng.choice("abcdü ") for _ in range(n))

    passages = [letters(n) for n in (49, 50, 51, 90, 400)] + ["x" * 70, "ab" * 60]
    texts = [letters(rng.randint(0, 300)) + rng.choice(passages) + letters(rng.randint(0, 60)) for _ in range(60)]
    return [*texts, *texts[:5], "x" * 3000, "", None, passages[0], passages[1], letters(300_000) + passages[4]]


@pytest.mark.parametrize("limits", [(16 << 20, 100_000), (4000, 1)])
def test_exactly_the_repeated_bytes_go(spark, limits):
    """Also with many blocks, and with every key's strings dealt out singly."""
    texts = made_up_texts()
    rows = [(n * 7 % 101, text, "kept") for n, text in enumerate(texts)] + [(3, texts[0], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = without_earlier_strings(docs, *limits).collect()
    plain = [(doc, (text or "").encode()) for doc, text, _ in rows]
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in found) == plain_removal(plain)
    sizes = {doc: len(text) for doc, text in plain}
    for r in found:
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
        assert r.doc_id == 3 or len(r.kept) + sum(x.end - x.start for x in r.removed) == sizes[r.doc_id]


def test_rows_without_an_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a" * 80), (None, "a" * 80), (5, "a" * 80)], "doc_id long, text string")
    assert [len(r.kept) for r in without_earlier_strings(docs).collect()] == [80, 80, 80]
    assert without_earlier_strings(docs.limit(0)).count() == 0


def test_suffixes_are_sorted(spark):
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    data[500:900], data[2000:2300] = data[1500:1900], 97
    text = data.tobytes()
    order, new = sort_suffixes(np.append(data, np.zeros(8, np.uint8)), np.arange(len(data) - LENGTH + 1))
    strings = [text[k : k + LENGTH] for k in order]
    assert strings == sorted(strings)
    assert [k == 0 or strings[k] != strings[k - 1] for k in range(len(strings))] == new.tolist()
