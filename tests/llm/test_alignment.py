"""Tokenizer alignment against a plain comparison of byte ranges."""

from __future__ import annotations

import collections
import hashlib
import re

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkledger.llm import alignment
from sparkledger.llm.alignment import align_tokenizers, aligner, default_pieces
from sparkledger.llm.tokens import default_tokenizer

TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "Größe und  Länge\n\tvon Zügen", "日本語 text 🙂", " ",
    "<s> and <|endoftext|> are plain words", "a▁b is not given back", "", None, "internationalisation " * 300,
]


def spans(ids, table):
    end = 0
    for i in ids:
        yield end, (end := end + len(table[i])), i


@pytest.mark.parametrize("common", [1, 50, alignment.COMMON])
def test_measures_of_every_text(spark, monkeypatch, common):
    # None, some and all pairs of these few texts are common.
    monkeypatch.setattr(alignment, "COMMON", common)
    first, second = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=default_pieces())
    first.encode_special_tokens = True
    tool = aligner(default_tokenizer(), default_pieces())
    links, groups = {}, {}
    for n, text in enumerate(TEXTS):
        if not text or "▁" in text:
            continue
        a = list(spans(first.encode(" " + text, add_special_tokens=False).ids, tool.bytes_a))
        b = list(spans(second.encode(text), tool.bytes_b))
        links[n] = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        start, cut = 0, []
        for end in sorted({e for _, e, _ in a} & {f for _, f, _ in b}):
            cut.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)))
            start = end
        groups[n] = (len(a), len(b), cut)
    counts = collections.Counter(pair for pairs in links.values() for pair in pairs)
    most = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs.withColumn("digest", docs.text)).collect()}
    assert len(found) == len(TEXTS)
    for n in range(len(TEXTS)):
        if n not in links:
            assert found[n] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, cut = groups[n]
        best, total = sum(counts[p] == most[p[1]] for p in links[n]), sum(counts[p] for p in links[n])
        digest = hashlib.sha256(";".join(cut).encode()).hexdigest()
        assert found[n] == (n_a, n_b, len(cut), len(links[n]), best, total, digest)


def test_links_are_not_shuffled(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    plan = align_tokenizers(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and not re.search(r"\blinks#", plan)


def test_a_table_without_any_text(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(r) for r in align_tokenizers(docs).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert align_tokenizers(docs.limit(0)).count() == 0
