"""Near-duplicate documents, passages and embeddings against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from sparkledger.llm import components, embeddings, passages, simhash

DOC = "doc_id long, text string"
WORDS = [f"w{n}" for n in range(400)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def groups(nodes, linked) -> dict:
    """Smallest node reachable from each node, by spreading labels."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(k, k + 1) for k in range(40)], [(0, k) for k in range(1, 30)], [(50, k) for k in range(30)],
    [(1, 2), (2, 1), (1, 2), (3, 4), (None, 5)],
])
def test_components_of_any_shape(spark, links):
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == groups({n for x in real for n in x}, real)


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_document_groups_match_brute_force(spark):
    base = prose(1, 400).split()
    texts = [None, "", "  ", "One", "one", "ÉTÉ été", "two words", *(prose(k, 60) for k in range(2, 20))]
    texts += [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 400, 12)] + [" ".join(base)] * 5
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOC + ", component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: slow_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r.bits % (1 << 64) for k, r in got.items()} == prints
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {k: r.component_id for k, r in got.items()} == groups(prints, near)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups(prints, near).values())


def test_crowded_nodes_are_split_without_losing_links(spark):
    rng = random.Random(5)
    prints = sorted({0b1011 << 60 ^ sum(1 << b for b in rng.sample(range(50), 4)) for _ in range(150)})
    signed = [(p - (1 << 64) if p >> 63 else p, k) for k, p in enumerate(prints)]
    distinct = spark.createDataFrame(signed, "bits long, doc_id long")
    links = [tuple(r) for r in simhash.fingerprint_links(distinct, 2, node_size=20).collect()]
    near = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert groups(range(len(prints)), links) == groups(range(len(prints)), near)


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOC)
    assert simhash.near_duplicates(empty).count() == 0
    assert passages.without_repeated_passages(empty).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([c + rng.normal(scale=s, size=(25, 16)) for c, s in zip(centres, itertools.cycle((0.05, 0.12)))])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors.astype("float32"))]
    rows += [(1000 + k, rows[4][1], 0) for k in range(6)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(2000 + k, v, 0) for k, v in enumerate(odd)] + [(3000, rows[4][1], None), (3001, rows[4][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}

    usable = [(k, np.array(v, float), c) for k, v, c in rows if k < 2000]
    near = [
        (i, j) for (i, a, c), (j, b, d) in itertools.combinations(usable, 2)
        if c == d and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    ]
    want = groups([r[0] for r in rows], near)
    assert len(near) > 100
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_links for k, r in got.items()} == {k: sum(k in x for x in near) for k in want}
    assert all(r.kept == (k == r.component_id) for k, r in got.items())


def test_repeated_passages_are_cut_but_for_the_first(spark):
    passage = prose(100, 60)
    rows = [(k, f"{prose(k, 150)} {passage} {prose(50 + k, 90)}", "x") for k in range(1, 8)]
    rows += [(20, prose(20, 300), "x"), (21, None, "x"), (22, "", "x"), (23, "short text", "x"), (24, "short text", "x")]
    rows += [(30, rows[0][1], "x"), (None, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, DOC + ", removed string")
    got = {r.doc_id: r for r in passages.without_repeated_passages(docs).collect()}
    before = {r[0]: r[1] for r in rows}
    assert {k for k, r in got.items() if r.text == before[k]} == {1, 20, 21, 22, 23, 24, None}
    for k in range(2, 8):
        left = got[k].text.split()
        assert got[k].kept_in == [1] and 45 <= got[k].removed_words <= 62
        assert left[:150] == before[k].split()[:150] and left[-90:] == before[k].split()[-90:]
    assert got[30].text.split() == []


def test_a_passage_with_a_changed_word_is_found(spark):
    passage = prose(7, 120).split()
    changed = [*passage[:60], "other", *passage[61:]]
    docs = spark.createDataFrame(
        [(1, f"{prose(1, 80)} {' '.join(passage)}"), (2, f"{prose(2, 80)} {' '.join(changed)}")], DOC
    )
    assert passages.without_repeated_passages(docs).where("doc_id = 2").first().removed_words > 60


def test_nothing_is_left_of_copied_documents(spark):
    rows = [(k % 40 + 100 * (k // 40), prose(k % 40, 60 + 7 * (k % 40))) for k in range(80)]
    cut = passages.without_repeated_passages(spark.createDataFrame(rows, DOC)).where("doc_id >= 100")
    assert [r.text.split() for r in cut.collect()] == [[]] * 40


def test_short_passages_with_a_changed_word_are_found(spark):
    rows = []
    for k in range(40):
        passage = prose(1000 + k, 50).split()
        changed = [*passage[: 5 + k], "other", *passage[6 + k :]]
        rows += [(k, f"{prose(k, 70)} {' '.join(passage)} {prose(100 + k, 40)}")]
        rows += [(100 + k, f"{prose(200 + k, 33)} {' '.join(changed)} {prose(300 + k, 70)}")]
    cut = passages.without_repeated_passages(spark.createDataFrame(rows, DOC)).where("doc_id >= 100").collect()
    assert all(45 <= r.removed_words <= 53 and r.kept_in == [r.doc_id - 100] for r in cut)


def test_copies_are_found_behind_different_earlier_texts(spark):
    rows = []
    for k in range(20):
        passage = prose(1000 + k, 60).split()
        # Earlier documents have a half each, which is too short to count as repeated.
        rows += [(k, f"{prose(k, 60)} {' '.join(passage[:34])}"), (100 + k, f"{' '.join(passage[26:])} {prose(100 + k, 60)}")]
        rows += [(n + k, f"{prose(n + k, 50)} {' '.join(passage)} {prose(n + k + 50, 50)}") for n in (200, 300, 400)]
    cut = {r.doc_id: r for r in passages.without_repeated_passages(spark.createDataFrame(rows, DOC)).collect()}
    assert all(r.removed_words == 0 for k, r in cut.items() if k < 300)
    assert all(60 <= r.removed_words <= 62 and r.kept_in == [200 + k % 100] for k, r in cut.items() if k >= 300)
