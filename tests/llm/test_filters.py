"""Language, quality, benchmark and URL filters on small made-up tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from sparkledger.llm import decontamination, language, quality, url_rules

DOC = "doc_id long, text string"
SYLLABLES = {"aa": "ka to mi ren su no", "bb": "sch ung lich ein ver", "cc": "ción que los el ña"}


def speech(lang: str, seed: int, words: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart(spark):
    rows = [(k, speech(lang, k, 5 + k % 40), lang) for k in range(240) for lang in [list(SYLLABLES)[k % 3]]]
    docs = spark.createDataFrame(rows, DOC + ", lang string")
    model = language.train_language_model(docs.where("doc_id < 180"))
    judged = language.identify_language(docs.where("doc_id >= 180").withColumn("score", F.lit("x")), model).collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged)
    assert all(0 <= r.score <= 1 for r in judged)

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, speech("bb", 1, 50_000))], DOC)
    got = {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify_language(odd, model).collect()}
    assert got == {1: ("und", True), 2: ("und", True), 3: ("und", True), 4: ("bb", False)}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], DOC + ", lang string")
    got = language.identify_language(docs, language.train_language_model(docs)).first()
    assert (got.lang_pred, got.rejected) == ("und", True)


def test_sample_prefers_text_like_the_good(spark):
    rows = [(k, speech("aa" if k % 4 else "bb", k, 40)) for k in range(200)] + [(900, None), (901, "")]
    labels = [(k, int(k % 4 > 0), 0) for k in range(0, 100)] + [(5, None, None)]
    docs = spark.createDataFrame(rows, DOC).withColumn("kept", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.resample(docs, marks).collect()}
    assert len(got) == len(rows)
    good = [got[k] for k in range(200) if k % 4]
    assert sum(good) >= 0.95 * len(good) and not any(got[k] for k in range(0, 200, 4))
    few = quality.resample(docs, marks, most_targets=20).where("kept").select("doc_id").collect()
    assert sum(r.doc_id % 4 > 0 for r in few if r.doc_id is not None) >= 0.9 * len(good)
    tenth = quality.resample(docs, marks, share=0.1)
    assert tenth.where("kept").count() == round(0.1 * len(rows))
    assert quality.resample(docs.limit(0), marks).count() == 0
    assert quality.resample(docs, marks.limit(0)).where("kept").count() == len(rows)


def slow_hits(text, items, window=10):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    words, hit, found = split(text), set(), set()
    for item, t in items:
        other = split(t)
        size = min(window, len(other))
        for k in range(len(other) - size + 1 if size else 0):
            for n in range(len(words) - size + 1):
                if words[n : n + size] == other[k : k + size]:
                    hit |= set(range(n, n + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def benchmark_case():
    rng = random.Random(8)
    few = ["the", "cat", "Sat", "été", "on", "a-b"]
    items = [(k, " ".join(rng.choices(few, k=rng.choice([0, 2, 5, 11, 14, 25])))) for k in range(12)] + [(12, None)]
    texts = [None, "", "!?"] + [" ".join(rng.choices(few, k=60)) for _ in range(15)]
    texts += [f"{speech('aa', k, 30)}, {items[k][1]}. {speech('cc', k, 30)}" for k in range(12)]
    return items, texts


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_hits_match_brute_force(spark, benchmark_case, block_bytes):
    items, texts = benchmark_case
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], DOC + ", found int")
    marked = decontamination.with_benchmark_hits(
        docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes
    ).select("doc_id", "found.words", decontamination.hit_words().alias("hit"), "found.items")
    assert {r.doc_id: tuple(r)[1:] for r in marked.collect()} == {
        k: slow_hits(t, items) for k, t in enumerate(texts)
    }


def test_benchmark_text_is_cut_out(spark):
    item = speech("aa", 1, 20)
    own = speech("bb", 2, 80)
    docs = spark.createDataFrame([(1, f"{own}\n{item.upper()}! {own}"), (2, item), (3, own), (4, None)], DOC)
    clean = decontamination.decontaminate(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in clean.collect()} == {1: f"{own}\n! {own}", 3: own, 4: None}


def test_given_rules_come_before_mined_ones(spark):
    labelled = [(f"https://www.cheap-{n % 3}.org/shop/{n}", True) for n in range(30)]
    labelled += [(f"https://news.org/shop/{n}", False) for n in range(60)] + [(None, True), ("x", None)]
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, blocked boolean"), min_support=0.05)
    assert mined.count() and all("host:news" not in r.tokens for r in mined.collect())
    urls = {
        "http://CHEAP-9.org/a?b": ("block", None), "http://news.org/shop/1": ("allow", None),
        "http://m.Site.com/en/x#y": ("block", "site.com/en/"), "http://site.com/fr/": ("allow", "com/"),
        "https://cheap-1.com/": ("allow", "com/"), "http://notsite.com": ("allow", None), "no address": ("allow", None),
        None: ("allow", None), "": ("allow", None),
    }
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    given = {"com/": "allow", "site.com/en/": "block"}
    got = url_rules.judge_urls(pages, given, mined).collect()
    assert {r.url: (r.verdict, r.rule) for r in got} == urls
    assert {r.url: (r.host, r.path) for r in got}["http://m.Site.com/en/x#y"] == ("m.site.com", "/en/x")


def test_an_item_without_an_id_is_found_but_not_listed(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "two three"), ("b", "one two"), ("b", "three")], "item_id string, text string")
    found = decontamination.with_benchmark_hits(docs, benchmark).select("found.*").first()
    assert (found["items"], found.starts, found.ends) == (["b"], [0], [3])


def test_a_url_with_many_folders_is_judged_at_once(spark):
    deep = "http://a.example/" + "/".join(f"f{k}" for k in range(40)) + "/page"
    rows = [(deep + str(k), True) for k in range(4)] + [(f"http://b{k}.example/x/", False) for k in range(200)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    mined = url_rules.mine_rules(labelled)
    assert 1 <= mined.count() < 100
    judged = url_rules.judge_urls(labelled, {}, mined)
    assert judged.where("(verdict = 'block') <> blocked").count() == 0
    nothing = labelled.limit(0)
    assert url_rules.judge_urls(nothing, {}, url_rules.mine_rules(nothing)).count() == 0
