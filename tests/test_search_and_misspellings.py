"""The search index against plain search, and misspelt names against all pairs."""

from __future__ import annotations

import collections
import random

import pytest

from helpers import ledger_df
from sparkledger import jobs
from sparkledger.operators.misspellings import misspelt_categories
from sparkledger.operators.selection import search_transactions
from sparkledger.plans.search_index import build_search_index, search_indexed


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def misspelt(counts, times, shortest):
    """Compares every name with every other."""
    counts = {name: n for name, n in counts.items() if name and len(name) >= shortest}
    for a, n in counts.items():
        near = [(-counts[b], b) for b in counts if one_edit_apart(a, b)]
        if near and -min(near)[0] >= times * n:
            yield a, min(near)[1], n, -min(near)[0]


@pytest.mark.parametrize("seed", range(2))
def test_misspelt_names_are_those_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    names = ["".join(rng.choices("abé😀", k=rng.randint(0, 5))) for _ in range(150)] + [None]
    counts = {name: rng.choice([1, 1, 2, 5, 12]) for name in names}
    rows = [("t", "", "expense", name, 1.0, None, "") for name, n in counts.items() for _ in range(n)]
    ledger = ledger_df(spark, rows)
    for times, shortest in ((2, 1), (5, 3)):
        found = [tuple(r) for r in misspelt_categories(ledger, times, shortest).collect()]
        assert sorted(found) == sorted(misspelt(counts, times, shortest)) != []


def test_misspelt_categories_of_a_ledger(spark, data_root):
    folder = str(data_root / "odd")
    counts = collections.Counter(r.category for r in jobs.load_ledger(spark, folder).select("category").collect())
    found = [tuple(r) for r in jobs.misspelt_categories(spark, folder).collect()]
    assert sorted(found) == sorted(misspelt(counts, 10, 4))


def test_indexed_search_finds_the_same_in_fewer_files(spark, data_root, out_dir):
    ledger = jobs.stored_ledger(spark, str(data_root / "odd"))
    build_search_index(ledger, out_dir, rows_per_block=1000)
    files = len(search_indexed(spark, out_dir, "").inputFiles())
    assert files > 10
    for keyword in ("", "a", "é", "Pi", "%", "_", "\n", "Pizza night", "rocer", "Gift ", "no such text", "😀", "x" * 500):
        found = search_indexed(spark, out_dir, keyword)
        want = search_transactions(ledger, keyword).collect()
        assert collections.Counter(found.collect()) == collections.Counter(want), keyword
    assert len(search_indexed(spark, out_dir, "Pizza night").inputFiles()) <= files / 2
    assert search_indexed(spark, out_dir, "no such text").inputFiles() == []


def test_an_index_is_built_once_and_may_be_empty(spark, data_root, out_dir):
    folder = str(data_root / "sf0.001")
    first = jobs.search_with_index(spark, folder, "Rent", f"{out_dir}/index").collect()
    assert first == jobs.search_transactions(spark, folder, "Rent").collect() != []
    assert jobs.search_with_index(spark, f"{out_dir}/nothing", "Rent", f"{out_dir}/index").collect() == first
    build_search_index(ledger_df(spark, []), f"{out_dir}/empty")
    assert search_indexed(spark, f"{out_dir}/empty", "Rent").count() == 0
