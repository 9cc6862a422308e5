"""The one stored ledger: changes by jobs and streams, in any order and repeated."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import entries_df, ledger_df, removals_df, same_rows
from sparkledger import jobs
from sparkledger.plans import store
from sparkledger.schema import LEDGER_COLUMNS
from sparkledger.sources.ledger import read_stored, save_ledger

NOW = dt.datetime(2025, 10, 1, 12)


def entry(number, amount="5", day="2025-03-01"):
    return (number, NOW, "web", "expense", "Gift", amount, None, day)


def begun(spark, out_dir):
    """A store of three rows: t0 in February, t1 and t2 in March."""
    rows = [
        (f"t{n}", f"2025-0{month}-01", "income", "Gift", 1.0, None, "2025-03-01 00:00:00")
        for n, month in enumerate((2, 3, 3))
    ]
    save_ledger(ledger_df(spark, rows), f"{out_dir}/first")
    store.begin(spark, f"{out_dir}/store", f"{out_dir}/first")
    return f"{out_dir}/store"


def stored_ids(spark, root):
    """Entry ids, or transaction ids of rows that came from no entry."""
    return sorted(str(r.entry_id or r.transaction_id) for r in store.current_ledger(spark, root).collect())


def test_changes_build_on_each_other(spark, out_dir):
    root = begun(spark, out_dir)
    store.change(spark, root, entries_df(spark, [entry(1), entry(2), entry(3, "x")]))
    assert stored_ids(spark, root) == ["1", "2", "t0", "t1", "t2"]
    first = {r.entry_id: r.transaction_id for r in store.current_ledger(spark, root).collect()}

    # One booked entry and one older row are deleted; a new entry arrives with redelivered ones.
    gone = removals_df(spark, [(first[1], NOW), ("t0", NOW), ("unknown", NOW)])
    again = entries_df(spark, [entry(1), entry(2), entry(3, "x"), entry(4)])
    store.change(spark, root, again, gone)
    assert stored_ids(spark, root) == ["2", "4", "t1", "t2"]

    # The deleted entry stays deleted, and nothing is doubled, after a full rewrite too.
    store.change(spark, root, merge=True)
    store.change(spark, root, again, gone)
    assert stored_ids(spark, root) == ["2", "4", "t1", "t2"]
    found = {r.transaction_id: (r.removed_count, r.found) for r in store.read_outcomes(spark, root).collect()}
    assert found == {first[1]: (1, True), "t0": (1, True), "unknown": (0, False)}
    assert [r.entry_id for r in store.read_quarantine(spark, root).collect()] == [3]


def test_requests_and_entries_share_one_look_at_the_ledger(spark, out_dir, monkeypatch):
    root = begun(spark, out_dir)
    store.change(spark, root, entries_df(spark, [entry(1), entry(5)]))
    new_rows, looked_up = store._new_rows, []

    def watched(spark, contents, ledger, *others):
        looked_up.extend(str(r.entry_id or r.transaction_id) for r in ledger.collect())
        return new_rows(spark, contents, ledger, *others)

    monkeypatch.setattr(store, "_new_rows", watched)
    # A request that comes twice, one without an id, and one for a row that isn't there.
    gone = removals_df(spark, [("t1", NOW), ("t1", NOW), (None, NOW), ("unknown", NOW)])
    store.change(spark, root, entries_df(spark, [entry(4), entry(5), entry(5)]), gone)
    assert sorted(looked_up) == ["5", "t1"]
    assert stored_ids(spark, root) == ["1", "4", "5", "t0", "t2"]
    # Without any entry the requests still count.
    store.change(spark, root, entries_df(spark, []), removals_df(spark, [("t2", NOW)]))
    assert stored_ids(spark, root) == ["1", "4", "5", "t0"]


def test_deletion_leaves_other_months_files(spark, out_dir):
    root = begun(spark, out_dir)
    before = set(store.current_ledger(spark, root).inputFiles())
    store.change(spark, root, removals=removals_df(spark, [("t1", NOW)]))
    after = set(store.current_ledger(spark, root).inputFiles())
    assert [f for f in before & after if "month_start=2025-02-01" in f]
    assert not [f for f in before & after if "month_start=2025-03-01" in f]
    # An unknown id rewrites nothing.
    store.change(spark, root, removals=removals_df(spark, [("t", NOW), ("T0", NOW)]))
    assert set(store.current_ledger(spark, root).inputFiles()) == after


def test_a_replayed_batch_changes_nothing(spark, out_dir):
    root = begun(spark, out_dir)
    for _ in range(2):
        store.change(spark, root, removals=removals_df(spark, [("t1", NOW)]), batch=("requests", 0))
    assert [(r.removed_count, r.found) for r in store.read_outcomes(spark, root).collect()] == [(1, True)]
    # Another stream has batch numbers of its own.
    store.change(spark, root, removals=removals_df(spark, [("t2", NOW)]), batch=("others", 0))
    assert stored_ids(spark, root) == ["t0"]


def test_many_small_batches_leave_few_files(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "MOST_FOLDERS", 2)
    root = f"{out_dir}/store"
    batches = 6
    for n in range(1, batches + 1):
        store.change(spark, root, entries_df(spark, [entry(n), entry(-n, "no amount")]))
    assert len(store.current_ledger(spark, root).inputFiles()) <= store.MOST_FOLDERS
    assert stored_ids(spark, root) == sorted(str(n) for n in range(1, batches + 1))
    assert store.read_quarantine(spark, root).count() == batches
    unused = store.unused_folders(spark, root)
    assert unused
    in_use = store.current_ledger(spark, root).inputFiles()
    assert not [f for f in in_use for folder in unused if f"/{os.path.basename(folder)}/" in f]


def test_an_overtaken_change_fails(spark, out_dir, monkeypatch):
    root = begun(spark, out_dir)
    stale = store.current_contents(spark, root)
    store.change(spark, root, removals=removals_df(spark, [("t1", NOW)]))
    monkeypatch.setattr(store, "current_contents", lambda *_: stale)
    with pytest.raises(RuntimeError, match="run this change again"):
        store.change(spark, root, removals=removals_df(spark, [("t2", NOW)]))
    monkeypatch.undo()
    assert stored_ids(spark, root) == ["t0", "t2"]


def test_the_last_row_can_be_deleted(spark, out_dir):
    root = begun(spark, out_dir)
    store.change(spark, root, removals=removals_df(spark, [(f"t{n}", NOW) for n in range(3)]))
    assert stored_ids(spark, root) == []
    store.change(spark, root, entries_df(spark, [entry(1)]))
    assert stored_ids(spark, root) == ["1"]


def test_a_store_is_not_kept_in_its_own_input(spark, out_dir):
    begun(spark, out_dir)
    with pytest.raises(ValueError, match="refusing"):
        store.begin(spark, f"{out_dir}/first/store", f"{out_dir}/first")


def test_jobs_share_the_store(spark, data_root, out_dir):
    data = str(data_root / "odd")
    kept = jobs.delete_transactions(spark, data, out_dir).count()
    both = jobs.append_transactions(spark, data, out_dir).count()
    streamed = jobs.stream_ingest(spark, data, out_dir).count()
    assert both == kept + streamed and streamed == jobs.ingest_entries(spark, data, out_dir).count()
    saved = jobs.save_ledger(spark, data, out_dir)
    assert saved.columns == ["month_start", *LEDGER_COLUMNS]
    assert same_rows(saved.drop("month_start").collect(), jobs.stream_deletions(spark, data, out_dir).collect())
    # A report on the store's folder reads the current ledger.
    assert jobs.transaction_count(spark, out_dir).first()[0] == both


def test_saved_month_is_a_date_without_any_readable_day(spark, out_dir):
    ledger = ledger_df(spark, [("a", "soon", "income", "Gift", 1.0, None, "")])
    saved = save_ledger(ledger, f"{out_dir}/copy")
    assert saved.schema["month_start"].dataType.typeName() == "date"
    assert saved.first().month_start is None
    store.begin(spark, f"{out_dir}/store", f"{out_dir}/copy")
    store.change(spark, f"{out_dir}/store", removals=removals_df(spark, [("a", NOW)]))
    assert store.current_ledger(spark, f"{out_dir}/store").count() == 0
    assert read_stored(spark, f"{out_dir}/copy").count() == 1
