"""Streams give the batch answer, across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import same_rows
from sparkledger.sources.ledger import read_stored
from sparkledger.streaming.dashboard import dashboard_rows, dashboard_state, latest_dashboard, start_live_dashboard


def _split(df, folder, parts, key):
    """Writes ``df`` as ``parts`` files, one per call, into ``folder``."""
    bucket = F.abs(F.hash(key)) % parts
    for n in range(parts):
        df.where(bucket == n).coalesce(1).write.mode("append").parquet(folder)
        yield n


def test_live_dashboard_equals_batch(spark, data_root, out_dir):
    ledger = read_stored(spark, str(data_root / "odd" / "ledger.parquet"))
    arriving = os.path.join(out_dir, "ledger-files")
    published, checkpoint = os.path.join(out_dir, "published"), os.path.join(out_dir, "checkpoint")
    for _ in _split(ledger, arriving, 3, "transaction_id"):
        start_live_dashboard(spark, arriving, published, checkpoint, available_now=True).awaitTermination()
    got = latest_dashboard(spark, published)
    want = dashboard_rows(dashboard_state(ledger))
    assert same_rows(got.collect(), want.collect())
