"""Choosing training text like a target by importance resampling.

Two generative models over hashed words and word pairs are counted, one from
documents known to be good and one from all documents.  A document's weight is
the logarithm of the ratio of its likelihoods under them.  Adding Gumbel noise
to the weights and keeping the ``k`` largest draws ``k`` documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.sharding import splitters
from sparkledger.llm.storage import stored
from sparkledger.llm.words import ngram_hashes, word_hashes

BUCKETS = 1 << 16
#: Sampling keys are compared in steps of one over this.
STEPS = 1 << 20


def feature_buckets(text: bytes | None) -> np.ndarray:
    """The hash buckets of a text's words and word pairs."""
    words = word_hashes((text or b"").lower())
    features = np.concatenate((words, ngram_hashes(words, 2)))
    return (features >> np.uint64(48)).astype(np.int64)


def log_ratios(docs: DataFrame, is_target: str) -> np.ndarray:
    """Per bucket, the logarithm of its share in target text over that in all text.

    Counts cover every document; each task sends one row per bucket it met.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                found = np.bincount(feature_buckets(text), minlength=BUCKETS)
                raw += found
                if good:
                    target += found
        met = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": met, "raw": raw[met], "target": target[met]})

    texts = docs.select(F.col("text").cast("binary").alias("text"), F.expr(is_target).alias("good"))
    counts = (
        texts.mapInPandas(count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def resample(
    docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0, most_targets: int = 20_000
) -> DataFrame:
    """``doc_id, log_weight, sample_key, kept`` for every document.

    ``labels`` marks good documents (``quality`` 1 and ``toxic`` not 1), the
    target; its model is fitted on ``most_targets`` of them at most, drawn by a
    hash, so that their ids can go to every task and no text is moved.  The model
    of all text counts every document.  ``kept`` marks the sample: ``share`` of all documents, or without
    it the share of good ones among the labelled.  Texts without words have
    weight 0.  The noise depends on ``seed`` and doc_id only.  Without any good
    document there is no target, and everything is kept.
    """
    good = F.col("quality").eqNullSafe(1) & ~F.col("toxic").eqNullSafe(1)
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(good).alias("__good"))
    if share is None:
        share = marks.agg(F.avg(F.col("__good").cast("int"))).first()[0] or 1.0
    texts = docs.select("doc_id", "text")
    targets = marks.where("__good").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most_targets)
    ratios = log_ratios(texts.join(F.broadcast(targets), "doc_id", "left"), "coalesce(__good, false)")
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def weight(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([float(shared.value[feature_buckets(t)].sum()) for t in batch], dtype="float64")

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = texts.select("doc_id", weight(F.col("text").cast("binary")).alias("log_weight"))
    keyed = stored(weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")

    # The key with the wanted number of documents above it, found by counting.
    place = F.floor(F.col("sample_key") * STEPS).cast("long")
    found = splitters(keyed.select((-place).alias("key"), F.lit(1).alias("size")), [share])
    return keyed.withColumn("kept", -place < found[0] if found else F.lit(True))
