"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, works on all of them
and is written as Parquet before the next begins, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.decontamination import decontaminate
from sparkledger.llm.language import identify_language, train_language_model
from sparkledger.llm.packing import pack_documents
from sparkledger.llm.passages import without_repeated_passages
from sparkledger.llm.simhash import without_near_duplicates
from sparkledger.llm.storage import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, in step with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those whose language can't be told."""
    judged = identify_language(docs, train_language_model(docs))
    return judged.where(~F.col("rejected")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with near-equal fingerprints."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that earlier documents have; drops documents left with nothing."""
    cut = without_repeated_passages(docs)
    return _recounted(cut.where("removed_words = 0 OR text RLIKE '[^ \\t-\\r]'").select(*docs.columns))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages; drops documents that are mostly benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _recounted(decontaminate(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
