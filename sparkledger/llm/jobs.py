"""Ready-to-run jobs over a folder of training-data tables.

Each takes a Spark session and a folder that holds ``documents.parquet`` and
its companions, and applies one operator to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm import (
    alignment,
    decontamination,
    embeddings,
    language,
    packing,
    passages,
    quality,
    repeats,
    sharding,
    simhash,
    token_files,
)
from sparkledger.session import fresh_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    )
    model = language.train_language_model(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.without_repeated_passages(docs)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), with_ids=False)


def token_file_contents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes all documents to token files and reads them back."""
    folder = out_dir or fresh_folder(spark, "tokens")
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(files, with_ids=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and whose."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.with_benchmark_hits(docs, _table(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words()
    return marked.select(
        "doc_id",
        F.col("found.words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, shards of near-equal bytes."""
    sharded = sharding.shard_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight against the good ones, and whether it is sampled."""
    return quality.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings that earlier ones have."""
    docs = _table(spark, data_dir, "documents")
    removed = F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.start)")
    return repeats.without_earlier_strings(docs).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"))
