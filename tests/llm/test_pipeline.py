"""The corpus pipeline over a small set of tables, and over odd ones."""

from __future__ import annotations

import shutil

import corpus_pipeline
from sparkledger.llm.storage import stored


def test_every_stage_keeps_the_columns_and_most_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_documents_without_content_run_through(spark, data_root, out_dir):
    shutil.copy(data_root / "sf0.001" / "benchmark.parquet", f"{out_dir}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for rows in ([], [(1, None, None, None, None), (2, "", "en", "x", 0), (None, "a b", "en", None, 3), (3, "a b", "en", None, 3)]):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{out_dir}/documents.parquet")
        corpus_pipeline.run(spark, out_dir).collect()
