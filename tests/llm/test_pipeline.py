"""The corpus pipeline over a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import table_dir
from tests.llm.rows import documents


def test_stages(spark):
    root = table_dir("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        counts.append(docs.count())
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "test-stage")
        assert docs.columns == columns
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0.7 * counts[0]
    packed = corpus_pipeline.run(spark, root)
    assert packed.count() == docs.count() and {"batch_id", "slot"} < set(packed.columns)


def test_language_stage_without_labels(spark):
    docs = documents(spark, ["some text", "日本", "12 !?", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1}
