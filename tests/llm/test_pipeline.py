"""The pipeline's stages keep clean documents and hand on their columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_stages_in_turn(spark, data_root, scratch, sample):
    folder = os.path.join(data_root, sample)
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("length", F.lit("clash"))
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns, name
        out.write.parquet(f"{scratch}/{i}")
        after = spark.read.parquet(f"{scratch}/{i}")
        assert 0 < after.select("doc_id").distinct().count() <= docs.count(), name
        docs = after
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()


def test_whole_run_of_an_empty_table(spark, data_root, scratch):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(scratch)).count() == 0


def test_rejected_rows_go_though_their_id_stays(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    junk = docs.limit(1).withColumn("text", F.lit("### " * 80))
    good = corpus_pipeline.good_quality(spark, docs, "").limit(1)
    rows = docs.unionByName(junk.withColumn("doc_id", F.lit(good.first().doc_id)))
    kept = corpus_pipeline.good_quality(spark, rows, "")
    assert kept.where(F.col("doc_id") == good.first().doc_id).count() == 1
    assert kept.where(F.col("text").startswith("### ###")).isEmpty()
