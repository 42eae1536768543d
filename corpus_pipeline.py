"""Turns raw documents into training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet, and drops or
cuts what its operator finds. The last one packs what is left.

Texts that are null or empty fail the quality rules. Rows that repeat a doc_id are judged each by
itself; of rows that repeat both doc_id and text one stays. Columns beyond those the stages need
are handed on. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm.contamination import benchmark_hits
from refaudit.llm.jaccard import near_duplicate_groups
from refaudit.llm.packing import packed_documents
from refaudit.llm.quality import judged_documents
from refaudit.llm.substrings import without_repeated_spans
from refaudit.session import saved


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id (null included) is in ``ids``."""
    chosen = ids.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")


def _approved(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` whose key is in what ``judge`` returns.

    The key stands in for doc_id and covers the whole row, so that a rejected row goes even if
    another row with its doc_id stays.
    """
    key = F.struct("doc_id", F.xxhash64(*docs.columns).alias("row_hash"))
    good = judge(docs.withColumn("doc_id", key)).select(F.col("doc_id.doc_id").alias("good_id"), F.col("doc_id.row_hash").alias("good_hash"))
    same = docs["doc_id"].eqNullSafe(good["good_id"]) & (F.xxhash64(*(docs[c] for c in docs.columns)) == good["good_hash"])
    return docs.join(good, same, "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _approved(docs, lambda rows: judged_documents(rows).where("kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    return _only(docs, near_duplicate_groups(docs).where("component_id <=> doc_id")).dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of 50 words that an earlier one has; those left empty go.

    The rest of a text keeps its line breaks and indentation.
    """
    cut = without_repeated_spans(docs, keep=tuple(docs.columns)).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text").cast("string"))
    result = cut.select("row.*", text.alias("cut_text")).withColumn("text", F.col("cut_text")).drop("cut_text")
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else result


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _approved(docs, lambda rows: benchmark_hits(rows, benchmark).where("not contaminated"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 4096."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_text),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``, each written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
