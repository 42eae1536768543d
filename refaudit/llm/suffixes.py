"""Suffix-array dedup: passages that repeat across documents, by sparse suffix arrays.

Only suffixes that start at a content-selected position (the smallest hash of a word run among
its neighbours) are kept; a shared passage has such positions at the same places in all its
copies. Suffixes are sorted by their words, hashed in blocks, so that copies become neighbours.
Each suffix brings the hashes of the word runs around it that are as long as a passage must be
and chose its position. A run is repeated if a neighbour of an earlier document has it too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refaudit.llm.words import mixed, shingles, word_hashes

BLOCK = 8
#: Words by which suffixes are sorted.
HEAD = 25


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _long_runs(blocks: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, from the hashes of the blocks that cover it."""
    n = max(0, len(blocks) - width + BLOCK)
    total = np.zeros(n, np.uint64)
    for i in [*range(0, width - BLOCK, BLOCK), width - BLOCK]:
        total = total * _STEP + blocks[i : i + n]
    return mixed(total)


def _suffixes(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, places, heads, runs = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = word_hashes(text.as_py())
                if len(words) < least_words:
                    continue
                blocks, last = shingles(words, BLOCK), shingles(words, HEAD - 2 * BLOCK)
                # Each run chooses the smallest block after which a whole head is still inside it.
                choices = np.lib.stride_tricks.sliding_window_view(blocks[: len(words) - HEAD + 1], least_words - HEAD + 1).argmin(axis=1)
                at, first = np.unique(np.arange(len(choices)) + choices, return_index=True)
                heads.append(np.stack([blocks[at], blocks[at + BLOCK], last[at + 2 * BLOCK]]))
                docs += [doc] * len(at)
                places += first.tolist()
                hashes = _long_runs(blocks, least_words).tobytes()
                runs += [hashes[8 * i : 8 * j] for i, j in zip(first.tolist(), [*first[1:].tolist(), len(choices)])]
            head = np.concatenate([np.empty((3, 0), np.uint64), *heads], axis=1).view(np.int64)
            columns = [pa.array(docs, pa.int64()), pa.array(places, pa.int32()), *map(pa.array, head), pa.array(runs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "a", "b", "c", "runs"])

    return run


def _neighbours(least_words: int):
    """Looks up the runs of each sorted suffix among those of equal suffixes before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = alone = None
        first: dict[int, int] = {}
        for batch in batches:
            out = []
            for doc, at, a, b, c, runs in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if (a, b, c) != head:
                    head, alone, first = (a, b, c), (doc, runs), {}
                    continue
                if alone:
                    first, alone = dict.fromkeys(np.frombuffer(alone[1], np.uint64).tolist(), alone[0]), None
                # All runs of a suffix contain its head, so those found are one passage.
                found = [(i, of) for i, x in enumerate(np.frombuffer(runs, np.uint64).tolist(), at) if (of := first.setdefault(x, doc)) != doc]
                if found:
                    out.append((doc, found[0][0], found[-1][0] + least_words, found[0][1]))
            names, types = ["doc_id", "start", "end", "earlier_doc"], [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 4, types)], names)

    return run


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that a document with a smaller doc_id has too.

    doc_id, start and end (word positions, end excluded) and earlier_doc, one of the documents
    that have (part of) it. The passages hold exactly the words of all runs of ``least_words``
    (25 or more) words that an earlier document has; runs that overlap are one passage. Null
    texts have no words, rows without a doc_id and other columns are ignored, and rows that
    repeat a doc_id are one document.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    suffixes = rows.mapInArrow(_suffixes(least_words), "doc_id bigint, at int, a bigint, b bigint, c bigint, runs binary")
    matches = suffixes.repartition("a", "b").sortWithinPartitions("a", "b", "c", "doc_id", "at").mapInArrow(_neighbours(least_words), "doc_id bigint, start int, end int, earlier_doc bigint")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end")
    apart = F.coalesce(F.col("start") >= F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = matches.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("earlier_doc").alias("earlier_doc")).drop("passage")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that each document shares with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
