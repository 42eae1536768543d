"""Benchmark decontamination: benchmark passages in documents, found by winnowing.

Every run of ``WINDOW`` words is represented by the smallest hash among its ``GRAM``-word
runs. Equal windows have equal smallest hashes, so a document that shares a window with the
benchmark shares a fingerprint, while neighbouring windows mostly keep the same one: far fewer
rows are joined than there are windows. Hits are then extended: documents with a shared
fingerprint have their whole windows compared with those of the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm.lambdas import let
from refaudit.operators.joins import broadcast_if_small
from refaudit.session import saved

WINDOW = 13
GRAM = 8
#: What separates words: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["doc_id", "text_hash"]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), lambda w: w != "")


def _over_runs(values: Column, size: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every run of ``size`` neighbours in an array, by the run's start; the
    result is empty if the array is shorter. Two runs of half the length, which may overlap, make
    one: a value is combined about log2(size) times."""

    def joined(width: int) -> Column:
        if width == 1:
            return values
        half = (width + 1) // 2
        return let(joined(half), lambda a: F.zip_with(a, F.slice(a, width - half + 1, F.size(a)), combine))

    return F.slice(joined(size), 1, F.greatest(F.size(values) - (size - 1), F.lit(0)))


def _runs(hashes: Column, size: int) -> Column:
    """The hash of every run of ``size`` words, by its first word."""
    return _over_runs(hashes, size, lambda x, y: F.xxhash64(x, y))


def _hashed(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, words, hashes (of words) and grams (hashes of ``GRAM``-word runs) of each text."""
    found = rows.select(*keep, _words(F.coalesce("text", F.lit(""))).alias("words"))
    found = found.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    return found.select("*", _runs(F.col("hashes"), GRAM).alias("grams"))


def _fingerprints() -> Column:
    """Distinct smallest hashes of all windows."""
    return F.array_distinct(_over_runs(F.col("grams"), WINDOW - GRAM + 1, lambda x, y: F.least(x, y)))


def _covered(hits: Column) -> Column:
    """Words inside the (at, size) windows of an ascending array."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    step = lambda s, h: F.struct(
        F.greatest(s["end"], h["at"] + h["size"]).alias("end"), (s["words"] + F.greatest(h["at"] + h["size"] - F.greatest(s["end"], h["at"]), F.lit(0))).alias("words")
    )
    return F.aggregate(hits, start, step, lambda s: s["words"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each row of ``docs`` (doc_id, text) shares with ``benchmark`` (item_id, text).

    n_words; n_hit: words inside windows that also occur in an item; n_items and items: the
    items with such windows, in text order; contaminated: at least a twentieth of the words
    is hit. A window is 13 words of an item, or the whole item if it has fewer. Letters A-Z
    count as a-z. Null texts have no words; rows that repeat a doc_id are judged by their own
    text; items without an id cause hits but are not listed; other columns are ignored.

    An item too short for fingerprints is found by its longest word.
    """
    items = _hashed(benchmark.select("item_id", F.col("text").cast("string").alias("text")), ["item_id"]).where(F.size("words") > 0).checkpoint()
    sizes = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("size")).distinct().collect())
    longest = F.array_max(F.zip_with("words", "hashes", lambda w, h: F.struct(F.length(w).alias("n"), h.alias("hash"))))["hash"]
    marks = items.select(F.explode(F.when(F.size("words") >= WINDOW, _fingerprints()).otherwise(F.array(longest))).alias("mark")).distinct()

    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    marked = F.concat(_fingerprints(), F.array_distinct("hashes")) if sizes and sizes[0] < WINDOW else _fingerprints()
    prints = saved(_hashed(texts, _KEY).select(*_KEY, F.size("words").cast("long").alias("n_words"), marked.alias("marks")), "fingerprints")
    near = prints.select(*_KEY, F.explode("marks").alias("mark")).join(broadcast_if_small(marks), "mark", "left_semi").select(*_KEY).distinct().checkpoint()

    def windows(rows: DataFrame, keep: list[str]) -> DataFrame:
        of_size = lambda n: F.transform(_runs(F.col("hashes"), n), lambda h, i: F.struct(i.alias("at"), F.lit(n).alias("size"), h.alias("window")))
        return rows.select(*keep, F.explode(F.concat(*map(of_size, sizes or [WINDOW]))).alias("w")).select(*keep, "w.*")

    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    of_items = windows(items.withColumn("own_size", F.least(F.size("words"), F.lit(WINDOW))), ["item_id", "own_size"]).where("size = own_size")
    of_items = of_items.select("item_id", "size", "window").distinct().checkpoint()
    found = windows(_hashed(texts.join(broadcast_if_small(near), same(texts, near), "left_semi"), _KEY), _KEY)
    found = found.join(broadcast_if_small(of_items.select("size", "window").distinct()), ["size", "window"], "left_semi").distinct().checkpoint()
    words = found.groupBy(*_KEY).agg(_covered(F.sort_array(F.collect_list(F.struct("at", "size")))).alias("n_hit"))
    listed = found.select(*_KEY, "size", "window").distinct().join(of_items, ["size", "window"]).groupBy(*_KEY).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hits = words.join(listed.withColumnsRenamed({"doc_id": "d", "text_hash": "t"}), F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t"))).drop("d", "t")
    result = prints.drop("marks").join(hits, same(prints, hits), "left").select(
        prints["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
    return result.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document shares with the benchmark; items as a digest of their ids."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return hits.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
