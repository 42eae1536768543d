"""Quality rules: text statistics, and how far a text is from its language's usual make-up.

Two histograms describe a text: characters by class, and how often each very common word
occurs. The reference of a language is the median share of each bar over all its documents,
which junk among them hardly moves, drawn towards that of all texts where a language has few.
A text whose
Jensen-Shannon distance from the reference is too large is rejected: shouted text, symbol
noise and tables differ in characters, word lists and text of another language in common
words. Short texts are only judged by characters, and very short ones not at all, since their
histograms say little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm.lambdas import let
from refaudit.session import saved

#: Very common words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "de", "la", "le", "et", "les", "des", "un", "que", "pour", "qui",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "nicht",
    "el", "y", "los", "se", "del", "las", "por", "con", "para", "su",
]
SPACES = " \t\n\x0b\f\r"
#: Character classes besides lower-case letters, as sets of a regular expression.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "space": SPACES, "stop": r".,;:'\"()\-", "symbol": r"[\p{P}\p{S}]&&[^.,;:'\"()\-]"}
WINDOW = 3
#: Word positions must fit this many bits where repeated windows are first looked for.
POSITION_BITS = 20
_LOW = (1 << POSITION_BITS) - 1


def _left(text: Column, dropped: str) -> Column:
    return F.length(F.regexp_replace(text, dropped, "")).cast("long")


def _repeated(keys: Column, same: Callable[[Column, Column], Column]) -> Column:
    """Elements of a sorted array that are the ``same`` as a neighbour."""
    return F.filter(keys, lambda x, i: F.coalesce(same(x, F.get(keys, i - 1)), F.lit(False)) | F.coalesce(same(x, F.get(keys, i + 1)), F.lit(False)))


def _covered(starts: Column) -> Column:
    """Words in windows that begin at the ascending ``starts``."""
    widths = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
    return F.aggregate(widths, F.lit(0).cast("long"), lambda total, x: total + x)


def _window_hash(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at.cast("int") + k) for k in range(WINDOW)))


def _packed_windows(words: Column) -> Column:
    """Sorted numbers of each window: high bits of its hash, then its position."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.size(words) - WINDOW, F.lit(0)).cast("long"))
    return F.sort_array(F.transform(starts, lambda i: _window_hash(words, i).bitwiseAND(F.lit(~_LOW)).bitwiseOR(i.bitwiseAND(F.lit(_LOW)))))


def _repeat_words(words: Column, packed: Column) -> Column:
    """Words in windows of three that occur twice or more in the text.

    The few windows that share the high bits of their hash with another are compared by the
    whole hash. A text too long for the position bits has all its windows compared so.
    """
    high = lambda x: F.shiftright(x, POSITION_BITS)
    likely = F.transform(_repeated(packed, lambda x, y: high(x) == high(y)), lambda x: x.bitwiseAND(F.lit(_LOW)))
    likely = F.when(F.size(words) <= _LOW, likely).otherwise(F.sequence(F.lit(0).cast("long"), (F.size(words) - WINDOW).cast("long")))
    pairs = F.sort_array(F.transform(likely, lambda i: F.struct(_window_hash(words, i).alias("hash"), i.alias("at"))))
    again = let(pairs, lambda p: F.sort_array(F.transform(_repeated(p, lambda x, y: x["hash"] == y["hash"]), lambda x: x["at"])))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(let(again, _covered))


def _common_counts(words: Column) -> Column:
    """How often each common word occurs, then the number of all other words."""
    found = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(COMMON_WORDS)), "  "), F.lit(" "))
    size = lambda s: F.octet_length(s).cast("long")
    counts = let(found, lambda s: F.array(*((size(s) - size(F.replace(s, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in COMMON_WORDS)))
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    return let(counts, lambda c: F.concat(c, F.array(F.size(words) - total(c))))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return let(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(F.lit(0.0))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of shares."""
    term = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda x, y: (term(x, y) + term(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts and both histograms for each row (doc_id, lang, text).

    Counts of characters are taken from what is left of the text without lower-case letters,
    a small part of it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    pieces = docs.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        F.length(text).cast("long").alias("n_chars"),
        F.regexp_replace(text, r"\p{Ll}+", "").alias("rest"),
        F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]")).alias("lines"),
    )
    classes = [_left(F.col("rest"), f"[^{chars}]+") for chars in CHARACTER_CLASSES.values()]
    counted = pieces.select("*", F.array(F.col("n_chars") - F.length("rest"), *classes).alias("classes"), _packed_windows(F.col("words")).alias("packed"))
    return counted.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.get("classes", F.lit(1 + list(CHARACTER_CLASSES).index("space")))).alias("word_chars"),
        _left(F.col("rest"), r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words"), F.col("packed")).alias("n_repeat_words"),
        _shares(F.col("classes")).alias("characters"),
        _shares(_common_counts(F.col("words"))).alias("common"),
    )


def judged_documents(
    docs: DataFrame,
    max_character_distance: float = 0.19,
    max_word_distance: float = 0.45,
    min_words: int = 50,
    min_words_for_common: int = 100,
    weight_of_all: int = 20,
) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (doc_id, lang, text; others ignored).

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows of three.
    ``kept``: not base_failed, and both distances from the language's reference are within
    their limits. The reference of all texts counts in it like ``weight_of_all`` texts of the
    language, so that a rare language is judged too. A null lang is a language of its own. A null text has no words. Rows that
    repeat a doc_id are judged each for itself.
    """
    stats = saved(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    usual = lambda column, n: F.array(*(F.percentile_approx(F.get(column, F.lit(i)), 0.5, 1000) for i in range(n)))
    usable = stats.where(~failed & (F.col("n_words") >= min_words))
    bars = [usual("characters", len(CHARACTER_CLASSES) + 1).alias("usual_characters"), usual("common", len(COMMON_WORDS) + 1).alias("usual_common")]
    reference = usable.groupBy(F.col("lang").alias("of_lang")).agg(F.count(F.lit(1)).alias("texts"), *bars)
    of_all = usable.agg(*bars).first()
    for column in ("usual_characters", "usual_common"):
        everywhere = F.array(*(F.lit(x).cast("double") for x in of_all[column]))
        drawn = F.zip_with(column, everywhere, lambda own, x: (F.col("texts") * own + weight_of_all * x) / (F.col("texts") + weight_of_all))
        reference = reference.withColumn(column, drawn)
    judged = stats.join(reference, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    judged = judged.withColumn("character_distance", F.when(F.col("n_words") >= min_words, jensen_shannon(F.col("characters"), F.col("usual_characters"))))
    judged = judged.withColumn("word_distance", F.when(F.col("n_words") >= min_words_for_common, jensen_shannon(F.col("common"), F.col("usual_common"))))
    far = (F.coalesce("character_distance", F.lit(0.0)) > max_character_distance) | (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "character_distance", "word_distance"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judged_documents(spark.read.parquet(f"{folder}/documents.parquet"))
