"""Source divergence: how differently the sources of each language use its terms.

The counts of terms by source form a wide matrix that is mostly zero. Tasks take tiles of it,
some thousand terms each with all sources, as quadtrees: a square is divided in four until it
holds no count, or a single one. Two sources are compared by going down the tree for both at
once. Where both are empty, every term differs by the same amount, so only the terms are
counted; other places are compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refaudit.operators.joins import broadcast_if_small
from refaudit.session import saved

#: Documents of a language that a term must be in.
LEAST_DOCUMENTS = 10
#: Shares are whole numbers out of this one.
WHOLE = 1_000_000_000
TILE_TERMS = 4096
TOP_TERMS = 10
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 1_000_000
#: Pairs of squares that are divided at once.
AT_ONCE = 1 << 17

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in terms.items():
            seen = documents[lang, source]
            columns = [pa.array([lang] * len(counts)), pa.array([source] * len(counts)), pa.array(counts, pa.binary()), pa.array(counts.values()), pa.array([seen[t] for t in counts])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        terms.clear()
        documents.clear()

    for batch in batches:
        for i, (lang, source, text) in enumerate(zip(*batch.columns, strict=True)):
            words = text.as_py().translate(_LETTERS).split()
            if words:
                group = lang.as_py(), source.as_py()
                terms[group].update(words)
                documents[group].update(set(words))
            if i % 100 == 0 and sum(map(len, terms.values())) > HELD_TERMS:
                yield from counted()
    yield from counted()


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, term and its counts by source (source, n), for terms in enough documents of a
    language. Terms are runs of letters and of all characters beyond ASCII, A-Z in lower case."""
    found = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(_count_terms, "lang string, source string, term binary, n bigint, documents bigint")
    # Tasks have added up their own counts, so even the most common term has few rows.
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return by_term.where(F.col("documents") >= least_documents).select("lang", F.col("term").cast("string").alias("term"), "counts")


def shares(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """Smoothed shares of ``total``, as whole numbers; exact for counts of any size."""
    return (1 + WHOLE * (counts.astype(object) + 2) // (total + 2 * n_terms)).astype(np.int64)


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Quadtree:
    """Places (row, column) of a matrix. ``levels[d]`` names, for each square of depth d and
    each of its quarters, the square one deeper, or -1 if the quarter is empty."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, depth: int) -> None:
        codes = np.zeros(len(rows), np.int64)
        for bit in range(depth):
            codes |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        #: Places in the order of the deepest squares.
        self.order = np.argsort(codes)
        self.levels = []
        squares = np.zeros(1, np.int64)
        for level in reversed(range(depth)):
            inner = np.unique(codes >> (2 * level))
            quarters = np.full(4 * len(squares), -1)
            quarters[4 * np.searchsorted(squares, inner >> 2) + (inner & 3)] = np.arange(len(inner))
            self.levels.append(quarters)
            squares = inner

    def quarter(self, level: int, square: np.ndarray, row: int, column: int) -> np.ndarray:
        return np.where(square < 0, -1, self.levels[level][4 * square + 2 * row + column])


def pair_differences(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, unseen: np.ndarray, n_columns: int) -> np.ndarray:
    """For rows a < b of a matrix of shares, the sum of ``difference`` over all columns.

    ``values`` are the shares at the places (rows, columns); ``unseen`` is the share that each
    row has everywhere else.
    """
    n = len(unseen)
    depth = int(max(n, n_columns) - 1).bit_length()
    tree = Quadtree(rows, columns, depth)
    values = values[tree.order]
    sides = [(n + (1 << d) - 1) >> d for d in range(depth + 1)]
    #: Columns in which both of two squares are empty, by the size of the squares.
    empty = [np.zeros((side, side), np.int64) for side in sides]
    total = np.zeros((n, n), np.int64)
    root = np.full(1, 0 if len(rows) else -1)
    start = np.zeros(1, np.int64)
    waiting = [(0, root, root, start, start, start)]
    while waiting:
        level, x, y, a, b, c = waiting.pop()
        if len(a) > AT_ONCE:
            half = len(a) // 2
            waiting += [(level, *(v[:half] for v in (x, y, a, b, c))), (level, *(v[half:] for v in (x, y, a, b, c)))]
            continue
        left = depth - level
        width = np.minimum((c + 1) << left, n_columns) - (c << left)
        none = (x < 0) & (y < 0)
        np.add.at(empty[left], (a[none], b[none]), width[none])
        x, y, a, b, c = (v[~none] for v in (x, y, a, b, c))
        if left == 0:
            p, q = np.where(x < 0, unseen[a], values[x]), np.where(y < 0, unseen[b], values[y])
            np.add.at(total, (a, b), difference(p, q))
            continue
        quarters = []
        for i, j, k in np.ndindex(2, 2, 2):
            inner = tree.quarter(level, x, i, k), tree.quarter(level, y, j, k), 2 * a + i, 2 * b + j, 2 * c + k
            inside = (inner[2] <= inner[3]) & (inner[3] << (left - 1) < n) & (inner[4] << (left - 1) < n_columns)
            quarters.append([v[inside] for v in inner])
        waiting.append((level + 1, *map(np.concatenate, zip(*quarters, strict=True))))
    for d in reversed(range(depth)):
        empty[d] += empty[d + 1].repeat(2, 0).repeat(2, 1)[: len(empty[d]), : len(empty[d])]
    return np.triu(total + empty[0] * difference(unseen[:, None], unseen[None, :]), 1)


def _compare_tile(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of ``groups`` over the terms of one tile, and each group's terms
    that it uses most beyond its language."""
    groups = groups.sort_values("source", ignore_index=True)
    lang, names, n_terms = groups["lang"][0], groups["source"].to_numpy(), int(groups["n_terms"][0])
    terms, columns = np.unique(counts["term"].to_numpy(str), return_inverse=True) if len(counts) else (np.empty(0, str), np.empty(0, np.int64))
    if not len(terms):
        pairs = np.zeros((len(names), len(names)), np.int64)
        tops = []
    else:
        rows = pd.Index(names).get_indexer(counts["source"])
        n = counts["n"].to_numpy()
        totals = [int(t) for t in groups["total"]]
        values = np.zeros(len(n), np.int64)
        for i, total in enumerate(totals):
            values[rows == i] = shares(n[rows == i], total, n_terms)
        unseen = np.array([shares(np.zeros(1, np.int64), total, n_terms)[0] for total in totals])
        pairs = pair_differences(rows, columns, values, unseen, len(terms))
        pairs += pairs.T
        of_lang = np.zeros(len(terms), np.int64)
        np.add.at(of_lang, columns, n)
        usual = shares(of_lang, sum(totals), n_terms)[columns]
        more = pd.DataFrame({"source": names[rows], "part": "term", "item": terms[columns], "value": difference(values, usual)})[values > usual]
        tops = [more.assign(utf8=more["item"].str.encode("utf8")).sort_values(["value", "utf8"], ascending=[False, True]).groupby("source").head(TOP_TERMS).drop(columns="utf8")]
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    found = pd.DataFrame({"source": names[a], "part": "pair", "item": names[b], "value": pairs[a, b]})
    return pd.concat([found, *tops]).assign(lang=lang)


def source_differences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """How much the sources of ``docs`` (lang, source, text; others ignored) differ in their terms.

    Shares of terms are smoothed, out of a billion; two of them, p and q, differ by
    ``(p - q)^2 / (p + q)``, rounded down. Rows of part ``pair`` sum that over all terms of the
    language, for each other source of it. Rows of part ``term`` name the ten terms in which a
    source exceeds its language most. Ranks go from 1 by value, ties by item. Nulls are read as
    empty text. A language without terms has differences of 0. The result has a row for each
    pair of sources, so one task can hold the sums of all pairs of a language.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = saved(term_counts(docs, least_documents), "term-counts")
    counts = terms.select("lang", "term", F.inline("counts"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = broadcast_if_small(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")))
    tiles = (F.col("n_terms") / TILE_TERMS).cast("int") + 1
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "n_terms"])
    heads = groups.withColumn("tile", F.explode(F.sequence(F.lit(0), tiles - 1)))
    dealt = counts.join(sizes, "lang").select("lang", F.pmod(F.hash("term"), tiles).alias("tile"), "term", "source", "n")
    compared = dealt.groupBy("lang", "tile").cogroup(heads.groupBy("lang", "tile")).applyInPandas(_compare_tile, "source string, part string, item string, value bigint, lang string")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def document_source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of ``documents`` differ in the terms of their language."""
    return source_differences(spark.read.parquet(f"{folder}/documents.parquet"))
