"""Quality classifier: cumulative-link regression of graded ratings on hashed text features.

A text has one score, the sum of the weights of its features, and grades follow each other on
its scale: P(grade > j) is the logistic function of the score less the threshold of j. Weights
and ordered thresholds are fitted together, by maximum likelihood, on a bounded sample of rated
documents; every document is then given its expected grade and the probability of the highest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_FEATURES = 1 << 18
#: Beginnings of words, in characters, that are features too: rare words share them.
BEGINNINGS = (4, 6)
#: A text has a feature for each tenth of its word pairs that repeat earlier ones, and for each
#: fortieth of its bytes that are signs, up to so many.
LEVELS = 10
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_PARTS = re.compile(rb"^(\W*)(.*?)(\W*)$", re.DOTALL)


class WordFeatures(dict):
    """Features of a word: its core in lower case and how it begins, the signs around it, and
    capitals. Those of a text are its words' and how much of it is repetition and signs."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        before, core, after = _PARTS.match(word).groups()
        names = [b"w" + core.lower()] * bool(core) + [b"s" + before + b" " + after] * bool(before or after) + [b"capitals"] * (len(core) > 1 and core.isupper())
        letters = core.lower().decode(errors="replace")
        names += [b"b" + letters[:n].encode() for n in BEGINNINGS if len(letters) > n]
        found = tuple(zlib.crc32(x) % N_FEATURES for x in names)
        if len(self) < 400_000:
            self[word] = found
        return found

    def of(self, text: bytes | None) -> np.ndarray:
        text = text or b""
        words = text.split()
        found = {i for word in {*words} for i in self[word]}
        pairs = max(len(words) - 1, 1)
        shares = {"repeats": 10 * (1 - len({*zip(words, words[1:])}) / pairs) * (len(words) > 1), "signs": 40 * (1 - len(text.translate(None, _SIGNS)) / max(len(text), 1))}
        found |= {zlib.crc32(f"t{name}{i}".encode()) % N_FEATURES for name, share in shares.items() for i in range(1, 1 + min(LEVELS, int(share)))}
        return np.fromiter(found, np.int32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordFeatures()
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array([words.of(x.as_py()).tobytes() for x in batch.column("text")], pa.binary())], ["grade", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scale(n_features: np.ndarray | int) -> np.ndarray:
    """What each feature of a text counts, so that long texts don't get extreme scores."""
    return 10 / np.sqrt(np.maximum(n_features, 1))


def above_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > j) for each score (row) and threshold j (column)."""
    return _sigmoid(scores[:, None] - thresholds)


def _thresholds(first_and_gaps: np.ndarray) -> np.ndarray:
    """Ascending thresholds: the first one, and the logarithms of the distances between them."""
    return np.cumsum(np.r_[first_and_gaps[:1], np.exp(first_and_gaps[1:])])


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 200, least_texts: int = 4, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """One weight for each feature and ``n_grades`` - 1 ascending thresholds, by gradient steps (Adam).

    Texts of a grade count by the square root of its rarity. Features in fewer than
    ``least_texts`` texts weigh nothing: they would only be learnt by heart.
    """
    sizes = np.array([len(x) for x in features], int)
    row, column = np.repeat(np.arange(len(features)), sizes), np.concatenate([np.empty(0, np.int32), *features])
    common = np.bincount(column, minlength=N_FEATURES) >= least_texts
    row, (used, column) = row[common[column]], np.unique(column[common[column]], return_inverse=True)
    value, n, k = _scale(sizes)[row], len(grades), len(used)
    share = np.sqrt(n / (n_grades * np.maximum(np.bincount(grades, minlength=n_grades), 1)))[grades]
    x = np.zeros(k + n_grades - 1)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, rounds + 1 if n else 1):
        p = above_probabilities(np.bincount(row, x[column] * value, minlength=n), _thresholds(x[k:]))
        p = np.hstack([np.ones((n, 1)), p, np.zeros((n, 1))])
        # A text's likelihood is the difference of the two curves beside its grade.
        low, high = p[np.arange(n), grades], p[np.arange(n), grades + 1]
        error, likelihood = share * (1 - low - high), np.maximum(low - high, 1e-9)
        moved = np.bincount(grades + 1, share * high * (1 - high) / likelihood, minlength=n_grades + 1) - np.bincount(grades, share * low * (1 - low) / likelihood, minlength=n_grades + 1)
        later = moved[1:-1][::-1].cumsum()[::-1] / n
        g = np.r_[np.bincount(column, error[row] * value, minlength=k) / n - decay * x[:k], later[:1], later[1:] * np.exp(x[k + 1 :])]
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    weights = np.zeros(N_FEATURES, np.float32)
    weights[used] = x[:k]
    return weights, _thresholds(x[k:])


def graded_documents(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, sample: int = 12_000, least_probability: float = 0.6) -> DataFrame:
    """doc_id, expected_grade, tail_probability (of the highest grade) and kept for each row.

    ``docs`` has doc_id and text; ``ratings`` doc_id and grade (0 to ``n_grades`` - 1; rows
    with a null are ignored). The model is fitted on at most ``sample`` rated documents,
    chosen by a hash of doc_id; rows that repeat a doc_id count once there. Without any
    ratings the model knows nothing and all texts get the same grade. A null text has no
    features. ``kept``: the highest grade has at least ``least_probability``.
    """
    rated = ratings.dropna(subset=["doc_id", "grade"]).groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    text = F.col("text").cast("string").cast("binary").alias("text")
    texts = docs.select("doc_id", text).join(chosen, "doc_id").groupBy("doc_id").agg(F.min(F.struct("grade", "text")).alias("row")).select("row.*")
    rows = sorted((r.grade, bytes(r.features)) for r in texts.mapInArrow(_features, "grade int, features binary").collect())
    fitted = fit_ordinal([np.frombuffer(x, np.int32) for _, x in rows], np.array([g for g, _ in rows], int), n_grades)
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (weights, thresholds) = WordFeatures(), model.value
        for batch in batches:
            found = [words.of(x.as_py()) for x in batch.column("text")]
            p = above_probabilities(np.array([weights[x].sum() * _scale(len(x)) for x in found], float), thresholds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p.sum(1)), pa.array(p[:, -1]), pa.array(p[:, -1] >= least_probability)], ["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, expected_grade double, tail_probability double, kept boolean")


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learnt from the labelled ones."""
    return graded_documents(spark.read.parquet(f"{folder}/documents.parquet"), ratings_of(spark.read.parquet(f"{folder}/labels.parquet")))
