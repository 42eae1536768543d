"""Held-out accuracy of the ordinal model, and odd rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from refaudit.llm.grading import N_FEATURES, WordFeatures, above_probabilities, fit_ordinal, graded_documents, ratings_of


def test_held_out_grades(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = ratings_of(spark.read.parquet(f"{folder}/labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    result = graded_documents(docs, ratings.where(~held_out)).join(ratings.where(held_out), "doc_id")
    kept = {r.grade: r.kept for r in result.groupBy("grade").agg(F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert kept[2] > 0.95
    assert kept[0] < 0.1
    assert kept[1] < 0.15


def rated_texts() -> tuple[list[str], list[int]]:
    """Made-up texts of four grades: the higher, the more of their words are 'good'."""
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 4, 400).tolist()
    return [" ".join(f"{'good' if rng.random() < (g + 0.5) / 4 else 'bad'}{rng.integers(12)}" for _ in range(20)) for g in grades], grades


def test_one_score_and_ordered_thresholds():
    texts, grades = rated_texts()
    words = WordFeatures()
    features = [words.of(t.encode()) for t in texts]
    weights, thresholds = fit_ordinal(features, np.array(grades), 4)
    assert weights.shape == (N_FEATURES,)
    assert thresholds.shape == (3,)
    assert (np.diff(thresholds) > 0).all()

    def loss(moved: float, of: int) -> float:
        """Plain negative log-likelihood, with one threshold moved."""
        at, total = [-math.inf, *thresholds, math.inf], 0.0
        at[of + 1] += moved
        for x, g in zip(features, grades):
            score = sum(float(weights[i]) for i in x) * 10 / math.sqrt(len(x))
            above = [1 / (1 + math.exp(min(t - score, 700))) for t in at]
            total -= math.log(above[g] - above[g + 1]) / math.sqrt(grades.count(g))
        return total

    for j in range(3):
        assert loss(0, j) < min(loss(-0.3, j), loss(0.3, j))


def test_grades_equal_a_plain_version(spark):
    texts, grades = rated_texts()
    df = spark.createDataFrame(list(zip(range(400), texts, grades)), "doc_id long, text string, grade int")
    got = {r.doc_id: r for r in graded_documents(df, df.select("doc_id", "grade"), n_grades=4).collect()}
    words = WordFeatures()
    features = [words.of(t.encode()) for t in texts]
    order = sorted(range(400), key=lambda i: (grades[i], features[i].tobytes()))
    weights, thresholds = fit_ordinal([features[i] for i in order], np.array([grades[i] for i in order]), 4)
    for i, x in enumerate(features):
        score = sum(float(weights[j]) for j in x) * 10 / math.sqrt(len(x))
        above = [1 / (1 + math.exp(t - score)) for t in thresholds]
        assert math.isclose(got[i].expected_grade, sum(above), abs_tol=1e-3)
        assert math.isclose(got[i].tail_probability, above[-1], abs_tol=1e-3)
    assert above_probabilities(np.array([-1e9, 1e9]), thresholds).round().tolist() == [[0.0] * 3, [1.0] * 3]


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "", 2), (None, "x y", 3), (2, "a" * 10**6, 4)], "doc_id long, text string, grade int")
    none = spark.createDataFrame([(None, 1), (2, None)], "doc_id long, grade int")
    assert graded_documents(df, none).count() == 4
    assert graded_documents(df.limit(0), none).count() == 0
