"""Removed words against a brute-force table of every window."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refaudit.llm.substrings import SuffixAutomaton, deduplicated_documents, without_repeated_spans


def brute_force(rows: list[tuple], n: int) -> Counter:
    split = [(float("inf") if d is None else d, d, (t or "").encode().split()) for d, t in rows]
    first: dict[tuple, float] = {}
    for order, _, w in split:
        for i in range(len(w) - n + 1):
            first[tuple(w[i : i + n])] = min(order, first.get(tuple(w[i : i + n]), order))
    found = Counter()
    for order, doc, w in split:
        gone = {i + k for i in range(len(w) - n + 1) if first[tuple(w[i : i + n])] < order for k in range(n)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        found[doc, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_samples_equal_brute_force(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, deduplicated_documents(spark, folder).collect())) == brute_force(rows, 13)


def test_few_different_words(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(70)))) for i in range(60)]
    rows += [(None, rows[3][1]), (5, rows[5][1]), (5, "a b " * 20), (70, None), (71, ""), (72, "a " * 500)]
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, spans int").repartition(4)
    got = without_repeated_spans(df, 9).select("row.doc_id", "n_words", "n_removed", F.sha2("kept_words", 256))
    assert Counter(map(tuple, got.collect())) == brute_force(rows, 9)
    assert without_repeated_spans(df.limit(0)).count() == 0


def test_automaton_knows_every_run():
    rng = random.Random(2)
    added = [[rng.randrange(3) for _ in range(rng.randrange(1, 15))] for _ in range(12)]
    automaton = SuffixAutomaton()
    for x in added:
        automaton.add(x)
    runs = {tuple(x[i:j]) for x in added for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
    words = [rng.randrange(4) for _ in range(300)]
    longest = [max((n for n in range(1, i + 2) if tuple(words[i + 1 - n : i + 1]) in runs), default=0) for i in range(len(words))]
    assert automaton.matches(words) == longest


def test_the_rest_of_a_text_keeps_its_form(spark):
    shared = " ".join(f"s{i}" for i in range(12))
    rows = [(1, f"x {shared}"), (2, f"def f():\n    one\n\n{shared}\n    two  three\n"), (3, shared), (4, None), (5, " a\tb "), (6, f"{shared}\n  end")]
    got = without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), 12).selectExpr("row.doc_id", "cast(kept_text as string)")
    assert dict(got.collect()) == {1: rows[0][1], 2: "def f():\n    one\n    two  three\n", 3: "", 4: None, 5: " a\tb ", 6: "\n  end"}
