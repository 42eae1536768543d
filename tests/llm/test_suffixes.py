"""Repeated passages against a brute-force table of every run of words."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from refaudit.llm.suffixes import repeated_passages


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_every_long_repeat_is_found(spark, data_root, sample):
    df = spark.read.parquet(os.path.join(data_root, sample, "documents.parquet"))
    texts = {r.doc_id: (r.text or "").encode().split() for r in df.collect()}
    got = defaultdict(set)
    for r in repeated_passages(df).collect():
        got[r.doc_id] |= set(range(r.start, r.end))
    seen, total = set(), 0
    for doc in sorted(texts):
        w = texts[doc]
        runs = [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
        want = {i + k for i, run in enumerate(runs) if run in seen for k in range(50)}
        assert got[doc] == want
        seen.update(runs)
        total += len(want)
    assert total > 1000


def test_only_whole_matches_with_one_document_count(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    # 1,000 documents share 49 words, each between words of its own.
    texts = [f"{line(f'l{i}-', 30)} {line('shared', 49)} {line(f'r{i}-', 30)}" for i in range(1000)]
    # Two lines of 30 words stand in two documents, and only the last one has both.
    texts += [f"{line('one', 30)} x", f"y {line('two', 30)}", f"{line('one', 30)} {line('two', 30)}"]
    # One document has what precedes a line, another what follows it.
    texts += [f"{line('p', 20)} {line('mid', 26)} a", f"b {line('mid', 26)} {line('q', 20)}", f"{line('p', 20)} {line('mid', 26)} {line('q', 20)}"]
    # Two whole passages of two documents touch.
    texts += [line("c", 50), line("d", 55), f"{line('c', 50)} {line('d', 55)}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in repeated_passages(df).collect()) == [(1008, 0, 50, 1006), (1008, 50, 105, 1007)]


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, text, 0), (3, text, 0), (None, text, 0), (4, "x " + text + " y", 0), (5, "a " * 300, 0)], "doc_id long, text string, at int")
    assert [tuple(r) for r in repeated_passages(df).collect()] == [(4, 1, 61, 3)]
    assert repeated_passages(df.limit(0)).count() == 0
