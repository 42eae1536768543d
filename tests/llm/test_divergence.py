"""Differences between sources against plain sums over every term."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from refaudit.llm import divergence
from refaudit.llm.divergence import difference, document_source_differences, pair_differences, source_differences


def plain(rows, least: int = 10) -> set[tuple]:
    """(lang, source, part, item, value, rank) from rows of lang, source and text."""
    counts, found = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in ((x or "" for x in row) for row in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang][source].update(terms)
        found[lang].update(set(terms))
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in found[lang].items() if n >= least]

        def shares(count: Counter, kept=kept) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {source: shares(count) for source, count in sources.items()}
        usual = shares(sum(sources.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(sum(f(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(f(p[t], usual[t]), t) for t in kept if sources[source][t] and p[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(items, 1) if part == "pair" or i <= 10}
    return out


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_samples(spark, data_root, sample, monkeypatch):
    monkeypatch.setattr(divergence, "TILE_TERMS", 100)
    folder = os.path.join(data_root, sample)
    rows = document_source_differences(spark, folder).collect()
    assert {tuple(r) for r in rows} == plain(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect())
    assert len(rows) == len({tuple(r) for r in rows})


def test_odd_rows(spark):
    texts = ["A b é-É a", "ÀB b 12 b_b", None, "", "b " * 50_000, "𝒳 ﬁ ﬂ 𝒳"]
    rows = [(lang, source, text, 1) for lang in ("x", None, "") for source in ("s", None, "t") for text in texts] + [("alone", "s", "b", 1), ("few", "s", "a", 1), ("few", "t", None, 1)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, value int")
    assert {tuple(r) for r in source_differences(docs, 2).collect()} == plain([r[:3] for r in rows], 2)
    assert source_differences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [7, 1 << 17])
def test_pairs_of_a_matrix(at_once, monkeypatch):
    monkeypatch.setattr(divergence, "AT_ONCE", at_once)
    draw = np.random.default_rng(3)
    for n, m, filled in ((1, 1, 1.0), (5, 33, 0.1), (33, 5, 0.3), (9, 200, 0.02), (4, 4, 0.0)):
        matrix, here = draw.integers(5, 10**9, (n, m)), draw.random((n, m)) < filled
        unseen = draw.integers(1, 5, n)
        matrix = np.where(here, matrix, unseen[:, None])
        rows, columns = np.nonzero(here)
        want = [[difference(matrix[a], matrix[b]).sum() if a < b else 0 for b in range(n)] for a in range(n)]
        assert pair_differences(rows, columns, matrix[here], unseen, m).tolist() == want
