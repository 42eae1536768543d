"""The near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from refaudit.llm import jaccard
from refaudit.llm.jaccard import band_edges, band_sketch, most_different, near_duplicate_groups


def brute_force(texts: dict[int, str | None], k: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (small + large - common):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def found(df) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_texts() -> dict[int, str | None]:
    """Groups of copies with few to many edits, of 5 to 400 words, and odd rows."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "one two three", "One two THREE", "É é", "é é"]
    for size in (5, 6, 7, 8, 10, 14, 20, 40, 90, 150, 400):
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(0, max(2, size // 25))) for _ in range(14)]
        texts += [" ".join(base[: size - rng.randrange(1, 1 + size // 5)]) for _ in range(4)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, k, percent):
    texts = made_up_texts()
    df = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, component_id string")
    assert found(near_duplicate_groups(df.repartition(3), k, percent)) == brute_force(texts, k, percent)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_samples_equal_brute_force(spark, data_root, sample):
    df = spark.read.parquet(os.path.join(data_root, sample, "documents.parquet"))
    texts = {r.doc_id: r.text for r in df.collect()}
    assert found(near_duplicate_groups(df, 4, 85)) == brute_force(texts, 4, 85)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "x y"), (3, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 3)]


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_signed_part(percent):
    rng = np.random.default_rng(5)
    edges = band_edges()
    for _ in range(6000):
        n = int(np.exp(rng.uniform(np.log(4), np.log(900))))
        total = rng.integers(0, 2**64, n, np.uint64)
        differ = most_different(2 * n, percent)
        a, b = np.sort(total[: n - int(rng.integers(differ + 1))]), np.sort(total[int(rng.integers(differ + 1)) :])
        common = len(np.intersect1d(a, b))
        if 100 * common < percent * (len(a) + len(b) - common) or np.array_equal(a, b):
            continue
        band = int(np.searchsorted(edges, max(len(a), len(b))))
        x, y = band_sketch(a, band, percent), band_sketch(b, band, percent)
        assert x and y and len(np.intersect1d(x[1], y[1]))


def test_rows_without_ids_join_their_near_copies(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(None, " ".join(words)), (7, " ".join(words[:-1])), (8, "something else")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, 7), (7, 7), (8, 8)}


def test_group_whose_members_link_in_a_chain(spark):
    """Each text moves on by a few words, so the ends of a bucket are not linked to most of it."""
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(words[i * 4 : i * 4 + 120]) for i in range(60)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(near_duplicate_groups(df)) == brute_force(texts, 5, 80)


def test_texts_are_fetched_only_for_pairs_that_may_link(spark, monkeypatch):
    """Texts with a long passage in common share parts, but their sketches differ too much."""
    fetched, saved = [], jaccard.saved

    def counted(df, name):
        out = saved(df, name)
        if name == "candidate-sets":
            fetched.append(out.count())
        return out

    monkeypatch.setattr(jaccard, "saved", counted)
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(n, passage + "".join(f" t{n}x{i}" for i in range(60))) for n in range(30)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == set(range(30))
    assert sum(fetched) == 0
