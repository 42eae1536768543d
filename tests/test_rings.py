"""Strong components against a plain search, and rings of referrals."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from refaudit.operators.cycles import strong_components
from refaudit.plans.graph import referral_rings
from refaudit.sources.schemas import RAW_SCHEMAS


def plain_components(edges) -> dict:
    """Each node on a cycle with the smallest node that it reaches and is reached by."""
    after, before = defaultdict(set), defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            after[a].add(b)
            before[b].add(a)

    def reached(start, links):
        seen, waiting = {start}, [start]
        while waiting:
            for node in links[waiting.pop()] - seen:
                seen.add(node)
                waiting.append(node)
        return seen

    found = {}
    for node in [*after]:
        if node not in found:
            ring = reached(node, after) & reached(node, before)
            if len(ring) > 1:
                found |= dict.fromkeys(ring, min(ring))
    return found


def ring(first: int, n: int) -> list[tuple[int, int]]:
    return [(first + i, first + (i + 1) % n) for i in range(n)]


def random_graph(seed: int, nodes: int, edges: int) -> list[tuple[int, int]]:
    draw = random.Random(seed)
    return [(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(edges)]


GRAPHS = {
    "a long ring, a long way and two joined rings": ring(0, 400) + [(i, i + 1) for i in range(1000, 1400)] + ring(2000, 30) + ring(3000, 40) + [(2003, 2500), (2500, 3004)],
    "rings that share a node, with loose ends": ring(10, 5) + [(10, 50), (50, 51), (51, 10), (9, 10), (12, 99), (7, 7), (None, 10), (11, None), (10, 11)],
    "sparse": random_graph(1, 300, 330),
    "dense": random_graph(2, 120, 360),
    "many small": [(a + 10 * g, b + 10 * g) for g in range(40) for a, b in random_graph(g, 6, 9)],
    "none": [(1, 2), (1, 3), (2, 3)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_against_plain_search(spark, name):
    edges = GRAPHS[name]
    df = spark.createDataFrame(edges, "a long, b long")
    rows = strong_components(df).collect()
    assert {r.node: r.component for r in rows} == plain_components(edges)
    assert len(rows) == len({r.node for r in rows})


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_referral_rings(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    links = spark.read.parquet(f"{folder}/user_referrals.parquet").select("referrer_id", "referee_id").collect()
    want = plain_components(links)
    sizes = defaultdict(int)
    for first in want.values():
        sizes[first] += 1
    assert {tuple(r) for r in referral_rings(spark, folder).collect()} == {(node, first, sizes[first]) for node, first in want.items()}


def test_no_referrals(spark, scratch):
    spark.createDataFrame([], RAW_SCHEMAS["user_referrals"]).write.parquet(f"{scratch}/user_referrals.parquet")
    assert referral_rings(spark, scratch).count() == 0
