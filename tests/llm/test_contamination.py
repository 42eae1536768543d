"""Benchmark hits against a brute-force search of every window."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from refaudit.llm.contamination import benchmark_hits, contaminated_documents


def words(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(docs: list[tuple], items: list[tuple]) -> Counter:
    owners = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            owners[tuple(w[i : i + 13])].add(item)
    sizes = sorted({len(x) for x in owners})
    found = Counter()
    for doc, text in docs:
        w = words(text)
        hit, which = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in owners:
                    hit |= set(range(i, i + n))
                    which |= owners[tuple(w[i : i + n])]
        which = sorted(str(x) for x in which if x is not None)
        digest = hashlib.sha256(",".join(which).encode()).hexdigest()
        found[doc, len(w), len(hit), len(which), digest, bool(hit) and 20 * len(hit) >= len(w)] += 1
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_samples_equal_brute_force(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = lambda t, c: [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(*c).collect()]
    want = brute_force(rows("documents", ["doc_id", "text"]), rows("benchmark", ["item_id", "text"]))
    assert Counter(map(tuple, contaminated_documents(spark, folder).collect())) == want


def test_short_items_and_odd_rows(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("ab cd ef GH ij kl mn op É 12".split()) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 4, 5, 6, 12, 13, 14, 20]))) for i in range(25)] + [(3, "ab, cd"), (None, "zz"), (40, None), (41, ""), (42, "?!")]
    docs = [(i, text(rng.randrange(0, 60)) + rng.choice(["", "...", " Zz", "\n" + (items[i % 25][1])])) for i in range(60)]
    docs += [(None, items[20][1]), (7, "same id, other text"), (7, "same id, other text"), (90, None), (91, "--")]
    d = spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, items string")
    b = spark.createDataFrame([(a, b, 1) for a, b in items], "item_id long, text string, doc_id int")
    sha = lambda r: hashlib.sha256(",".join(r["items"]).encode()).hexdigest()
    got = Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, sha(r), r.contaminated) for r in benchmark_hits(d, b).collect())
    assert got == brute_force(docs, items)
    assert benchmark_hits(d.limit(0), b).count() == 0
    assert benchmark_hits(d, b.limit(0)).where("n_hit > 0 or contaminated").count() == 0
