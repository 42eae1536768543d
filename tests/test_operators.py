"""Generic operators against brute-force answers on hand-made rows, hot and null keys included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from refaudit.operators.joins import broadcast_if_small, left_join_spread_nulls
from refaudit.operators.latest import latest_per_key, newest_first_null_time
from refaudit.operators.running import running_sum
from refaudit.operators.sequence import dense_sequence_ids


def test_dense_sequence_ids(spark):
    rng = random.Random(7)
    keys = [f"{rng.randrange(16**6):06x}" for _ in range(500)] + ["", "Z", "é", None, None]
    keys += keys[:50]  # repeated keys share one id
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.n for r in dense_sequence_ids(df, "k", "n").collect()}
    want = {k: i + 1 for i, k in enumerate(sorted({k for k in keys if k is not None}, key=lambda s: s.encode()))}
    assert got == want


def test_running_sum_matches_python(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randrange(1000), i) for i in range(3000)]
    rows += [(f"g{i % 7}", rng.randrange(50), 3000 + i) for i in range(300)]
    rows += [(None, rng.randrange(10), 4000 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = {r.id: r.c for r in running_sum(df, ["g"], [F.col("t"), F.col("id")], F.lit(1), "c", num_partitions=6).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, (_, _, rid) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            want[rid] = i + 1
    assert got == want


def test_latest_per_key_null_time_counts_latest(spark):
    df = spark.createDataFrame(
        [("a", "2024-01-02", 1), ("a", None, 2), ("a", "2024-01-03", 3), ("b", "2024-01-01", 5), ("b", "2024-01-01", 4)],
        "k string, created_at string, id int",
    )
    got = {r.k: r.id for r in latest_per_key(df, ["k"], newest_first_null_time("created_at")).collect()}
    assert got == {"a": 2, "b": 5}


def test_spread_null_left_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, None if i % 3 == 0 else f"k{i % 5}") for i in range(60)], "i int, k string")
    right = spark.createDataFrame([(f"k{j}", j) for j in range(4)], "rk string, v int")
    got = sorted(tuple(r) for r in left_join_spread_nulls(left, right, "k", "rk").select("i", "v").collect())
    want = sorted(tuple(r) for r in left.join(right, left.k == right.rk, "left").select("i", "v").collect())
    assert got == want


def test_broadcast_if_small_checks_size(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in broadcast_if_small(small, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(big, max_rows=10)._jdf.queryExecution().analyzed().toString().lower()


def test_hot_key_salted_join_equals_plain_join(spark):
    from refaudit.operators.joins import hot_keys

    rows = [(i, "hot" if i % 3 else (None if i % 7 == 0 else f"k{i % 11}")) for i in range(600)]
    left = spark.createDataFrame(rows, "i int, k string")
    right = spark.createDataFrame([("hot", 1), ("k0", 2), ("k5", 3), ("unused", 4)], "rk string, v int")
    hot = hot_keys(left, "k", share=0.2)
    assert hot == ["hot"]
    got = sorted(tuple(r) for r in left_join_spread_nulls(left, right, "k", "rk", hot=hot, hot_spread=8).select("i", "v").collect())
    want = sorted(tuple(r) for r in left.join(right, left.k == right.rk, "left").select("i", "v").collect())
    assert got == want
