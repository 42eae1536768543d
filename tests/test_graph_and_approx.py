"""Graph jobs against brute force on hand-made graphs; approximate jobs within their bounds."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from refaudit.operators.latest import latest_user_rows
from refaudit.plans import analytics, graph
from refaudit.plans.enrich import current_referral_rows
from refaudit.sources.tables import Sources
from tests.tables import write_tables


def _ref(rid, referrer, referee, phone=None):
    return (rid, "2024-01-01T00:00:00Z", referee, "made up", phone, None, "Lead", referrer, None, "2024-01-02T00:00:00Z", 1)


EDGES = [("a", "b"), ("a", "c"), ("b", "d"), ("d", "e"), ("c", "e"), ("x", "y"), ("y", "x"), ("e", "e"), ("f", None)]


def test_chain_depth_and_rank(spark, tmp_path):
    refs = [_ref(f"r{i}", s, t) for i, (s, t) in enumerate(EDGES)]
    folder = write_tables(spark, str(tmp_path / "g"), {"user_referrals": refs})
    edges = {(s, t) for s, t in EDGES if s and t and s != t}
    depth = {r.member_id: r.depth for r in graph.referral_chain_depth(spark, folder).collect()}
    referees = {t for _, t in edges}
    roots = {s for s, _ in edges} - referees
    want, q = {r: 0 for r in roots}, deque(roots)
    while q:
        u = q.popleft()
        for s, t in edges:
            if s == u and t not in want:
                want[t] = want[u] + 1
                q.append(t)
    assert depth == want

    nodes = sorted({n for e in EDGES for n in e if n})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    score = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * sum(score[idx[w]] for w in nodes if not out[w]) / n
        for s, ts in out.items():
            for t in ts:
                new[idx[t]] += 0.85 * score[idx[s]] / len(ts)
        score = new
    got = {r.member_id: r.score for r in graph.referrer_influence_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[m] - score[idx[m]]) <= 1e-3 * score[idx[m]] for m in nodes)


def test_phone_linked_groups(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "p"), {
        "user_logs": [(1, "m1", "n", "+62 811-1", "C", None, None, None), (2, "m2", "n", "0811 1", "C", None, None, None),
                      (3, "m2", "n", "0822", "C", None, None, None), (4, "m9", "n", "", "C", None, None, None)],
        "user_referrals": [_ref("r1", "m1", "e1", "0822"), _ref("r2", "m1", "e2", "0833"), _ref("r3", "m1", "e3", "0833"),
                           _ref("r4", "m1", "e4", "0844"), _ref("r5", "m1", None, "0844")],
    })
    got = {r.member_id: (r.group_id, r.size) for r in graph.phone_linked_accounts(spark, folder).collect()}
    assert got == {"e1": ("e1", 3), "m1": ("e1", 3), "m2": ("e1", 3), "e2": ("e2", 2), "e3": ("e2", 2)}


def test_approximate_jobs_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r.club: r.referees for r in analytics.approx_distinct_referees_by_club(spark, folder).collect()}
    src = Sources(spark, folder)
    users = latest_user_rows(src["user_logs"]).select(F.col("user_id").alias("referrer_id"), F.upper(F.trim("homeclub")).alias("club"))
    exact_rows = current_referral_rows(src).join(users, "referrer_id", "left").groupBy("club").agg(
        F.count_distinct("referee_id").alias("n")).collect()
    for r in exact_rows:
        assert abs(approx[r.club] - r.n) <= 0.05 * r.n

    exact_p = {r.referral_source: r for r in analytics.payment_latency_percentiles(spark, folder).collect()}
    for r in analytics.approx_latency_quantiles(spark, folder).collect():
        assert r.n == exact_p[r.referral_source].n
        for name in ("p50", "p90", "p99"):
            # the approximate value's rank lies within 1% of n of the target rank
            lat = analytics._payment_latencies(src).where(
                F.col("referral_source").eqNullSafe(r.referral_source)).select("latency_hours").collect()
            values = sorted(x[0] for x in lat)
            q = {"p50": 0.5, "p90": 0.9, "p99": 0.99}[name]
            target = math.ceil(q * r.n)
            lo = sum(v < getattr(r, name) for v in values) + 1
            hi = sum(v <= getattr(r, name) for v in values)
            assert lo - 0.01 * r.n - 1 <= target <= hi + 0.01 * r.n + 1

    heavy = {r.referrer_id for r in analytics.approx_heavy_referrers(spark, folder).collect()}
    cur = current_referral_rows(src)
    total = cur.count()
    shares = {r.referrer_id: r.n / total for r in cur.groupBy("referrer_id").agg(F.count("*").alias("n")).collect()
              if r.referrer_id is not None}
    assert {k for k, v in shares.items() if v >= 0.05} <= heavy
    assert all(shares[k] >= 0.04 for k in heavy)

    sample = analytics.audit_sample_by_status(spark, folder)
    per_status = {r.user_referral_status_id: r.n for r in cur.groupBy("user_referral_status_id").agg(F.count("*").alias("n")).collect()}
    for r in sample.groupBy("user_referral_status_id").agg(F.count("*").alias("k")).collect():
        n = per_status[r.user_referral_status_id]
        assert abs(r.k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.count() == analytics.audit_sample_by_status(spark, folder).count()
