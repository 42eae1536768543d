"""Jobs without reference SQL checked against brute-force pandas versions.

Referral ids below are made up for the test.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from refaudit.plans import fraud, lookups, report
from tests.tables import write_tables


def test_anomaly_features_match_pandas(spark, sf001):
    got = fraud.referrer_anomaly_scores(spark, sf001).toPandas().set_index("referrer_id")
    cur = lookups.referral_current_state(spark, sf001).toPandas()
    rewards = spark.read.parquet(os.path.join(sf001, "referral_rewards.parquet")).toPandas()
    pays = spark.read.parquet(os.path.join(sf001, "paid_transactions.parquet")).toPandas()
    value = rewards.set_index("id")["reward_value"].str.extract(r"([+-]?(?:\d+\.?\d*|\.\d+))")[0].astype(float)
    cur["reward"] = cur["referral_reward_id"].map(value)
    paid = set(pays.loc[pays["transaction_status"].str.strip().str.upper() == "PAID", "transaction_id"])
    cur["rewarded"] = cur["reward"] > 0
    cur["unpaid_reward"] = cur["rewarded"] & ~cur["transaction_id"].isin(paid)
    cur["day"] = cur["referral_at"].dt.date
    cur = cur[cur["referrer_id"].notna()]
    for rid, g in cur.groupby("referrer_id"):
        row = got.loc[rid]
        assert row["referrals"] == len(g)
        assert row["rewarded_share"] == pytest.approx(g["rewarded"].mean())
        assert row["unpaid_reward_share"] == pytest.approx(g["unpaid_reward"].mean())
        assert row["repeat_referee_share"] == pytest.approx(1 - g["referee_id"].nunique() / len(g))
        days = g.groupby("day", dropna=True).size()
        assert row["max_daily_referrals"] == (days.max() if len(days) else 0)
    assert (got["anomaly_score"] >= 0).all()
    top = got["anomaly_score"].idxmax()
    assert got.loc[top, "referrals"] >= got["referrals"].median()


def test_quota_report_and_unreported_partition_the_referrals(spark, sf001):
    chosen = {r.referral_id for r in report.quota_selection(spark, sf001).collect()}
    tiers = report.quota_selection(spark, sf001).groupBy("report_tier").count().collect()
    left = {r.referral_id for r in report.unreported_referrals(spark, sf001).collect()}
    total = {r.referral_id for r in lookups.referral_current_state(spark, sf001).collect()}
    assert chosen.isdisjoint(left) and chosen | left == total
    tier1 = sum(r["count"] for r in tiers if r.report_tier == 1)
    assert len(chosen) == max(tier1, min(report.DEFAULT_QUOTA, len(total)))
    assert len(chosen) == len({r.referral_details_id for r in report.quota_selection(spark, sf001).collect()})


def test_velocity_window_edges(spark, tmp_path):
    import datetime as dt

    from refaudit.plans import fraud

    base = dt.datetime(2024, 5, 1, 8, 0, 0)
    times = [base + dt.timedelta(minutes=30 * i) for i in range(25)]  # 25 referrals in 12 hours
    times += [base + dt.timedelta(hours=24)]                           # exactly 24 h after the first: inside
    times += [base + dt.timedelta(hours=24, seconds=1)] * 2            # two at the same instant, outside
    times += [base + dt.timedelta(days=3)]
    rows = [(f"r{i}", t.strftime("%Y-%m-%dT%H:%M:%SZ"), None, None, None, None, None, "hot", None,
             "2024-06-01T00:00:00Z", 1) for i, t in enumerate(times)]
    rows += [("q1", "2024-05-01T08:00:00Z", None, None, None, None, None, "quiet", None, "2024-06-01T00:00:00Z", 1)]
    folder = write_tables(spark, str(tmp_path / "v"), {"user_referrals": rows})
    got = {r.referrer_id: (r.max_24h, r.window_start) for r in fraud.referrer_velocity(spark, folder).collect()}
    ts = sorted(times)
    best = max((sum(1 for u in ts if t <= u <= t + dt.timedelta(hours=24)), -i) for i, t in enumerate(ts))
    assert got == {"hot": (best[0], ts[-best[1]])}
    # The span starting 30 minutes in holds referrals 2-25, the one at +24 h and the pair at +24 h 1 s.
    assert best[0] == 27
