"""Physical-plan checks: no Python evaluation, no cartesian products, windows over the
fact table always partitioned, and filters and column pruning reaching the scan."""

from __future__ import annotations

import os

import pytest

from refaudit.plans import analytics, fraud, lookups, report, verdicts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [verdicts.referral_verdicts, report.audit_report, report.referral_enrichment, analytics.referrer_scorecard,
     lookups.local_referral_times, fraud.self_referrals, analytics.club_monthly_summary],
    ids=lambda f: f.__name__,
)
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job.__name__} plan contains {bad}"
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            assert "windowspecdefinition(specifiedwindowframe" not in line.split("Window [", 1)[1][:60]


def test_current_referrals_prune_columns(spark, sf001):
    df = analytics.top_referrers(spark, sf001)
    scan = [l for l in _plan(df).splitlines() if "FileScan parquet" in l and "user_referrals" in l]
    assert scan, "referral scan missing"
    assert "referee_name" not in scan[0] and "referee_phone" not in scan[0]


def test_filter_pushdown(spark, sf001):
    df = lookups.typed_transactions(spark, sf001).where("transaction_id = 'x'")
    scan = [l for l in _plan(df).splitlines() if "FileScan parquet" in l][0]
    assert "PushedFilters: [IsNotNull(transaction_id), EqualTo(transaction_id,x)]" in scan


def test_verdict_plan_spreads_null_and_hot_keys(spark, sf001):
    plan = _plan(verdicts.referral_verdicts(spark, sf001))
    assert "_null_salt_l" in plan and "_null_salt_r" in plan
    assert "Generate explode" in plan  # the hot referrer's member row, one copy per salt
    assert "WindowGroupLimit" in plan  # latest rows are cut to one per key before shuffling


@pytest.mark.parametrize("job", [verdicts.referral_verdicts, verdicts.unmatched_referrals, report.referral_enrichment], ids=lambda f: f.__name__)
def test_referral_rows_are_shuffled_once(spark, sf001, job):
    """Members, leads and payments are looked up by id pairs that come out of the same shuffle."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only while the job runs
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(job(spark, sf001))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    scans = [l for l in plan.splitlines() if "FileScan parquet [referral_id" in l]
    assert len(scans) == 1 and plan.count("ReusedExchange [referral_at") >= 3
