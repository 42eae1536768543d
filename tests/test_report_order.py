"""The report comes back in its order even if it fills several files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from refaudit.plans import report
from refaudit.plans.verdicts import best_row_per_referral, classified_rows
from refaudit.sources.tables import Sources


def test_order_of_a_report_in_several_files(spark, sf001, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = report.referral_audit_report(spark, sf001, out_dir=scratch, quota=2000).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len([f for f in os.listdir(f"{scratch}/final_report") if f.startswith("part-")]) > 1
    micros = [F.unix_micros(c).alias(c) for c in ("transaction_at", "referral_at")]
    best = best_row_per_referral(classified_rows(Sources(spark, sf001))).select("referral_id", "report_tier", *micros).collect()
    latest_first = lambda t: (t is None, -(t or 0))
    best.sort(key=lambda r: (r.report_tier, latest_first(r.transaction_at if r.report_tier < 3 else None), latest_first(r.referral_at), r.referral_id))
    n_earned = sum(r.report_tier == 1 for r in best)
    assert [r.referral_id for r in rows] == [r.referral_id for r in best[: max(2000, n_earned)]]
    ids = {r.referral_id: i for i, r in enumerate(sorted(best, key=lambda r: r.referral_id), 1)}
    assert all(r.referral_details_id == ids[r.referral_id] for r in rows)
