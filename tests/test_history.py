"""Events carried forward in time, and statuses at the end of each month, on small tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refaudit.operators.asof import last_event_before
from refaudit.plans.history import lead_status_at_referral, month_end_status_counts
from tests.tables import write_tables


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_last_event_of_busy_and_quiet_keys(spark, partitions):
    draw = random.Random(partitions)
    # Half of all rows and events belong to one key; times often coincide, some are missing.
    key = lambda: draw.choice(["busy"] * 9 + [None, *"abcdefgh"])
    time = lambda: draw.choice([None, *range(60)])
    rows = [(i, key(), time()) for i in range(800)]
    events = [(i, key(), time(), draw.choice([None, "x", "y"])) for i in range(300)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = last_event_before(spark.createDataFrame(rows, "row long, k string, t long"), spark.createDataFrame(events, "id long, k string, t long, value string"), "k", "t", tie=F.col("id")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(found) == len(rows)
    for r in found:
        before = [(t, i, v) for i, k, t, v in events if k is not None and k == r.k and None not in (t, r.t) and t <= r.t]
        want = max(before, default=None, key=lambda e: e[:2])
        assert (r.event and (r.event.t, r.event.id, r.event.value)) == want


def referral(name: str, status: int, updated: str, lead: str | None = None, made: str | None = None) -> tuple:
    return (name, made, lead, None, None, None, "Lead", None, None, updated, status)


def test_lead_status(spark, scratch):
    lead = lambda i, who, at, status: (i, who, None, at, "CLUB", None, status)
    tables = {
        "user_referrals": [
            referral("at once", 1, "2024-03-01T00:00:00Z", "a", "2024-02-01T07:00:00+07:00"), referral("early", 1, "2024-03-01T00:00:00Z", "a", "2024-01-01T00:00:00Z"),
            referral("no time", 1, "2024-03-01T00:00:00Z", "a", "N/A"), referral("no lead", 1, "2024-03-01T00:00:00Z", "z", "2024-02-01T00:00:00Z"), referral("timeless", 1, "2024-03-01T00:00:00Z", "b", "2024-02-01T00:00:00Z"),
        ],
        "lead_logs": [lead(1, "a", "2024-02-01T00:00:00Z", "Warm"), lead(2, "a", "2024-02-01T00:00:00Z", None), lead(3, "a", "2024-02-01T00:00:01Z", "Hot"), lead(4, "b", "", "Cold")],
    }
    rows = lead_status_at_referral(spark, write_tables(spark, scratch, tables)).collect()
    assert {r.referral_id: (r.lead_status, r.status_since and r.status_since.month) for r in rows} == {"at once": (None, 2), "early": (None, None), "timeless": (None, None)}


def test_months_without_changes_and_late_versions(spark, scratch):
    versions = [
        referral("a", 1, "2024-01-05T00:00:00Z"), referral("a", 2, "2024-04-30T23:59:59Z"), referral("a", 1, "2024-04-02T00:00:00Z"), referral("a", 2, "2024-04-30T23:59:59Z"),
        referral("b", 1, "2024-02-01T06:59:00+07:00"), referral("b", 9, "2024-02-29T00:00:00Z"), referral("b", 1, "2024-03-31T00:00:00Z"), referral("c", 3, "junk"), referral("d", 1, "2024-06-01T00:00:00Z"), referral("d", 3, "2024-06-01T00:00:00Z"),
    ]
    tables = {"user_referrals": versions, "user_referral_statuses": [(1, "Menunggu", ""), (2, "Berhasil", ""), (3, "Tidak Berhasil", "")]}
    rows = month_end_status_counts(spark, write_tables(spark, scratch, tables)).collect()
    assert Counter({(r.month.month, r.status): r.referrals for r in rows}) == {
        (1, "Menunggu"): 2, (2, "Menunggu"): 1, (2, None): 1, (3, "Menunggu"): 2, (4, "Menunggu"): 1, (4, "Berhasil"): 1, (5, "Menunggu"): 1, (5, "Berhasil"): 1, (6, "Menunggu"): 1, (6, "Berhasil"): 1, (6, "Tidak Berhasil"): 1,
    }
