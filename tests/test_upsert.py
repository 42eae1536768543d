"""Keyed upsert of referral versions: newer versions win, reruns change nothing.

Referral ids and people below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from refaudit.operators.upsert import read_keyed, upsert
from refaudit.plans import lookups
from tests.tables import write_tables


def _ref(rid, status, updated, tx=None):
    return (rid, "2024-03-01T10:05:00Z", "e" + rid, "made up", "0812", None, "Lead", "u1", tx, updated, status)


def test_upsert_is_idempotent_and_keeps_newest(spark, tmp_path):
    target = str(tmp_path / "target")
    first = write_tables(spark, str(tmp_path / "a"), {"user_referrals": [
        _ref("a", 1, "2024-03-01T10:00:00Z"), _ref("a", 1, "2024-03-01T10:00:00Z"), _ref("b", 2, "2024-03-02T00:00:00Z"),
    ]})
    one = sorted(map(tuple, lookups.referral_current_state(spark, first, target=target).collect()))
    again = sorted(map(tuple, lookups.referral_current_state(spark, first, target=target).collect()))
    assert one == again and len(one) == 2

    later = write_tables(spark, str(tmp_path / "b"), {"user_referrals": [
        _ref("a", 2, "2024-03-03T00:00:00Z", tx="t"),   # newer: replaces
        _ref("b", 1, "2024-03-01T00:00:00Z"),           # late and older: ignored
        _ref("b", 3, "2024-03-02T00:00:00Z"),           # same time, larger status: replaces
        _ref("c", 1, "2024-03-04T00:00:00Z"),
    ]})
    rows = {r.referral_id: (r.user_referral_status_id, r.transaction_id)
            for r in lookups.referral_current_state(spark, later, target=target).collect()}
    assert rows == {"a": (2, "t"), "b": (3, None), "c": (1, None)}


def test_only_touched_buckets_are_written_and_failures_change_nothing(spark, tmp_path):
    target, schema = str(tmp_path / "target"), "k string, v long"
    latest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    rows = {f"k{i}": i for i in range(100)} | {None: 5}
    frame = lambda values: spark.createDataFrame([*values.items()], schema)
    stored = lambda: {r.k: r.v for r in read_keyed(spark, target, frame(rows).schema).collect()}
    assert stored() == {}
    upsert(frame(rows), target, "k", latest, buckets=8)
    before = set(os.listdir(f"{target}/rows"))
    upsert(frame({"k7": 1000, "new": 1}), target, "k", latest)
    (written,) = set(os.listdir(f"{target}/rows")) - before
    assert len([f for f in os.listdir(f"{target}/rows/{written}") if f.startswith("bucket=")]) <= 2
    assert stored() == rows | {"k7": 1000, "new": 1}

    # The job fails while it writes, after other tasks have written their part.
    broken = lambda df: latest(df).withColumn("v", F.when(F.col("k") == "k3", F.raise_error(F.lit("made up")).cast("long")).otherwise(F.col("v") + 1))
    with pytest.raises(Exception, match="made up"):
        upsert(frame(rows), target, "k", broken)
    assert stored() == rows | {"k7": 1000, "new": 1}
    upsert(frame({}), target, "k", latest)
    upsert(frame({"k3": 77}), target, "k", latest)
    assert stored() == rows | {"k7": 1000, "new": 1, "k3": 77}
