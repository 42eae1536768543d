"""Parsing, wall-clock conversion and bucketing give the same answers whatever the
session time zone is."""

from __future__ import annotations

from pyspark.sql import functions as F

from refaudit.functions.times import parse_instant, to_wall_clock
from refaudit.plans import analytics, lookups


def _snapshot(spark, sf001):
    df = spark.createDataFrame(
        [("2024-03-10T06:30:00Z", "America/New_York"), ("2024-05-14T06:17:03+07:00", "Asia/Makassar"),
         ("2024-05-01 05:17:31", "Bad/Zone")],
        "t string, z string",
    )
    values = df.select(
        F.unix_micros(parse_instant("t")).alias("u"),
        F.date_format(to_wall_clock(parse_instant("t"), F.col("z")), "yyyy-MM-dd HH:mm:ss").alias("w"),
    ).collect()
    daily = sorted((str(r.day), r.referrals) for r in analytics.daily_referral_counts(spark, sf001).collect())
    local = sorted(
        (r.referral_id, str(r.referral_at_local)) for r in lookups.local_referral_times(spark, sf001).collect()
    )
    return [tuple(v) for v in values], daily, local


def test_results_do_not_depend_on_session_zone(spark, sf001):
    before = _snapshot(spark, sf001)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = _snapshot(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before[0][0][1] == "2024-03-10 01:30:00"
    assert before[0][1][1] == "2024-05-14 07:17:03"
    assert before[0][2][1] == "2024-05-01 05:17:31"
