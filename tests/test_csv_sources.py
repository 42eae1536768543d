"""Reading CSV exports: missing-value tokens, alternative file names, header-only and
missing files; and the column helpers. Ids, names and phones are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from refaudit.operators.columns import conform, prefix_columns
from refaudit.plans import verdicts
from refaudit.sources.schemas import RAW_SCHEMAS
from refaudit.sources.tables import Sources, source_load_report


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def csv_folder(tmp_path):
    d = str(tmp_path)
    _write(d, "user_referrals.csv",
           "referral_at,referral_id,referee_id,referee_name,referee_phone,referral_reward_id,referral_source,"
           "referrer_id,transaction_id,updated_at,user_referral_status_id,extra_note\n"
           '2024-05-01T05:17:31Z,r1,null,"Doe, Jane",NA,NA,Lead,u1,,2024-05-02T00:00:00Z,1,x\n'
           "2024-05-01T06:00:00Z,r2,e2,N/A,0812,1,User Sign Up,u1,t2,2024-05-02T00:00:00Z,2,\n"
           "2024-05-01T07:00:00Z,r3,e3,nan,0813,not a number,Lead,None,t3,2024-05-02T00:00:00Z,3,y\n")
    _write(d, "lead_log.csv", "id,lead_id,source_category,created_at,preferred_location,timezone_location,current_status\n"
                              "1,e1,Online,2024-04-01T00:00:00Z,CLUB,Asia/Jakarta,Fresh\n")
    _write(d, "user_referral_statuses.csv", "id,description,created_at\n")
    _write(d, "referral_rewards.csv", "id,reward_value,created_at,reward_type\n1,10 days,2023-11-02T03:14:00Z,1\n")
    return d


def test_csv_tokens_types_and_files(spark, csv_folder):
    src = Sources(spark, csv_folder, fmt="csv")
    refs = {r.referral_id: r for r in src["user_referrals"].collect()}
    assert src["user_referrals"].columns == RAW_SCHEMAS["user_referrals"].fieldNames()
    assert src["user_referrals"].schema["referral_reward_id"].dataType == LongType()
    assert refs["r1"].referee_id is None and refs["r1"].referee_phone is None and refs["r1"].transaction_id is None
    assert refs["r1"].referee_name == "Doe, Jane" and refs["r1"].referral_reward_id is None
    assert refs["r2"].referee_name is None and refs["r2"].referral_reward_id == 1
    assert refs["r3"].referee_name is None and refs["r3"].referrer_id is None and refs["r3"].referral_reward_id is None
    assert src["lead_logs"].count() == 1
    assert src["user_referral_statuses"].count() == 0
    assert src["paid_transactions"].count() == 0
    assert src["paid_transactions"].schema == RAW_SCHEMAS["paid_transactions"]


def test_pipeline_runs_on_csv(spark, csv_folder):
    got = {r.referral_id: r.business_logic_reason for r in verdicts.referral_verdicts(Sources(spark, csv_folder, fmt="csv")).collect()}
    # No status rows: statuses are unknown, so only the reward decides.
    assert got == {
        "r1": "unknown_invalid_or_unmatched_rules",
        "r2": "invalid_cond_1_reward_positive_status_not_berhasil",
        "r3": "unknown_invalid_or_unmatched_rules",
    }


def test_conform_and_prefix(spark):
    df = spark.createDataFrame([("1", "x", "7")], "id string, old_name string, other string")
    out = conform(df, [("id", LongType()), ("name", StringType()), ("missing", LongType())], {"name": ["old_name"]}, True)
    assert out.columns == ["id", "name", "missing", "other"]
    assert tuple(out.first()) == (1, "x", None, "7")
    p = prefix_columns(df, "referrer_", {"id": "referrer_user_id"}, taken=["referral_id"])
    assert p.columns == ["referrer_user_id", "referrer_old_name", "referrer_other"]
    with pytest.raises(ValueError):
        prefix_columns(df, "", taken=["id"])


def test_large_exports_are_read_in_parts(spark, scratch):
    row = ("x" * 30, "", None, None, None, 1, "a, \"b\"", None, None, "2024-01-01T00:00:00Z", 1)
    df = spark.createDataFrame([row], RAW_SCHEMAS["user_referrals"]).crossJoin(spark.range(20_000)).drop("id")
    df.coalesce(1).write.options(header=True, quoteAll=True, escape='"').csv(f"{scratch}/user_referrals.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200_000)
    try:
        safe, parts = (Sources(spark, scratch, "csv", line_breaks)["user_referrals"] for line_breaks in (True, False))
        assert safe.rdd.getNumPartitions() == 1 < parts.rdd.getNumPartitions()
        assert safe.count() == parts.count() == parts.where(F.col("referral_source") == 'a, "b"').count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_load_report(spark, scratch):
    spark.createDataFrame([(1, "one\nline, \"two\"", "")] * 3, RAW_SCHEMAS["user_referral_statuses"]).write.options(header=True, escape='"').csv(f"{scratch}/user_referral_statuses.csv")
    spark.createDataFrame([], RAW_SCHEMAS["referral_rewards"]).write.options(header=True).csv(f"{scratch}/referral_rewards.csv")
    with pytest.warns(UserWarning) as warned:
        rows = source_load_report(spark, scratch, "csv").collect()
    found = {r.table: tuple(r)[1:] for r in rows}
    assert len(rows) == 7 and found.pop("user_referral_statuses") == (True, 3, 3) and found.pop("referral_rewards") == (True, 0, 4)
    assert found == {t: (False, 0, len(RAW_SCHEMAS[t])) for t in found}
    assert all(any(t in str(w.message) for w in warned) for t in found)
