"""Streaming jobs stopped and restarted over growing input equal the batch answers.

Referral ids and people below are made up for the test.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from refaudit.plans import lookups, verdicts
from refaudit.sources.schemas import RAW_SCHEMAS
from refaudit.streaming import streams
from tests.tables import write_tables


def _ref(rid, at, status, updated, referrer="u1", tx=None, reward=None):
    return (rid, at, "e" + rid, "made up", "0812", reward, "Lead", referrer, tx, updated, status)


FIRST = [
    _ref("a", "2024-03-01T10:05:00Z", 1, "2024-03-01T10:05:00Z"),
    _ref("a", "2024-03-01T10:05:00Z", 2, "2024-03-02T00:00:00Z", tx="ta", reward=1),
    _ref("b", "2024-03-01T10:30:00+07:00", 1, "2024-03-01T03:30:00Z"),
    _ref("c", "not recorded", 1, "2024-03-01T12:00:00Z", referrer=None),
]
SECOND = [
    _ref("a", "2024-03-01T10:05:00Z", 1, "2024-03-01T11:00:00Z"),              # late and older: must not win
    _ref("a", "2024-03-01T10:05:00Z", 2, "2024-03-02T00:00:00Z", tx="ta", reward=1),  # exact repeat
    _ref("b", "2024-03-01T11:10:00Z", 3, "2024-03-03T00:00:00Z", referrer="u2"),  # newer, moves hour and referrer
    _ref("d", "2024-03-05T08:00:00Z", 1, "2024-03-05T08:00:00Z"),
]


def _append(spark, folder, rows, mode):
    spark.createDataFrame(rows, RAW_SCHEMAS["user_referrals"]).coalesce(1).write.mode(mode).parquet(
        os.path.join(folder, "user_referrals.parquet")
    )


def test_state_and_hourly_streams_survive_restart(spark, tmp_path):
    folder = str(tmp_path / "src")
    write_tables(spark, folder, {"user_referral_statuses": [(1, "Menunggu", "2023-10-30T09:00:00Z")]})
    _append(spark, folder, FIRST, "overwrite")
    state_dirs = dict(target=str(tmp_path / "state"), checkpoint=str(tmp_path / "state_ck"))
    hourly_dirs = dict(target=str(tmp_path / "hourly"), checkpoint=str(tmp_path / "hourly_ck"))
    streams.referral_state_stream(spark, folder, max_files_per_trigger=1, **state_dirs)
    streams.referrer_hourly_stream(spark, folder, max_files_per_trigger=1, **hourly_dirs)

    _append(spark, folder, SECOND, "append")
    state = streams.referral_state_stream(spark, folder, max_files_per_trigger=1, **state_dirs)
    hourly = streams.referrer_hourly_stream(spark, folder, max_files_per_trigger=1, **hourly_dirs)
    # A rerun with no new input changes nothing.
    again = streams.referral_state_stream(spark, folder, **state_dirs)

    batch = lookups.referral_current_state(spark, folder).select(*streams.REFERRAL_STATE_COLUMNS)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))
    assert {r.referral_id: r.user_referral_status_id for r in state.collect()} == {"a": 2, "b": 3, "c": 1, "d": 1}

    counts = {(r.referrer_id, r.hour_start.hour, r.hour_start.day): r.referrals for r in hourly.collect()}
    assert counts == {("u1", 10, 1): 1, ("u1", 3, 1): 1, ("u2", 11, 1): 1, ("u1", 8, 5): 1}


def test_tied_versions_choose_as_the_batch_job_does(spark, tmp_path):
    folder = str(tmp_path / "src")
    at = "2024-03-01T10:05:00Z"
    rows = [_ref("a", at, 2, at, tx="t1"), _ref("a", at, 2, at, tx="t2"), _ref("b", at, 1, at, referrer=None), _ref("b", at, 1, at)]
    rows += [_ref("c", "2024-03-01T10:06:00+07:00", 1, None, tx="t1"), _ref("c", at, 1, None, tx="t0"), _ref("c", at, None, at)]
    write_tables(spark, folder, {"user_referral_statuses": [(1, "Menunggu", "2023-10-30T09:00:00Z")]})
    _append(spark, folder, rows, "overwrite")
    streamed = streams.referral_state_stream(spark, folder)
    batch = lookups.referral_current_state(spark, folder).select(streamed.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


def test_latest_log_and_payment_match_streams(spark, tmp_path):
    folder = str(tmp_path / "src")
    write_tables(spark, folder, {
        "user_referral_logs": [
            (1, "a", None, "2024-03-01T10:00:00Z", "TRUE"), (2, "a", None, None, "false"),
            (3, "b", None, "2024-03-01T10:00:00Z", "yes"), (3, "b", None, "2024-03-01T10:00:00Z", "yes"),
            (4, "b", None, "2024-03-01T09:00:00Z", "0"),
        ],
        "user_referrals": FIRST + SECOND,
        "paid_transactions": [
            ("ta", "paid", "2024-03-02T10:05:00Z", "X", None, "NEW"),    # within seven days
            ("ta", "PAID", "2024-03-09T10:05:01Z", "X", None, "NEW"),    # a second too late
            ("ta", "PAID", "2024-03-01T10:04:59Z", "X", None, "NEW"),    # before the referral
        ],
    })
    logs = {r.user_referral_id: (r.log_id, r.granted) for r in streams.latest_log_stream(spark, folder).collect()}
    assert logs == {"a": (2, False), "b": (3, True)}
    matches = streams.payment_match_stream(spark, folder).collect()
    assert [(m.referral_id, m.transaction_id, m.status) for m in matches] == [("a", "ta", "PAID")]


def test_verdict_stream_equals_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    got = streams.reason_counts_stream(spark, folder, target=str(tmp_path / "t"), checkpoint=str(tmp_path / "c"))
    want = verdicts.reason_counts(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.agg(F.sum("referrals")).first()[0] == lookups.referral_current_state(spark, folder).count()


def test_verdicts_follow_late_payments(spark, tmp_path):
    folder = str(tmp_path / "src")
    write_tables(spark, folder, {
        "user_referral_statuses": [(1, "Menunggu", "2023-10-30T09:00:00Z"), (2, "Berhasil", "2023-10-30T09:00:00Z")],
        "referral_rewards": [(5, "none", "2023-10-30T09:00:00Z", 2)],
        "user_referrals": [_ref("a", "2024-03-01T10:05:00Z", 2, "2024-03-02T00:00:00Z", tx="ta", reward=5),
                           _ref("b", "2024-03-01T10:05:00Z", 1, "2024-03-02T00:00:00Z")],
        "paid_transactions": [("zz", "PAID", "2024-03-01T10:00:00Z", "X", None, "NEW")],
    })
    dirs = dict(target=str(tmp_path / "v"), checkpoint=str(tmp_path / "v_ck"))
    first = {r.referral_id: r.business_logic_reason for r in streams.verdict_upsert(spark, folder, **dirs).collect()}
    assert first == {"a": "invalid_cond_4_berhasil_but_no_reward", "b": "valid_cond_2_pending_or_failed_no_reward"}

    late_payment = [("ta", "PAID", "2024-03-01T11:00:00Z", "X", None, "NEW")]
    spark.createDataFrame(late_payment, RAW_SCHEMAS["paid_transactions"]).write.mode("append").parquet(
        os.path.join(folder, "paid_transactions.parquet")
    )
    second = {r.referral_id: r.business_logic_reason for r in streams.verdict_upsert(spark, folder, **dirs).collect()}
    assert second == {"a": "invalid_cond_3_no_reward_but_paid_transaction", "b": "valid_cond_2_pending_or_failed_no_reward"}


def test_counts_after_every_batch_and_restart(spark, sf001, tmp_path):
    folder, dirs = str(tmp_path / "src"), (str(tmp_path / "target"), str(tmp_path / "checkpoint"))
    for table in ("user_referral_statuses", "referral_rewards", "user_logs", "lead_logs", "user_referral_logs", "paid_transactions"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    versions = spark.read.schema(RAW_SCHEMAS["user_referrals"]).parquet(f"{sf001}/user_referrals.parquet").orderBy("updated_at").limit(900).collect()
    seen, after = [], {}
    for part in range(3):
        seen.append(versions[300 * part : 300 * part + 300])
        spark.createDataFrame(seen[-1], RAW_SCHEMAS["user_referrals"]).coalesce(1).write.mode("append").parquet(f"{folder}/user_referrals.parquet")
        streams.run_verdict_stream(spark, folder, *dirs, compact_every=2)
        want = {tuple(r) for r in verdicts.reason_counts(spark, folder).collect()}
        assert {tuple(r) for r in streams.running_reason_counts(spark, dirs[0]).collect()} == want
        after[part] = want
    assert os.path.isdir(f"{dirs[0]}/verdicts-compacted")
    assert {tuple(r) for r in streams.running_reason_counts(spark, dirs[0], after_batch=0).collect()} == after[0]
    assert {(r.referral_id, r.business_logic_reason) for r in streams.verdict_upsert(spark, folder, *dirs).collect()} == {(r.referral_id, r.business_logic_reason) for r in verdicts.referral_verdicts(spark, folder).collect()}
