"""Verdicts, listings and the quota report on small referral tables built here.

Ids, names and phones below are made up for the test.
"""

from __future__ import annotations

import pytest

from refaudit.plans import report, verdicts
from refaudit.plans.report import quota_select, report_rows
from refaudit.sources.tables import Sources
from tests.tables import write_tables

U = "2024-06-10T02:00:00Z"  # update time of most versions


def referral(rid, at, status, reward=None, tx=None, referrer="u1", referee=None, updated=U, source="Draft Transaction"):
    return (rid, at, referee, "made up name", "0812-0000", reward, source, referrer, tx, updated, status)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("rules"))
    refs = [
        referral("r1", "2024-06-01T10:00:00Z", 1, tx="t1"),                         # pending, no reward, paid after
        referral("r2", "2024-06-01T10:00:00Z", 9, reward=1),                        # positive reward, unknown status
        referral("r3", "2024-06-01T10:00:00Z", 2, reward=1, tx="t_missing"),        # tx id without a payment row
        referral("r4", "2024-06-01T10:00:00+07:00", 2, reward=5, tx="t4", referrer="u2"),  # paid a second later
        referral("r5", "2024-06-02T10:00:00Z", 2, reward=1, tx="t5"),               # earns the reward
        referral("r6", "2024-06-02T10:00:00Z", 2, reward=1, tx="t6"),               # latest log does not grant
        referral("r7", "2024-06-03T10:00:00Z", 2, reward=5, tx="t7"),               # one id, two payment rows
        referral("r8", "2024-06-03T10:00:00Z", 2, reward=1, tx="t8", updated="2024-06-20T00:00:00Z"),
        referral("r8", "2024-06-03T10:00:00Z", 1, updated="2024-06-05T00:00:00Z"),  # stored later, older: loses
        referral("r9", "2024-06-04T10:00:00Z", 3),                                  # exact repeat below
        referral("r9", "2024-06-04T10:00:00Z", 3),
        referral("r10", "2024-06-04T10:00:00Z", 2, reward=6, tx="t10"),             # negative reward, paid before
        referral("r11", "N/A", 1, referrer=None),                                   # junk time, no referrer
    ]
    pays = [
        ("t1", "PAID", "2024-06-01T11:00:00Z", "CLUB A", "Asia/Jakarta", "NEW"),
        ("t4", " paid ", "2024-06-01T03:00:01Z", "CLUB B", "Asia/Jakarta", "NEW"),
        ("t5", "PAID", "2024-06-02T12:00:00.250Z", "CLUB A", "Asia/Jakarta", "NEW"),
        ("t6", "PAID", "2024-06-02T12:00:00Z", "CLUB A", "Asia/Jakarta", "NEW"),
        ("t7", "PAID", "2024-06-03T11:00:00Z", "CLUB A", "Asia/Jakarta", "NEW"),
        ("t7", "REFUNDED", "2024-06-04T11:00:00Z", "CLUB A", "Asia/Jakarta", "NEW"),
        ("t7", "REFUNDED", "2024-06-04T11:00:00Z", "CLUB A", "Asia/Jakarta", "NEW"),
        ("t8", "PAID", "2024-06-03T12:00:00Z", "CLUB A", "Asia/Jakarta", "new "),
        ("t10", "PAID", "2024-06-01T12:00:00Z", "CLUB A", "Asia/Jakarta", "NEW"),
    ]
    users = [
        (1, "u1", "made up", "0811", "CLUB A", "Asia/Jakarta", "2030-01-01", "false"),
        (2, "u2", "made up", "0812", "CLUB B", "Asia/Jayapura", "2030-01-01", "no"),
    ]
    logs = [
        (1, "r5", None, "2024-06-02T13:00:00Z", "TRUE"),
        (2, "r6", None, "2024-06-02T13:00:00Z", "true"),
        (3, "r6", None, "2024-06-02T14:00:00Z", "false"),
        (4, "r8", None, "2024-06-03T13:00:00Z", "1"),
    ]
    rewards = [(1, "10 days", "2023-11-02T03:14:00Z", 1), (5, "none", "2023-11-02T03:14:00Z", 2),
               (6, "-5 days", "2023-11-02T03:14:00Z", 1)]
    statuses = [(1, "Menunggu", "2023-10-30T09:00:00Z"), (2, "Berhasil", "2023-10-30T09:00:00Z"),
                (3, "Tidak Berhasil", "2023-10-30T09:00:00Z")]
    return write_tables(spark, d, {
        "user_referrals": refs, "paid_transactions": pays, "user_logs": users, "user_referral_logs": logs,
        "referral_rewards": rewards, "user_referral_statuses": statuses, "lead_logs": [],
    })


def test_verdicts(spark, folder):
    got = {r.referral_id: r.business_logic_reason for r in verdicts.referral_verdicts(spark, folder).collect()}
    assert got == {
        "r1": "valid_cond_2_pending_or_failed_no_reward",
        "r2": "invalid_cond_1_reward_positive_status_not_berhasil",
        "r3": "unknown_invalid_or_unmatched_rules",
        "r4": "invalid_cond_3_no_reward_but_paid_transaction",
        "r5": "valid_cond_1_all_checks_passed",
        "r6": "unknown_invalid_or_unmatched_rules",
        "r7": "invalid_cond_3_no_reward_but_paid_transaction",
        "r8": "valid_cond_1_all_checks_passed",
        "r9": "valid_cond_2_pending_or_failed_no_reward",
        "r10": "invalid_cond_5_transaction_before_referral",
        "r11": "valid_cond_2_pending_or_failed_no_reward",
    }


def test_unmatched_count_equals_listing(spark, sf001, odd):
    for source in (sf001, odd):
        counts = {r.business_logic_reason: r.referrals for r in verdicts.reason_counts(spark, source).collect()}
        assert counts.get("unknown_invalid_or_unmatched_rules", 0) == verdicts.unmatched_referrals(spark, source).count()


def test_listings_see_every_payment_row(spark, folder):
    paid = {r.referral_id for r in verdicts.paid_no_reward_referrals(spark, folder).collect()}
    unpaid = {r.referral_id for r in verdicts.successful_no_reward_referrals(spark, folder).collect()}
    assert paid == {"r4", "r7"}
    assert unpaid == {"r7"}
    assert {r.referral_id for r in verdicts.unmatched_referrals(spark, folder).collect()} == {"r3", "r6"}


def test_quota_report(spark, folder):
    rows = report_rows(Sources(spark, folder))
    ids = {r.referral_id: r.referral_details_id for r in rows.collect()}
    assert sorted(ids.values()) == list(range(1, 12))
    assert ids["r1"] == 1 and ids["r9"] == 11  # byte order: r1 < r10 < r11 < r2 ...
    for quota, expected in [(1, 2), (3, 3), (50, 11), (None, 11)]:
        picked = quota_select(rows, quota).collect()
        assert len(picked) == max(2, min(quota or 11, 11)) == expected
        assert {"r5", "r8"} <= {r.referral_id for r in picked}
    top3 = [r.referral_id for r in quota_select(rows, 3).collect()]
    assert sorted(top3) == ["r1", "r5", "r8"]
