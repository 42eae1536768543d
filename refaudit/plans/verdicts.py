"""Verdicts per referral and the per-rule listings.

``classified_rows`` evaluates the ordered rules on every (referral, distinct payment
row) pair. A referral's verdict is that of the first rule that decides any of its rows;
among rows of one rule the latest payment counts, then the latest referral time (nulls
losing). The audit report picks its rows by tier instead, see ``best_row_per_referral``.

Rule listings only build the joins their rule can depend on: the first three invalid
rules never need payments, and no rule after the first can depend on the member, lead
or log rows, because the earned-reward rule needs a successful, positive, paid-after
referral, which no later listing can contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.operators.latest import latest_per_key
from refaudit.operators.joins import broadcast_if_small
from refaudit.plans.enrich import (
    REFERRAL_KEY,
    keyed_referrals,
    referral_details,
    referral_payment_rows,
    reward_lookup,
    status_lookup,
)
from refaudit.plans.rules import (
    REASON_EARNED,
    REASON_PAID_NO_REWARD,
    REASON_PENDING_NO_REWARD,
    REASON_REWARD_NO_TRANSACTION,
    REASON_REWARD_NOT_SUCCESSFUL,
    REASON_SUCCESSFUL_NO_REWARD,
    REASON_TRANSACTION_BEFORE,
    REASON_UNMATCHED,
    classify,
    rule_number,
    tier,
)
from refaudit.plans import sql_common as Q
from refaudit.sources.tables import Sources, job

LISTING_COLUMNS = ["referral_id", "referrer_id", "referral_status", "reward_value"]


def classified_rows(src: Sources, with_text: bool = False) -> DataFrame:
    """Every (current referral, distinct payment row) pair with its verdict and reason.

    ``with_text`` keeps the referee's free-text name and phone for display.
    """
    return classify(referral_payment_rows(referral_details(src, with_text=with_text), src, with_text))


def _lean_details(src: Sources, with_payments: bool) -> DataFrame:
    """Referral rows with status and reward only; the earned-reward inputs are constants."""
    cur = keyed_referrals(src)
    status = broadcast_if_small(status_lookup(src))
    reward = broadcast_if_small(reward_lookup(src))
    df = cur.join(status, cur.user_referral_status_id == status.status_lookup_id, "left").drop("status_lookup_id")
    df = df.join(reward, df.referral_reward_id == reward.reward_lookup_id, "left").drop("reward_lookup_id")
    df = df.withColumns(
        {
            "membership_active": F.lit(False),
            "referrer_is_deleted": F.lit(True),
            "reward_granted_at": F.lit(None).cast("timestamp"),
            "referral_zone": F.lit("UTC"),
        }
    )
    if with_payments:
        return referral_payment_rows(df, src)
    return df.withColumns(
        {
            "same_month_after": F.lit(False),
            "transaction_status": F.lit(None).cast("string"),
            "transaction_type": F.lit(None).cast("string"),
            "transaction_at": F.lit(None).cast("timestamp"),
        }
    )


def referrals_with_reason(src: Sources, reason: str) -> DataFrame:
    """Current referrals having at least one joined row decided by ``reason``."""
    if reason in (REASON_EARNED, REASON_UNMATCHED):
        rows = classified_rows(src)
    else:
        needs_payments = reason in (REASON_PAID_NO_REWARD, REASON_SUCCESSFUL_NO_REWARD, REASON_TRANSACTION_BEFORE)
        rows = classify(_lean_details(src, needs_payments))
    return rows.where(F.col("business_logic_reason") == reason).select(*LISTING_COLUMNS).distinct()


@job
def earned_reward_referrals(src: Sources) -> DataFrame:
    return referrals_with_reason(src, REASON_EARNED)


@job
def pending_no_reward_referrals(src: Sources) -> DataFrame:
    return referrals_with_reason(src, REASON_PENDING_NO_REWARD)


@job
def reward_not_successful_referrals(src: Sources) -> DataFrame:
    return referrals_with_reason(src, REASON_REWARD_NOT_SUCCESSFUL)


@job
def reward_no_transaction_referrals(src: Sources) -> DataFrame:
    return referrals_with_reason(src, REASON_REWARD_NO_TRANSACTION)


@job
def paid_no_reward_referrals(src: Sources) -> DataFrame:
    return referrals_with_reason(src, REASON_PAID_NO_REWARD)


@job
def successful_no_reward_referrals(src: Sources) -> DataFrame:
    return referrals_with_reason(src, REASON_SUCCESSFUL_NO_REWARD)


@job
def transaction_before_referral_referrals(src: Sources) -> DataFrame:
    return referrals_with_reason(src, REASON_TRANSACTION_BEFORE)


def _latest_first() -> list[Column]:
    return [F.desc_nulls_last("transaction_at"), F.desc_nulls_last("referral_at")]


#: Rows of one referral differ only in their payment.
_PAYMENT_COLUMNS = ("transaction_status", "transaction_location", "timezone_transaction", "transaction_type")


def best_row_per_referral(rows: DataFrame) -> DataFrame:
    """One row per referral: best tier, then latest payment, then latest referral time."""
    return latest_per_key(rows.withColumn("report_tier", tier()), [REFERRAL_KEY], [F.col("report_tier"), *_latest_first()], _PAYMENT_COLUMNS)


def deciding_row_per_referral(rows: DataFrame) -> DataFrame:
    """One row per referral: first matching rule, then latest payment, then latest referral time."""
    return latest_per_key(rows, [REFERRAL_KEY], [rule_number(), *_latest_first()], _PAYMENT_COLUMNS)


@job
def referral_verdicts(src: Sources) -> DataFrame:
    """One verdict and reason per current referral."""
    best = deciding_row_per_referral(classified_rows(src))
    return best.select(
        "referral_id",
        "referrer_id",
        "transaction_id",
        "referral_status",
        "reward_value",
        "is_business_logic_valid",
        "business_logic_reason",
    )


@job
def reason_counts(src: Sources) -> DataFrame:
    """Referrals per verdict and reason code."""
    return (
        referral_verdicts(src)
        .groupBy("is_business_logic_valid", "business_logic_reason")
        .agg(F.count(F.lit(1)).alias("referrals"))
    )


@job
def unmatched_referrals(src: Sources) -> DataFrame:
    """Referrals that no rule decides on any of their joined rows."""
    rows = classified_rows(src)
    per_ref = rows.groupBy(REFERRAL_KEY).agg(
        F.first("referral_id").alias("referral_id"),
        F.bool_and(F.col("business_logic_reason") == REASON_UNMATCHED).alias("all_unmatched"),
        F.first("referrer_id").alias("referrer_id"),
        F.first("referral_status").alias("referral_status"),
        F.first("reward_value").alias("reward_value"),
        F.first("transaction_id").alias("transaction_id"),
    )
    return per_ref.where("all_unmatched").drop("all_unmatched", REFERRAL_KEY)


# --- reference SQL (DuckDB) stating what the rule listings return -------------------------

_JOINED_ROWS_CTE = f"""
jr AS (
  SELECT cur.referral_id, cur.referrer_id, st.description AS referral_status, st.status_key, rw.reward_value,
         cur.transaction_id, upper(trim(p.transaction_status)) AS pay_status,
         upper(trim(p.transaction_type)) AS pay_type, {Q.instant('p.transaction_at')} AS pay_at,
         {Q.instant('cur.referral_at')} AS ref_at
  FROM cur LEFT JOIN st ON cur.user_referral_status_id = st.status_id
           LEFT JOIN rw ON cur.referral_reward_id = rw.reward_id
           LEFT JOIN (SELECT DISTINCT * FROM paid_transactions) p ON cur.transaction_id = p.transaction_id)"""

_LISTING = "SELECT DISTINCT referral_id, referrer_id, referral_status, reward_value FROM jr WHERE "
_NO_REWARD = "(reward_value IS NULL OR reward_value = 0)"
_RULE_CTES = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.STATUS_CTE, Q.REWARD_CTE, _JOINED_ROWS_CTE)

PENDING_NO_REWARD_REFERRALS_SQL = _RULE_CTES + _LISTING + f"""
status_key IN ('menunggu', 'tidak berhasil') AND {_NO_REWARD}"""

REWARD_NOT_SUCCESSFUL_REFERRALS_SQL = _RULE_CTES + _LISTING + """
reward_value > 0 AND coalesce(status_key, '') <> 'berhasil'"""

REWARD_NO_TRANSACTION_REFERRALS_SQL = _RULE_CTES + _LISTING + """
reward_value > 0 AND status_key = 'berhasil' AND transaction_id IS NULL"""

PAID_NO_REWARD_REFERRALS_SQL = _RULE_CTES + _LISTING + f"""
{_NO_REWARD} AND (status_key = 'berhasil' OR status_key IS NULL) AND pay_status = 'PAID' AND pay_at >= ref_at"""

SUCCESSFUL_NO_REWARD_REFERRALS_SQL = _RULE_CTES + _LISTING + f"""
status_key = 'berhasil' AND {_NO_REWARD} AND NOT coalesce(pay_status = 'PAID' AND pay_at >= ref_at, false)"""

TRANSACTION_BEFORE_REFERRAL_REFERRALS_SQL = _RULE_CTES + _LISTING + f"""
pay_at < ref_at AND ((reward_value > 0 AND status_key = 'berhasil')
                     OR ({_NO_REWARD} AND status_key IS NULL) OR reward_value < 0)"""

EARNED_REWARD_REFERRALS_SQL = Q.with_ctes(
    Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE, Q.LATEST_LOGS_CTE,
    Q.STATUS_CTE, Q.REWARD_CTE,
) + f"""
, p AS (SELECT DISTINCT transaction_id, upper(trim(transaction_status)) AS s, upper(trim(transaction_type)) AS t,
               {Q.instant('transaction_at')} AS pay_at FROM paid_transactions)
SELECT DISTINCT zr.referral_id, zr.referrer_id, st.description AS referral_status, rw.reward_value
FROM zr JOIN st ON zr.user_referral_status_id = st.status_id
        JOIN rw ON zr.referral_reward_id = rw.reward_id
        JOIN p ON zr.transaction_id = p.transaction_id
        JOIN lg ON lg.user_referral_id = zr.referral_id
WHERE rw.reward_value > 0 AND st.status_key = 'berhasil' AND p.s = 'PAID' AND p.t = 'NEW'
  AND p.pay_at >= zr.referral_ts
  AND date_trunc('month', {Q.wall_clock('p.pay_at', 'zone')}) = date_trunc('month', {Q.wall_clock('referral_ts', 'zone')})
  AND coalesce(CAST({Q.expiry_date('referrer_expiry_text')} AS TIMESTAMP) >= {Q.wall_clock('referral_ts', 'zone')}, true)
  AND NOT {Q.flag('referrer_deleted_text')}
  AND {Q.flag('lg.is_reward_granted')} AND {Q.instant('lg.created_at')} IS NOT NULL"""
