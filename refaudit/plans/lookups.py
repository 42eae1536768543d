"""Typed loads, current records, and per-referral attachments.

Each public function is a job: call it with a :class:`Sources` or as
``fn(spark, folder)``; it returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.functions.text import parse_flag, parse_number, strip_ws, title_case, upper_trim, whole_days
from refaudit.functions.times import DEFAULT_ZONE, parse_instant, to_wall_clock
from refaudit.operators.joins import broadcast_if_small, hot_keys, left_join_spread_nulls
from refaudit.operators.latest import (
    current_referrals,
    latest_lead_rows as _latest_leads,
    latest_per_key,
    latest_referral_logs,
    latest_user_rows as _latest_users,
)
from refaudit.operators.sequence import dense_sequence_ids
from refaudit.operators.upsert import read_keyed, upsert
from refaudit.plans.enrich import (
    current_referral_rows,
    lead_lookup,
    referral_zone_columns,
    referrer_lookup,
    source_category,
    status_lookup,
)
from refaudit.plans import sql_common as Q
from refaudit.session import new_work_dir
from refaudit.sources import tables as T
from refaudit.sources.tables import Sources, job

# --- typed loads ---------------------------------------------------------------------


@job
def typed_referrals(src: Sources) -> DataFrame:
    return T.typed_referrals(src["user_referrals"])


@job
def typed_transactions(src: Sources) -> DataFrame:
    return T.typed_transactions(src["paid_transactions"])


@job
def typed_user_logs(src: Sources) -> DataFrame:
    return T.typed_user_logs(src["user_logs"])


@job
def typed_referral_logs(src: Sources) -> DataFrame:
    return T.typed_referral_logs(src["user_referral_logs"])


@job
def typed_lead_logs(src: Sources) -> DataFrame:
    return T.typed_lead_logs(src["lead_logs"])


@job
def typed_rewards(src: Sources) -> DataFrame:
    return T.typed_rewards(src["referral_rewards"])


@job
def title_case_names(src: Sources) -> DataFrame:
    """Member names and phones title-cased for display, one row per history row."""
    u = src["user_logs"]
    return u.select("id", title_case("name").alias("name"), title_case("phone_number").alias("phone_number"))


@job
def local_transaction_times(src: Sources) -> DataFrame:
    """Each payment time on the wall clock of its own zone (default zone when null)."""
    p = src["paid_transactions"]
    zone = F.coalesce(F.col("timezone_transaction"), F.lit(DEFAULT_ZONE))
    return p.select(
        "transaction_id",
        zone.alias("zone"),
        to_wall_clock(parse_instant("transaction_at"), zone).alias("transaction_at_local"),
    )


# --- current records -----------------------------------------------------------------


def upsert_current_state(versions: DataFrame, target: str) -> DataFrame:
    """Merge typed referral versions into the keyed target table at ``target``.

    The target holds one row per ``referral_id``; a version replaces the stored row only
    when it is newer under the current-version order, so rerunning on the same input
    leaves the target unchanged. Only buckets of referrals that have new versions are written,
    and a failed write leaves the stored state as it was.
    """
    upsert(versions, target, "referral_id", current_referrals)
    return read_keyed(versions.sparkSession, target, versions.schema)


@job
def referral_current_state(src: Sources, target: str | None = None) -> DataFrame:
    """Upsert every referral version into a keyed current-state table and return it.

    One row per referral: latest ``updated_at``, then larger status id, then a version
    with a transaction id, then one with a reward id.
    """
    versions = T.typed_referrals(src["user_referrals"])
    return upsert_current_state(versions, target or new_work_dir(src.spark, "referral-current-state"))


@job
def latest_user_rows(src: Sources) -> DataFrame:
    return _latest_users(src["user_logs"])


@job
def latest_lead_rows(src: Sources) -> DataFrame:
    return _latest_leads(T.typed_lead_logs(src["lead_logs"]))


@job
def reward_grant_times(src: Sources) -> DataFrame:
    """Per referral in the log: its latest log's time when that log grants the reward."""
    logs = T.typed_referral_logs(src["user_referral_logs"].dropDuplicates())
    latest = latest_referral_logs(logs)
    return latest.select(
        "user_referral_id",
        F.when(F.col("is_reward_granted"), F.col("created_at")).alias("reward_granted_at"),
    )


@job
def latest_referral_log(src: Sources) -> DataFrame:
    """Every distinct referral id with its latest log row, or nulls when it has none."""
    ids = src["user_referrals"].select("referral_id").where(F.col("referral_id").isNotNull()).distinct()
    latest = latest_referral_logs(T.typed_referral_logs(src["user_referral_logs"]))
    latest = latest.select(
        F.col("user_referral_id").alias("referral_id"),
        F.col("id").alias("log_id"),
        F.col("created_at").alias("log_created_at"),
        F.col("is_reward_granted").alias("log_granted"),
    )
    return ids.join(latest, "referral_id", "left")


# --- per-referral attachments --------------------------------------------------------


@job
def referral_status_and_reward(src: Sources) -> DataFrame:
    cur = current_referral_rows(src)
    status = broadcast_if_small(status_lookup(src))
    rewards = broadcast_if_small(
        src["referral_rewards"].select(F.col("id").alias("reward_lookup_id"), parse_number("reward_value").alias("rv"))
    )
    df = cur.join(status, cur.user_referral_status_id == status.status_lookup_id, "left")
    df = df.join(rewards, df.referral_reward_id == rewards.reward_lookup_id, "left")
    value = F.coalesce(F.col("rv"), F.lit(0.0))
    return df.select(
        "referral_id",
        F.coalesce(F.col("referral_status"), F.lit("Unknown")).alias("referral_status"),
        value.alias("reward_value"),
        whole_days(value).alias("num_reward_days"),
    )


@job
def referrer_profiles(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).select("referral_id", "referrer_id")
    df = left_join_spread_nulls(cur, referrer_lookup(src), "referrer_id", "referrer_user_id")
    return df.select(
        "referral_id",
        "referrer_id",
        title_case("referrer_name_raw").alias("referrer_name"),
        title_case("referrer_phone_raw").alias("referrer_phone_number"),
        "referrer_homeclub",
        F.col("referrer_timezone"),
        F.col("referrer_expiry_raw").alias("referrer_expiry"),
        F.col("referrer_deleted_raw").alias("referrer_deleted"),
    )


@job
def referee_profiles(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).select("referral_id", "referee_id").where(F.col("referee_id").isNotNull())
    users = _latest_users(src["user_logs"]).select(
        F.col("user_id").alias("referee_id"),
        F.col("name").alias("referee_member_name"),
        F.col("phone_number").alias("referee_member_phone"),
        strip_ws("homeclub").alias("referee_homeclub"),
        F.col("is_deleted").alias("referee_deleted"),
    )
    return cur.join(users, "referee_id").select(
        "referral_id", "referee_id", "referee_member_name", "referee_member_phone", "referee_homeclub", "referee_deleted"
    )


@job
def referral_source_category(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).select("referral_id", "referral_source", "referee_id")
    df = left_join_spread_nulls(cur, lead_lookup(src), "referee_id", "lead_lookup_id")
    return df.select("referral_id", "referral_source", source_category().alias("referral_source_category"))


@job
def referral_transactions(src: Sources) -> DataFrame:
    """Each current referral with every distinct payment row of its transaction id."""
    cur = current_referral_rows(src).select("referral_id", "transaction_id")
    pays = src["paid_transactions"].where(F.col("transaction_id").isNotNull()).dropDuplicates()
    pays = pays.select(
        F.col("transaction_id").alias("pay_transaction_id"),
        "transaction_status",
        parse_instant("transaction_at").alias("transaction_at"),
        "transaction_location",
        "timezone_transaction",
        "transaction_type",
    )
    df = left_join_spread_nulls(cur, pays, "transaction_id", "pay_transaction_id")
    return df.drop("pay_transaction_id")


def _zoned_referrals(src: Sources) -> DataFrame:
    """Current referrals with referrer club data, lead zone and the chosen zone."""
    cur = current_referral_rows(src)
    hot = hot_keys(src["user_referrals"], "referrer_id")
    df = left_join_spread_nulls(cur, referrer_lookup(src), "referrer_id", "referrer_user_id", hot=hot)
    leads = lead_lookup(src).select("lead_lookup_id", "lead_timezone", "lead_source_category")
    df = left_join_spread_nulls(df, leads, "referee_id", "lead_lookup_id")
    df = df.withColumns(referral_zone_columns())
    return df.withColumn("referral_at_local", to_wall_clock("referral_at", "referral_zone"))


@job
def local_referral_times(src: Sources) -> DataFrame:
    df = _zoned_referrals(src)
    return df.select("referral_id", F.col("referral_zone").alias("zone"), "referral_at_local")


@job
def zone_resolution_counts(src: Sources) -> DataFrame:
    df = _zoned_referrals(src)
    return df.groupBy(F.col("zone_origin").alias("origin"), F.col("referral_zone").alias("zone")).agg(
        F.first("zone_valid").alias("valid"), F.count(F.lit(1)).alias("referrals")
    )


@job
def membership_active_at_referral(src: Sources) -> DataFrame:
    df = _zoned_referrals(src).where(F.col("referrer_id").isNotNull())
    active = F.coalesce(F.col("referrer_expiry").cast("timestamp_ntz") >= F.col("referral_at_local"), F.lit(True))
    return df.select("referral_id", "referrer_id", active.alias("active"))


@job
def expired_member_referrals(src: Sources) -> DataFrame:
    df = _zoned_referrals(src)
    expired = F.col("referrer_expiry").cast("timestamp_ntz") < F.col("referral_at_local")
    return df.where(F.coalesce(expired, F.lit(False))).select(
        "referral_id", "referrer_id", F.col("referrer_expiry").alias("expired_on")
    )


@job
def deleted_referrers(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).select("referral_id", "referrer_id").where(F.col("referrer_id").isNotNull())
    users = _latest_users(src["user_logs"]).where(parse_flag("is_deleted")).select(F.col("user_id").alias("referrer_id"))
    return cur.join(users, "referrer_id").select("referral_id", "referrer_id")


@job
def same_month_payment(src: Sources) -> DataFrame:
    """Per referral and distinct payment time: paid at/after it in the same local month."""
    df = _zoned_referrals(src).where(F.col("transaction_id").isNotNull())
    times = (
        src["paid_transactions"]
        .select(F.col("transaction_id").alias("pay_transaction_id"), parse_instant("transaction_at").alias("transaction_at"))
        .distinct()
    )
    j = df.join(times, df.transaction_id == times.pay_transaction_id)
    zone = F.col("referral_zone")
    same = (
        (F.col("transaction_at") >= F.col("referral_at"))
        & (
            F.trunc(to_wall_clock("transaction_at", zone).cast("date"), "month")
            == F.trunc(to_wall_clock("referral_at", zone).cast("date"), "month")
        )
    )
    return j.select("referral_id", "transaction_at", F.coalesce(same, F.lit(False)).alias("same_month"))


@job
def referral_sequence_ids(src: Sources) -> DataFrame:
    return dense_sequence_ids(src["user_referrals"], "referral_id", "referral_details_id")


def _payment_time_per_transaction(src: Sources, paid_only: bool = False, fn=F.max) -> DataFrame:
    p = src["paid_transactions"]
    if paid_only:
        p = p.where(upper_trim("transaction_status") == "PAID")
    return p.groupBy("transaction_id").agg(fn(parse_instant("transaction_at")).alias("pay_at"))


@job
def best_row_per_referral(src: Sources) -> DataFrame:
    """One joined row per referral: latest payment, then latest referral time, then update."""
    refs = T.typed_referrals(src["user_referrals"]).select("referral_id", "transaction_id", "referral_at", "updated_at")
    pays = _payment_time_per_transaction(src).withColumnRenamed("transaction_id", "pay_transaction_id")
    j = left_join_spread_nulls(refs, pays, "transaction_id", "pay_transaction_id").withColumnRenamed(
        "pay_at", "transaction_at"
    )
    best = latest_per_key(
        j.drop("pay_transaction_id"),
        ["referral_id"],
        [
            F.col("transaction_at").desc_nulls_last(),
            F.col("referral_at").desc_nulls_last(),
            F.col("updated_at").desc_nulls_last(),
        ],
    )
    return best.select("referral_id", "transaction_id", "transaction_at", "referral_at")


@job
def top_recent_referrals(src: Sources, n: int = 100) -> DataFrame:
    """The ``n`` current referrals with the most recent payments, then referral times."""
    cur = current_referral_rows(src).select("referral_id", "transaction_id", "referral_at")
    pays = _payment_time_per_transaction(src).withColumnRenamed("transaction_id", "pay_transaction_id")
    j = left_join_spread_nulls(cur, pays, "transaction_id", "pay_transaction_id").withColumnRenamed(
        "pay_at", "last_paid_at"
    )
    order = [F.col("last_paid_at").desc_nulls_last(), F.col("referral_at").desc_nulls_last(), F.col("referral_id").asc()]
    top = j.orderBy(*order).limit(n)
    # ``n`` rows at most: numbering them in one partition is bounded by the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "referral_id", "last_paid_at", "referral_at"
    )


# --- reference SQL (DuckDB) stating what the jobs above return --------------------------


REFERRAL_CURRENT_STATE_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
SELECT referral_id, {Q.instant('referral_at')} AS referral_at, referee_id, referee_name, referee_phone,
       referral_reward_id, referral_source, referrer_id, transaction_id,
       {Q.instant('updated_at')} AS updated_at, user_referral_status_id
FROM cur"""

LATEST_USER_ROWS_SQL = Q.with_ctes(Q.LATEST_USERS_CTE) + """
SELECT user_id, id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date, is_deleted FROM lu"""

LATEST_LEAD_ROWS_SQL = Q.with_ctes(Q.LATEST_LEADS_CTE) + f"""
SELECT lead_id, id, source_category, {Q.instant('created_at')} AS created_at, preferred_location,
       timezone_location, current_status FROM ll"""

REWARD_GRANT_TIMES_SQL = Q.with_ctes(Q.LATEST_LOGS_CTE) + f"""
SELECT user_referral_id,
       CASE WHEN {Q.flag('is_reward_granted')} THEN {Q.instant('created_at')} END AS reward_granted_at
FROM lg"""

LATEST_REFERRAL_LOG_SQL = Q.with_ctes(Q.LATEST_LOGS_CTE) + f"""
SELECT r.referral_id, lg.id AS log_id, {Q.instant('lg.created_at')} AS log_created_at,
       CASE WHEN lg.id IS NOT NULL THEN {Q.flag('lg.is_reward_granted')} END AS log_granted
FROM (SELECT DISTINCT referral_id FROM user_referrals WHERE referral_id IS NOT NULL) r
LEFT JOIN lg ON lg.user_referral_id = r.referral_id"""

REFERRAL_STATUS_AND_REWARD_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.STATUS_CTE, Q.REWARD_CTE) + """
SELECT referral_id, coalesce(st.description, 'Unknown') AS referral_status,
       coalesce(rw.reward_value, 0.0) AS reward_value,
       CAST(trunc(coalesce(rw.reward_value, 0.0)) AS INTEGER) AS num_reward_days
FROM cur LEFT JOIN st ON cur.user_referral_status_id = st.status_id
         LEFT JOIN rw ON cur.referral_reward_id = rw.reward_id"""

REFERRAL_SOURCE_CATEGORY_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_LEADS_CTE) + """
SELECT referral_id, referral_source,
       CASE WHEN referral_source = 'User Sign Up' THEN 'Online'
            WHEN referral_source = 'Draft Transaction' THEN 'Offline'
            WHEN referral_source = 'Lead' THEN ll.source_category END AS referral_source_category
FROM cur LEFT JOIN ll ON cur.referee_id = ll.lead_id"""

DELETED_REFERRERS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE) + f"""
SELECT referral_id, referrer_id FROM cur JOIN lu ON cur.referrer_id = lu.user_id
WHERE {Q.flag('lu.is_deleted')}"""

REFEREE_PROFILES_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE) + """
SELECT referral_id, referee_id, lu.name AS referee_member_name, lu.phone_number AS referee_member_phone,
       trim(lu.homeclub) AS referee_homeclub, lu.is_deleted AS referee_deleted
FROM cur JOIN lu ON cur.referee_id = lu.user_id"""

REFERRAL_SEQUENCE_IDS_SQL = """
SELECT referral_id, CAST(row_number() OVER (ORDER BY referral_id) AS BIGINT) AS referral_details_id
FROM (SELECT DISTINCT referral_id FROM user_referrals WHERE referral_id IS NOT NULL)"""

TOP_RECENT_REFERRALS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
, pay AS (SELECT transaction_id, max({Q.instant('transaction_at')}) AS last_paid_at
          FROM paid_transactions GROUP BY transaction_id)
SELECT CAST(row_number() OVER (ORDER BY last_paid_at DESC NULLS LAST, referral_at DESC NULLS LAST,
                                     referral_id) AS INTEGER) AS rank,
       referral_id, last_paid_at, referral_at
FROM (SELECT cur.referral_id, pay.last_paid_at, {Q.instant('cur.referral_at')} AS referral_at
      FROM cur LEFT JOIN pay ON cur.transaction_id = pay.transaction_id)
ORDER BY rank LIMIT 100"""

BEST_ROW_PER_REFERRAL_SQL = f"""
WITH j AS (
  SELECT r.referral_id, r.transaction_id, {Q.instant('p.transaction_at')} AS transaction_at,
         {Q.instant('r.referral_at')} AS referral_at, {Q.instant('r.updated_at')} AS updated_at
  FROM user_referrals r LEFT JOIN paid_transactions p ON r.transaction_id = p.transaction_id)
SELECT referral_id, transaction_id, transaction_at, referral_at FROM (
  SELECT *, row_number() OVER (PARTITION BY referral_id ORDER BY transaction_at DESC NULLS LAST,
         referral_at DESC NULLS LAST, updated_at DESC NULLS LAST, transaction_id) AS rn_ FROM j)
WHERE rn_ = 1"""

TYPED_REFERRALS_SQL = f"""
SELECT referral_id, {Q.instant('referral_at')} AS referral_at, referee_id, referee_name, referee_phone,
       referral_reward_id, referral_source, referrer_id, transaction_id,
       {Q.instant('updated_at')} AS updated_at, user_referral_status_id
FROM user_referrals"""

TYPED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, upper(trim(transaction_status)) AS transaction_status,
       {Q.instant('transaction_at')} AS transaction_at, trim(transaction_location) AS transaction_location,
       trim(timezone_transaction) AS timezone_transaction, upper(trim(transaction_type)) AS transaction_type
FROM paid_transactions"""

TYPED_USER_LOGS_SQL = f"""
SELECT id, user_id, name, phone_number, trim(homeclub) AS homeclub, timezone_homeclub,
       {Q.expiry_date('membership_expired_date')} AS membership_expired_date,
       {Q.flag('is_deleted')} AS is_deleted
FROM user_logs"""

TYPED_REFERRAL_LOGS_SQL = f"""
SELECT id, user_referral_id, source_transaction_id, {Q.instant('created_at')} AS created_at,
       {Q.flag('is_reward_granted')} AS is_reward_granted
FROM user_referral_logs"""

TYPED_LEAD_LOGS_SQL = f"""
SELECT id, lead_id, source_category, {Q.instant('created_at')} AS created_at, preferred_location,
       timezone_location, current_status
FROM lead_logs"""

TYPED_REWARDS_SQL = f"""
SELECT id, {Q.number('reward_value')} AS reward_value,
       CAST(coalesce(trunc({Q.number('reward_value')}), 0) AS INTEGER) AS num_reward_days,
       reward_type, {Q.instant('created_at')} AS created_at
FROM referral_rewards"""

LOCAL_TRANSACTION_TIMES_SQL = f"""
SELECT transaction_id, coalesce(timezone_transaction, 'Asia/Jakarta') AS zone,
       {Q.wall_clock(Q.instant('transaction_at'), "coalesce(timezone_transaction, 'Asia/Jakarta')")}
         AS transaction_at_local
FROM paid_transactions"""

LOCAL_REFERRAL_TIMES_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE) + f"""
SELECT referral_id, zone, {Q.wall_clock('referral_ts', 'zone')} AS referral_at_local FROM zr"""

ZONE_RESOLUTION_COUNTS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE) + f"""
SELECT CASE WHEN timezone_homeclub IS NOT NULL THEN 'referrer'
            WHEN timezone_location IS NOT NULL THEN 'lead' ELSE 'default' END AS origin,
       zone, {Q.valid_zone('zone')} AS valid, count(*) AS referrals
FROM zr GROUP BY ALL"""

MEMBERSHIP_ACTIVE_AT_REFERRAL_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE) + f"""
SELECT referral_id, referrer_id,
       coalesce(CAST({Q.expiry_date('referrer_expiry_text')} AS TIMESTAMP) >= {Q.wall_clock('referral_ts', 'zone')}, true)
         AS active
FROM zr WHERE referrer_id IS NOT NULL"""

EXPIRED_MEMBER_REFERRALS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE) + f"""
SELECT referral_id, referrer_id, {Q.expiry_date('referrer_expiry_text')} AS expired_on
FROM zr
WHERE CAST({Q.expiry_date('referrer_expiry_text')} AS TIMESTAMP) < {Q.wall_clock('referral_ts', 'zone')}"""

SAME_MONTH_PAYMENT_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE) + f"""
, pt AS (SELECT DISTINCT transaction_id, {Q.instant('transaction_at')} AS transaction_at FROM paid_transactions)
SELECT referral_id, pt.transaction_at,
       coalesce(pt.transaction_at >= referral_ts
                AND date_trunc('month', {Q.wall_clock('pt.transaction_at', 'zone')})
                    = date_trunc('month', {Q.wall_clock('referral_ts', 'zone')}), false) AS same_month
FROM zr JOIN pt ON zr.transaction_id = pt.transaction_id"""

TITLE_CASE_NAMES_SQL = f"""
SELECT id, {Q.title('name')} AS name, {Q.title('phone_number')} AS phone_number FROM user_logs"""

REFERRER_PROFILES_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE) + f"""
SELECT referral_id, referrer_id, {Q.title('lu.name')} AS referrer_name,
       {Q.title('lu.phone_number')} AS referrer_phone_number, trim(lu.homeclub) AS referrer_homeclub,
       lu.timezone_homeclub AS referrer_timezone, lu.membership_expired_date AS referrer_expiry,
       lu.is_deleted AS referrer_deleted
FROM cur LEFT JOIN lu ON cur.referrer_id = lu.user_id"""

REFERRAL_TRANSACTIONS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
SELECT cur.referral_id, cur.transaction_id, p.transaction_status, {Q.instant('p.transaction_at')} AS transaction_at,
       p.transaction_location, p.timezone_transaction, p.transaction_type
FROM cur LEFT JOIN (SELECT DISTINCT * FROM paid_transactions) p ON cur.transaction_id = p.transaction_id"""
