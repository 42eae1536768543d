"""Programme summaries: scorecards, funnels, monthly and daily counts, latencies.

All aggregations group on low-cardinality or well-spread keys and use Spark's partial
(map-side) aggregation, so a referrer holding a tenth of all rows is pre-counted in
every input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refaudit.functions.text import parse_number, sentence_case, strip_ws, upper_trim
from refaudit.functions.times import hours_between, parse_instant, utc_month_start
from refaudit.operators.joins import broadcast_if_small, left_join_spread_nulls
from refaudit.operators.latest import current_referrals, latest_lead_rows, latest_referral_logs, latest_user_rows
from refaudit.operators.running import running_sum
from refaudit.plans.enrich import (
    REFERRAL_TEXT_COLUMNS,
    SUCCESSFUL_KEY,
    current_referral_rows,
    lead_lookup,
    status_lookup,
)
from refaudit.plans.lookups import _zoned_referrals
from refaudit.plans import sql_common as Q
from refaudit.sources import tables as T
from refaudit.sources.tables import Sources, job


def paid_transaction_ids(src: Sources) -> DataFrame:
    """Distinct transaction ids having at least one payment row with status PAID."""
    p = src["paid_transactions"]
    return (
        p.where(upper_trim("transaction_status") == "PAID")
        .select(F.col("transaction_id").alias("paid_transaction_id"))
        .distinct()
    )


def with_paid_flag(df: DataFrame, src: Sources, tx_col: str = "transaction_id") -> DataFrame:
    paid = paid_transaction_ids(src)
    j = left_join_spread_nulls(df, paid, tx_col, "paid_transaction_id")
    return j.withColumn("is_paid", F.col("paid_transaction_id").isNotNull()).drop("paid_transaction_id")


def reward_values(src: Sources) -> DataFrame:
    r = src["referral_rewards"].select(F.col("id").alias("reward_lookup_id"), parse_number("reward_value").alias("reward_value"))
    return broadcast_if_small(r)


def with_status_key(df: DataFrame, src: Sources) -> DataFrame:
    s = broadcast_if_small(status_lookup(src))
    return df.join(s, df.user_referral_status_id == s.status_lookup_id, "left").drop("status_lookup_id")


def _count(c: Column | None = None) -> Column:
    return F.count(F.lit(1)) if c is None else F.count_if(c)


def _trunc_days(value: Column) -> Column:
    return F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("long")


@job
def referrer_scorecard(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).where(F.col("referrer_id").isNotNull())
    rewards = reward_values(src)
    df = cur.join(rewards, cur.referral_reward_id == rewards.reward_lookup_id, "left")
    df = with_paid_flag(df, src)
    rewarded = F.coalesce(F.col("reward_value") > 0, F.lit(False))
    return df.groupBy("referrer_id").agg(
        _count().alias("referrals"),
        F.count_distinct("referee_id").alias("referees"),
        _count(rewarded).alias("rewarded"),
        _count(F.col("is_paid")).alias("paid"),
        F.coalesce(F.sum(F.when(rewarded, _trunc_days(F.col("reward_value")))), F.lit(0)).cast("long").alias("reward_days"),
    )


def _club(col: str = "referrer_homeclub") -> Column:
    return F.upper(strip_ws(col))


@job
def club_monthly_summary(src: Sources) -> DataFrame:
    df = _zoned_referrals(src).where(F.col("referral_at").isNotNull())
    df = with_status_key(df, src)
    df = with_paid_flag(df, src)
    month = F.trunc(F.col("referral_at_local").cast("date"), "month")
    return df.groupBy(_club().alias("club"), month.alias("month")).agg(
        _count().alias("referrals"),
        _count(F.coalesce(F.col("status_key") == SUCCESSFUL_KEY, F.lit(False))).alias("successful"),
        _count(F.col("is_paid")).alias("paid"),
    )


@job
def source_category_funnel(src: Sources) -> DataFrame:
    cur = current_referral_rows(src)
    leads = lead_lookup(src).select("lead_lookup_id", "lead_source_category")
    df = left_join_spread_nulls(cur, leads, "referee_id", "lead_lookup_id")
    df = with_status_key(df, src)
    df = with_paid_flag(df, src)
    s = F.col("referral_source")
    category = (
        F.when(s == "User Sign Up", F.lit("Online"))
        .when(s == "Draft Transaction", F.lit("Offline"))
        .when(s == "Lead", F.coalesce(F.col("lead_source_category"), F.lit("Unknown")))
        .otherwise(F.lit("Unknown"))
    )
    return df.groupBy(category.alias("category")).agg(
        _count().alias("referrals"),
        _count(F.col("transaction_id").isNotNull()).alias("with_transaction"),
        _count(F.col("is_paid")).alias("paid"),
        _count(F.coalesce(F.col("status_key") == SUCCESSFUL_KEY, F.lit(False))).alias("successful"),
    )


@job
def daily_referral_counts(src: Sources) -> DataFrame:
    df = _zoned_referrals(src).where(F.col("referral_at").isNotNull())
    return df.groupBy(F.col("referral_at_local").cast("date").alias("day")).agg(
        _count().alias("referrals"), F.count_distinct("referrer_id").alias("referrers")
    )


@job
def reward_liability_monthly(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).select("referral_id", "referral_reward_id")
    logs = latest_referral_logs(T.typed_referral_logs(src["user_referral_logs"]))
    grants = logs.where(F.col("is_reward_granted") & F.col("created_at").isNotNull()).select(
        F.col("user_referral_id").alias("referral_id"), F.col("created_at").alias("granted_at")
    )
    df = cur.join(grants, "referral_id")
    rewards = reward_values(src)
    df = df.join(rewards, df.referral_reward_id == rewards.reward_lookup_id, "left")
    days = F.coalesce(_trunc_days(F.col("reward_value")), F.lit(0))
    return df.groupBy(utc_month_start("granted_at").alias("month")).agg(
        _count().alias("granted"), F.sum(days).cast("long").alias("reward_days")
    )


def _payment_latencies(src: Sources) -> DataFrame:
    """Hours from each current referral to the earliest PAID payment of its transaction."""
    cur = current_referral_rows(src).where(F.col("transaction_id").isNotNull() & F.col("referral_at").isNotNull())
    p = src["paid_transactions"].where(upper_trim("transaction_status") == "PAID")
    first_paid = p.groupBy(F.col("transaction_id").alias("pay_transaction_id")).agg(
        F.min(parse_instant("transaction_at")).alias("first_paid_at")
    )
    df = cur.join(first_paid, cur.transaction_id == first_paid.pay_transaction_id)
    df = df.where(F.col("first_paid_at").isNotNull())
    return df.select(
        "referral_id",
        strip_ws("referral_source").alias("referral_source"),
        hours_between("first_paid_at", "referral_at").alias("latency_hours"),
    )


# Percentiles reported by the latency jobs.
LATENCY_QUANTILES = (0.5, 0.9, 0.99)


@job
def payment_latency_percentiles(src: Sources) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 per source, without gathering a source in one task.

    Each latency's rank within its source comes from a distributed running count; the
    value at rank ``ceil(q * n)`` is the nearest-rank percentile.
    """
    lat = _payment_latencies(src).checkpoint()  # read for the ranks and for the sizes
    ranked = running_sum(
        lat, ["referral_source"], [F.col("latency_hours"), F.col("referral_id")], F.lit(1), "rank"
    )
    sizes = lat.groupBy("referral_source").agg(_count().alias("n"))
    targets = sizes.select(
        "referral_source",
        "n",
        *[F.ceil(F.lit(q) * F.col("n")).cast("long").alias(f"k{i}") for i, q in enumerate(LATENCY_QUANTILES)],
    )
    j = ranked.join(targets, ranked.referral_source.eqNullSafe(targets.referral_source)).drop(targets.referral_source)

    def pick(i: int) -> Column:
        return F.max(F.when(F.col("rank") == F.col(f"k{i}"), F.col("latency_hours")))

    return j.groupBy("referral_source").agg(
        F.first("n").alias("n"), pick(0).alias("p50"), pick(1).alias("p90"), pick(2).alias("p99")
    )


@job
def approx_latency_quantiles(src: Sources, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 per source from a mergeable quantile sketch."""
    lat = _payment_latencies(src)
    q = F.percentile_approx("latency_hours", list(LATENCY_QUANTILES), accuracy)
    return lat.groupBy("referral_source").agg(_count().alias("n"), q.alias("qs")).select(
        "referral_source", "n", *[F.col("qs")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


@job
def top_referrers(src: Sources, n: int = 20) -> DataFrame:
    cur = current_referral_rows(src).where(F.col("referrer_id").isNotNull())
    counts = cur.groupBy("referrer_id").agg(_count().alias("referrals"))
    order = [F.col("referrals").desc(), F.col("referrer_id").asc()]
    top = counts.orderBy(*order).limit(n)
    # At most ``n`` rows: the ranking window is bounded by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "referrer_id", "referrals")


@job
def club_month_growth(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).where(F.col("referral_at").isNotNull())
    users = latest_user_rows(src["user_logs"]).select(F.col("user_id").alias("referrer_user_id"), _club("homeclub").alias("club"))
    df = cur.join(users, cur.referrer_id == users.referrer_user_id).where(F.col("club").isNotNull())
    monthly = df.groupBy("club", utc_month_start("referral_at").alias("month")).agg(_count().alias("referrals"))
    prev = monthly.select(
        F.col("club").alias("p_club"), F.add_months("month", 1).alias("p_month"), F.col("referrals").alias("previous")
    )
    j = monthly.join(prev, (monthly.club == prev.p_club) & (monthly.month == prev.p_month), "left")
    previous = F.coalesce(F.col("previous"), F.lit(0)).cast("long")
    return j.select("club", "month", "referrals", previous.alias("previous"), (F.col("referrals") - previous).alias("change"))


@job
def lead_conversion(src: Sources) -> DataFrame:
    leads = latest_lead_rows(T.typed_lead_logs(src["lead_logs"]))
    leads = leads.select(
        "lead_id", F.coalesce(F.when(strip_ws("source_category") != "", sentence_case("source_category")), F.lit("Unknown")).alias("category")
    )
    cur = current_referral_rows(src).where(F.col("referee_id").isNotNull())
    cur = with_paid_flag(cur, src)
    per_lead = cur.groupBy(F.col("referee_id").alias("lead_id")).agg(F.bool_or("is_paid").alias("any_paid"))
    j = leads.join(per_lead, "lead_id", "left")
    return j.groupBy("category").agg(
        F.count_distinct("lead_id").alias("leads"),
        _count(F.col("any_paid").isNotNull()).alias("referred"),
        _count(F.coalesce(F.col("any_paid"), F.lit(False))).alias("paid"),
    )


@job
def first_grant_delay(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).where(F.col("referral_at").isNotNull()).select("referral_id", "referral_at")
    logs = T.typed_referral_logs(src["user_referral_logs"])
    first = (
        logs.where(F.col("is_reward_granted") & F.col("created_at").isNotNull())
        .groupBy(F.col("user_referral_id").alias("referral_id"))
        .agg(F.min("created_at").alias("first_grant_at"))
    )
    j = cur.join(first, "referral_id")
    return j.select("referral_id", "first_grant_at", hours_between("first_grant_at", "referral_at").alias("delay_hours"))


@job
def grants_without_success(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).select("referral_id", "user_referral_status_id")
    logs = latest_referral_logs(T.typed_referral_logs(src["user_referral_logs"]))
    granted = logs.where("is_reward_granted").select(F.col("user_referral_id").alias("referral_id"))
    df = with_status_key(cur.join(granted, "referral_id"), src)
    not_successful = ~F.coalesce(F.col("status_key") == SUCCESSFUL_KEY, F.lit(False))
    return df.where(not_successful).select("referral_id", "user_referral_status_id", F.col("referral_status").alias("status"))


@job
def approx_distinct_referees_by_club(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Exact referral counts and HyperLogLog++ distinct referees per referrer club."""
    cur = current_referral_rows(src).select("referral_id", "referrer_id", "referee_id")
    users = latest_user_rows(src["user_logs"]).select(F.col("user_id").alias("referrer_user_id"), _club("homeclub").alias("club"))
    df = left_join_spread_nulls(cur, users, "referrer_id", "referrer_user_id")
    return df.groupBy("club").agg(
        _count().alias("referrals"), F.approx_count_distinct("referee_id", rsd).alias("referees")
    )


@job
def approx_heavy_referrers(src: Sources, share: float = 0.05) -> DataFrame:
    """Referrers holding at least ``share`` of all current referrals, in one pass.

    One aggregation counts every referrer (null included) with map-side combining; the
    result is checkpointed, and the grand total -- one number -- is summed from it to
    set the threshold. Counts are exact, well inside the 1% the dashboard allows.
    """
    cur = current_referral_rows(src).select("referrer_id")
    counts = cur.groupBy("referrer_id").agg(_count().alias("referrals")).checkpoint(eager=True)
    total = counts.agg(F.sum("referrals")).first()[0] or 0
    return counts.where(F.col("referrer_id").isNotNull() & (F.col("referrals") >= F.lit(share * total)))


@job
def audit_sample_by_status(src: Sources, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each current referral kept independently with probability ``fraction``.

    The draw is a hash of the referral id and the seed, so reruns pick the same rows
    however the data is partitioned.
    """
    cur = current_referrals(src["user_referrals"].drop(*REFERRAL_TEXT_COLUMNS))
    draw = F.pmod(F.xxhash64(F.col("referral_id"), F.lit(seed)), F.lit(1_000_000))
    kept = cur.where(draw < F.lit(int(round(fraction * 1_000_000))))
    return kept.select("referral_id", "user_referral_status_id", "referrer_id", "referral_at")



@job
def referrer_month_cohorts(src: Sources) -> DataFrame:
    """Referrer retention by cohort: referrers grouped by the UTC month of their first
    current referral, and how many of each cohort refer again in each later month.

    Everything is aggregated per (referrer, month) first, so the cohort tables hold one
    row per active referrer-month, never per referral.
    """
    cur = current_referral_rows(src).where(F.col("referrer_id").isNotNull() & F.col("referral_at").isNotNull())
    active = cur.groupBy("referrer_id", utc_month_start("referral_at").alias("month")).agg(_count().alias("n"))
    first = active.groupBy("referrer_id").agg(F.min("month").alias("cohort_month"))
    sized = first.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    per_month = active.join(first, "referrer_id").groupBy("cohort_month", "month").agg(
        _count().alias("active_referrers"), F.sum("n").alias("referrals")
    )
    return per_month.join(sized, "cohort_month").select(
        "cohort_month",
        F.col("month").alias("active_month"),
        F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_size",
        "active_referrers",
        F.col("referrals").cast("long").alias("referrals"),
        (F.col("active_referrers") / F.col("cohort_size")).alias("retention"),
    )


# --- reference SQL (DuckDB) stating what the jobs above return --------------------------

REFERRER_SCORECARD_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.REWARD_CTE, Q.PAID_CTE) + """
SELECT referrer_id, count(*) AS referrals, count(DISTINCT referee_id) AS referees,
       count(*) FILTER (WHERE rw.reward_value > 0) AS rewarded,
       count(*) FILTER (WHERE paid.paid_tx IS NOT NULL) AS paid,
       CAST(coalesce(sum(trunc(rw.reward_value)) FILTER (WHERE rw.reward_value > 0), 0) AS BIGINT) AS reward_days
FROM cur LEFT JOIN rw ON cur.referral_reward_id = rw.reward_id LEFT JOIN paid ON cur.transaction_id = paid.paid_tx
WHERE referrer_id IS NOT NULL GROUP BY referrer_id"""

TOP_REFERRERS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY referrals DESC, referrer_id) AS INTEGER) AS rank, referrer_id, referrals
FROM (SELECT referrer_id, count(*) AS referrals FROM cur WHERE referrer_id IS NOT NULL GROUP BY referrer_id)
ORDER BY rank LIMIT 20"""

CLUB_MONTH_GROWTH_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE) + f"""
, m AS (
  SELECT upper(trim(lu.homeclub)) AS club, CAST(date_trunc('month', {Q.instant('cur.referral_at')}) AS DATE) AS month,
         count(*) AS referrals
  FROM cur JOIN lu ON cur.referrer_id = lu.user_id
  WHERE {Q.instant('cur.referral_at')} IS NOT NULL AND lu.homeclub IS NOT NULL GROUP BY ALL)
SELECT a.club, a.month, a.referrals, coalesce(b.referrals, 0) AS previous,
       a.referrals - coalesce(b.referrals, 0) AS change
FROM m a LEFT JOIN m b ON a.club = b.club AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

CLUB_MONTHLY_SUMMARY_SQL = Q.with_ctes(
    Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE, Q.STATUS_CTE, Q.PAID_CTE
) + f"""
SELECT upper(trim(referrer_homeclub)) AS club,
       CAST(date_trunc('month', {Q.wall_clock('referral_ts', 'zone')}) AS DATE) AS month,
       count(*) AS referrals,
       count(*) FILTER (WHERE st.status_key = 'berhasil') AS successful,
       count(*) FILTER (WHERE paid.paid_tx IS NOT NULL) AS paid
FROM zr LEFT JOIN st ON zr.user_referral_status_id = st.status_id LEFT JOIN paid ON zr.transaction_id = paid.paid_tx
WHERE referral_ts IS NOT NULL GROUP BY ALL"""

SOURCE_CATEGORY_FUNNEL_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_LEADS_CTE, Q.STATUS_CTE, Q.PAID_CTE) + """
SELECT CASE WHEN referral_source = 'User Sign Up' THEN 'Online'
            WHEN referral_source = 'Draft Transaction' THEN 'Offline'
            WHEN referral_source = 'Lead' THEN coalesce(ll.source_category, 'Unknown')
            ELSE 'Unknown' END AS category,
       count(*) AS referrals, count(cur.transaction_id) AS with_transaction,
       count(*) FILTER (WHERE paid.paid_tx IS NOT NULL) AS paid,
       count(*) FILTER (WHERE st.status_key = 'berhasil') AS successful
FROM cur LEFT JOIN ll ON cur.referee_id = ll.lead_id LEFT JOIN st ON cur.user_referral_status_id = st.status_id
LEFT JOIN paid ON cur.transaction_id = paid.paid_tx GROUP BY ALL"""

DAILY_REFERRAL_COUNTS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_USERS_CTE, Q.LATEST_LEADS_CTE, Q.ZONED_CTE) + f"""
SELECT CAST({Q.wall_clock('referral_ts', 'zone')} AS DATE) AS day, count(*) AS referrals,
       count(DISTINCT referrer_id) AS referrers
FROM zr WHERE referral_ts IS NOT NULL GROUP BY ALL"""

REWARD_LIABILITY_MONTHLY_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_LOGS_CTE, Q.REWARD_CTE) + f"""
SELECT CAST(date_trunc('month', {Q.instant('lg.created_at')}) AS DATE) AS month, count(*) AS granted,
       CAST(sum(coalesce(trunc(rw.reward_value), 0)) AS BIGINT) AS reward_days
FROM cur JOIN lg ON lg.user_referral_id = cur.referral_id LEFT JOIN rw ON cur.referral_reward_id = rw.reward_id
WHERE {Q.flag('lg.is_reward_granted')} AND {Q.instant('lg.created_at')} IS NOT NULL GROUP BY ALL"""

_LATENCY_CTE = f"""
lat AS (
  SELECT trim(cur.referral_source) AS referral_source,
         (epoch_us(fp.first_paid_at) - epoch_us({Q.instant('cur.referral_at')})) / 3600000000.0 AS latency_hours
  FROM cur JOIN (SELECT transaction_id, min({Q.instant('transaction_at')}) AS first_paid_at FROM paid_transactions
                 WHERE upper(trim(transaction_status)) = 'PAID' GROUP BY transaction_id) fp
    ON cur.transaction_id = fp.transaction_id
  WHERE fp.first_paid_at IS NOT NULL AND {Q.instant('cur.referral_at')} IS NOT NULL)"""

PAYMENT_LATENCY_PERCENTILES_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, _LATENCY_CTE) + """
, ranked AS (SELECT referral_source, latency_hours,
                    row_number() OVER (PARTITION BY referral_source ORDER BY latency_hours) AS r,
                    count(*) OVER (PARTITION BY referral_source) AS n FROM lat)
SELECT referral_source, max(n) AS n,
       max(latency_hours) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       max(latency_hours) FILTER (WHERE r = ceil(0.9 * n)) AS p90,
       max(latency_hours) FILTER (WHERE r = ceil(0.99 * n)) AS p99
FROM ranked GROUP BY referral_source"""

LEAD_CONVERSION_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_LEADS_CTE, Q.PAID_CTE) + """
, per_lead AS (SELECT referee_id AS lead_id, bool_or(paid.paid_tx IS NOT NULL) AS any_paid
               FROM cur LEFT JOIN paid ON cur.transaction_id = paid.paid_tx
               WHERE referee_id IS NOT NULL GROUP BY referee_id)
SELECT coalesce(CASE WHEN trim(ll.source_category) <> ''
                     THEN upper(left(trim(ll.source_category), 1)) || lower(substr(trim(ll.source_category), 2)) END,
                'Unknown') AS category,
       count(DISTINCT ll.lead_id) AS leads, count(per_lead.lead_id) AS referred,
       count(*) FILTER (WHERE per_lead.any_paid) AS paid
FROM ll LEFT JOIN per_lead ON ll.lead_id = per_lead.lead_id GROUP BY ALL"""

FIRST_GRANT_DELAY_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
, g AS (SELECT user_referral_id, min({Q.instant('created_at')}) AS first_grant_at FROM user_referral_logs
        WHERE {Q.flag('is_reward_granted')} AND {Q.instant('created_at')} IS NOT NULL GROUP BY user_referral_id)
SELECT referral_id, g.first_grant_at,
       (epoch_us(g.first_grant_at) - epoch_us({Q.instant('cur.referral_at')})) / 3600000000.0 AS delay_hours
FROM cur JOIN g ON g.user_referral_id = cur.referral_id WHERE {Q.instant('cur.referral_at')} IS NOT NULL"""

GRANTS_WITHOUT_SUCCESS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE, Q.LATEST_LOGS_CTE, Q.STATUS_CTE) + f"""
SELECT referral_id, user_referral_status_id, st.description AS status
FROM cur JOIN lg ON lg.user_referral_id = cur.referral_id LEFT JOIN st ON cur.user_referral_status_id = st.status_id
WHERE {Q.flag('lg.is_reward_granted')} AND coalesce(st.status_key, '') <> 'berhasil'"""

REFERRER_MONTH_COHORTS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
, act AS (SELECT referrer_id, CAST(date_trunc('month', {Q.instant('referral_at')}) AS DATE) AS month, count(*) AS n
          FROM cur WHERE referrer_id IS NOT NULL AND {Q.instant('referral_at')} IS NOT NULL GROUP BY ALL)
, fst AS (SELECT referrer_id, min(month) AS cohort_month FROM act GROUP BY referrer_id)
, sz AS (SELECT cohort_month, count(*) AS cohort_size FROM fst GROUP BY cohort_month)
SELECT fst.cohort_month, act.month AS active_month,
       CAST(datediff('month', fst.cohort_month, act.month) AS INTEGER) AS months_since_first,
       sz.cohort_size, count(*) AS active_referrers, CAST(sum(act.n) AS BIGINT) AS referrals,
       count(*) / sz.cohort_size AS retention
FROM act JOIN fst USING (referrer_id) JOIN sz USING (cohort_month)
GROUP BY fst.cohort_month, act.month, sz.cohort_size"""
