"""Fraud signals: self-referrals, shared phones, repeated referees, referral bursts,
and an unsupervised anomaly score per referrer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.functions.text import parse_number, phone_key, upper_trim
from refaudit.functions.times import to_wall_clock
from refaudit.operators.joins import broadcast_if_small, left_join_spread_nulls
from refaudit.operators.running import running_sum
from refaudit.plans.enrich import current_referral_rows
from refaudit.plans import sql_common as Q
from refaudit.sources.tables import Sources, job

DAY_MICROS = 24 * 3600 * 1_000_000


def _count(c: Column | None = None) -> Column:
    return F.count(F.lit(1)) if c is None else F.count_if(c)


@job
def self_referrals(src: Sources) -> DataFrame:
    """Referrals whose referee is the referrer, or uses one of the referrer's phones.

    The phone check joins on (referrer, phone key), so a referrer with many referrals
    spreads over as many join keys as it has distinct referee phones.
    """
    cur = current_referral_rows(src, with_text=True).where(F.col("referrer_id").isNotNull())
    cur = cur.select("referral_id", "referrer_id", "referee_id", phone_key("referee_phone").alias("pk"))
    phones = (
        src["user_logs"]
        .select(F.col("user_id").alias("u_id"), phone_key("phone_number").alias("u_pk"))
        .where(F.col("u_pk").isNotNull() & F.col("u_id").isNotNull())
        .distinct()
    )
    j = cur.join(phones, (cur.referrer_id == phones.u_id) & (cur.pk == phones.u_pk), "left")
    j = j.groupBy("referral_id", "referrer_id", "referee_id").agg(F.bool_or(F.col("u_id").isNotNull()).alias("same_phone"))
    reason = F.when(F.col("referee_id") == F.col("referrer_id"), F.lit("same_id")).when(
        F.col("same_phone"), F.lit("same_phone")
    )
    return j.select("referral_id", "referrer_id", reason.alias("reason")).where(F.col("reason").isNotNull())


@job
def shared_phone_referees(src: Sources) -> DataFrame:
    cur = current_referral_rows(src, with_text=True).select(phone_key("referee_phone").alias("phone"), "referee_id", "referrer_id")
    agg = cur.where(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.count_distinct("referee_id").alias("referees"),
        _count().alias("referrals"),
        F.count_distinct("referrer_id").alias("referrers"),
    )
    return agg.where(F.col("referees") >= 2)


@job
def repeated_referees(src: Sources) -> DataFrame:
    cur = current_referral_rows(src).where(F.col("referee_id").isNotNull())
    agg = cur.groupBy("referee_id").agg(_count().alias("referrals"), F.count_distinct("referrer_id").alias("referrers"))
    return agg.where(F.col("referrals") >= 2)


@job
def referrer_velocity(src: Sources, threshold: int = 20) -> DataFrame:
    """Largest number of a referrer's referrals in any closed 24-hour span ``[t, t+24h]``.

    For each referral time ``t`` the span count is ``N(<= t+24h) - N(< t)``, where
    ``N`` counts the referrer's referrals in time order. Both counts come from one
    distributed running count over the referrals plus two probe rows per referral, so a
    referrer with a tenth of all referrals, bunched on a few busy days, is still split
    across many tasks instead of being sorted in one.
    """
    cur = current_referral_rows(src).where(F.col("referrer_id").isNotNull() & F.col("referral_at").isNotNull())
    base = cur.select("referrer_id", "referral_id", F.unix_micros("referral_at").alias("t"))
    # kind: -1 start probe (before equal times), 0 a referral, 1 end probe (after equal times)
    events = base.select("referrer_id", "referral_id", "t", F.lit(0).alias("kind"), F.col("t").alias("anchor_t"))
    starts = base.select("referrer_id", "referral_id", "t", F.lit(-1).alias("kind"), F.col("t").alias("anchor_t"))
    ends = base.select(
        "referrer_id", "referral_id", (F.col("t") + F.lit(DAY_MICROS)).alias("t"), F.lit(1).alias("kind"), F.col("t").alias("anchor_t")
    )
    allrows = events.unionByName(starts).unionByName(ends)
    counted = running_sum(
        allrows,
        ["referrer_id"],
        [F.col("t"), F.col("kind"), F.col("referral_id")],
        F.when(F.col("kind") == 0, 1).otherwise(0),
        "n_upto",
    )
    probes = counted.where(F.col("kind") != 0)
    spans = probes.groupBy("referrer_id", "referral_id", "anchor_t").agg(
        (F.max(F.when(F.col("kind") == 1, F.col("n_upto"))) - F.max(F.when(F.col("kind") == -1, F.col("n_upto")))).alias("span")
    )
    best = spans.groupBy("referrer_id").agg(
        F.max(F.struct(F.col("span"), (-F.col("anchor_t")).alias("neg_t"))).alias("b")
    )
    return best.select(
        "referrer_id",
        F.col("b.span").cast("long").alias("max_24h"),
        F.timestamp_micros(-F.col("b.neg_t")).alias("window_start"),
    ).where(F.col("max_24h") >= threshold)


# Features of the referrer anomaly score.
ANOMALY_FEATURES = (
    "referrals",
    "referrals_per_active_day",
    "max_daily_referrals",
    "shared_phone_share",
    "rewarded_share",
    "unpaid_reward_share",
    "repeat_referee_share",
)


@job
def referrer_anomaly_scores(src: Sources) -> DataFrame:
    """Unsupervised anomaly score per referrer for fraud review.

    Each referrer gets volume, burst, shared-phone and reward features; every feature is
    turned into a robust z-score against all referrers (median and MAD from Spark's
    quantile sketch, so the statistics are a handful of numbers) and the score is the
    mean of the positive z-scores. Higher means more unusual.
    """
    cur = current_referral_rows(src, with_text=True).where(F.col("referrer_id").isNotNull())
    rewards = src["referral_rewards"].select(F.col("id").alias("rid"), parse_number("reward_value").alias("reward_value"))
    rewards = broadcast_if_small(rewards)
    cur = cur.join(rewards, cur.referral_reward_id == rewards.rid, "left")
    paid = (
        src["paid_transactions"].where(upper_trim("transaction_status") == "PAID").select(F.col("transaction_id").alias("ptx")).distinct()
    )
    cur = left_join_spread_nulls(cur, paid, "transaction_id", "ptx")
    pk = phone_key("referee_phone")
    phone_users = cur.where(pk.isNotNull()).groupBy(pk.alias("of_pk")).agg(F.count_distinct("referee_id").alias("pk_referees"))
    cur = left_join_spread_nulls(cur.withColumn("pk", pk), phone_users, "pk", "of_pk")
    daily = (
        cur.where(F.col("referral_at").isNotNull())
        .groupBy("referrer_id", to_wall_clock("referral_at", F.lit("UTC")).cast("date").alias("d"))
        .agg(_count().alias("n_day"))
    )
    per_day = daily.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.max("n_day").alias("max_daily_referrals")
    )
    rewarded = F.coalesce(F.col("reward_value") > 0, F.lit(False))
    feats = cur.groupBy("referrer_id").agg(
        _count().alias("referrals"),
        F.avg(F.coalesce(F.col("pk_referees") >= 2, F.lit(False)).cast("double")).alias("shared_phone_share"),
        F.avg(rewarded.cast("double")).alias("rewarded_share"),
        F.avg((rewarded & F.col("ptx").isNull()).cast("double")).alias("unpaid_reward_share"),
        (F.lit(1.0) - F.count_distinct("referee_id") / _count()).alias("repeat_referee_share"),
    )
    feats = feats.join(per_day, "referrer_id", "left").withColumns(
        {
            "referrals_per_active_day": F.col("referrals") / F.greatest(F.col("active_days"), F.lit(1)),
            "max_daily_referrals": F.coalesce(F.col("max_daily_referrals"), F.lit(0)).cast("double"),
            "referrals": F.col("referrals").cast("double"),
        }
    ).checkpoint(eager=True)
    stats = feats.agg(
        *[F.percentile_approx(c, 0.5, 10_000).alias(f"med_{c}") for c in ANOMALY_FEATURES]
    ).first()
    with_dev = feats.withColumns({f"dev_{c}": F.abs(F.col(c) - F.lit(stats[f"med_{c}"])) for c in ANOMALY_FEATURES})
    mads = with_dev.agg(*[F.percentile_approx(f"dev_{c}", 0.5, 10_000).alias(c) for c in ANOMALY_FEATURES]).first()
    z = {
        c: F.greatest((F.col(c) - F.lit(stats[f"med_{c}"])) / F.lit(max(1.4826 * (mads[c] or 0.0), 1e-6)), F.lit(0.0))
        for c in ANOMALY_FEATURES
    }
    score = sum(z.values(), F.lit(0.0)) / F.lit(float(len(ANOMALY_FEATURES)))
    return feats.select("referrer_id", *[F.col(c).cast("double") for c in ANOMALY_FEATURES], score.alias("anomaly_score"))


# --- reference SQL (DuckDB) stating what the jobs above return --------------------------

REPEATED_REFEREES_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + """
SELECT referee_id, count(*) AS referrals, count(DISTINCT referrer_id) AS referrers
FROM cur WHERE referee_id IS NOT NULL GROUP BY referee_id HAVING count(*) >= 2"""

SHARED_PHONE_REFEREES_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
SELECT {Q.phone('referee_phone')} AS phone, count(DISTINCT referee_id) AS referees, count(*) AS referrals,
       count(DISTINCT referrer_id) AS referrers
FROM cur WHERE {Q.phone('referee_phone')} IS NOT NULL GROUP BY ALL HAVING count(DISTINCT referee_id) >= 2"""

SELF_REFERRALS_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
, ph AS (SELECT DISTINCT user_id, {Q.phone('phone_number')} AS pk FROM user_logs)
SELECT referral_id, referrer_id,
       CASE WHEN referee_id = referrer_id THEN 'same_id' ELSE 'same_phone' END AS reason
FROM cur
WHERE referrer_id IS NOT NULL AND (referee_id = referrer_id OR EXISTS (
  SELECT 1 FROM ph WHERE ph.user_id = cur.referrer_id AND ph.pk = {Q.phone('cur.referee_phone')}))"""

REFERRER_VELOCITY_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
, t AS (SELECT referrer_id, referral_id, {Q.instant('referral_at')} AS ts FROM cur
        WHERE referrer_id IS NOT NULL AND {Q.instant('referral_at')} IS NOT NULL)
, spans AS (SELECT a.referrer_id, a.referral_id, a.ts AS start_ts, count(*) AS n FROM t a JOIN t b
            ON a.referrer_id = b.referrer_id AND b.ts >= a.ts AND b.ts <= a.ts + INTERVAL 24 HOURS
            GROUP BY a.referrer_id, a.referral_id, a.ts)
, best AS (SELECT referrer_id, max(n) AS max_24h FROM spans GROUP BY referrer_id)
SELECT best.referrer_id, best.max_24h, min(spans.start_ts) AS window_start
FROM best JOIN spans ON spans.referrer_id = best.referrer_id AND spans.n = best.max_24h
WHERE best.max_24h >= 20 GROUP BY best.referrer_id, best.max_24h"""
