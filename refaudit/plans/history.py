"""What was known at an earlier time: a lead's status when it was referred, and the status of
all referrals at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.functions.times import utc_month_start
from refaudit.operators.asof import last_event_before
from refaudit.operators.joins import broadcast_if_small
from refaudit.plans import sql_common as Q
from refaudit.plans.enrich import current_referral_rows
from refaudit.sources.tables import Sources, job, typed_lead_logs, typed_referrals


@job
def lead_status_at_referral(src: Sources) -> DataFrame:
    """Each referred lead with the status it had when it was referred.

    The lead's latest row at or before the referral counts, the one with the highest id if
    several share a time. Rows without a time never count. A lead without a row by then is
    listed with nulls. Referrals without a time, or of people who are no leads, are left out.
    """
    leads = typed_lead_logs(src["lead_logs"]).select("lead_id", F.col("created_at").alias("at"), "id", "current_status")
    referrals = current_referral_rows(src).where("referral_at is not null and referee_id is not null")
    referred = referrals.select("referral_id", F.col("referee_id").alias("lead_id"), F.col("referral_at").alias("at"))
    referred = referred.join(leads.select("lead_id").distinct(), "lead_id", "left_semi")
    found = last_event_before(referred, leads, "lead_id", "at", tie=F.col("id"), name="lead")
    return found.select("referral_id", "lead_id", F.col("at").alias("referral_at"), F.col("lead.current_status").alias("lead_status"), F.col("lead.at").alias("status_since"))


LEAD_STATUS_AT_REFERRAL_SQL = Q.with_ctes(Q.CURRENT_REFERRALS_CTE) + f"""
, r AS (SELECT referral_id, referee_id, {Q.instant('referral_at')} AS made FROM cur
        WHERE referee_id IN (SELECT lead_id FROM lead_logs))
, l AS (SELECT lead_id, id, current_status, {Q.instant('created_at')} AS since FROM lead_logs)
SELECT referral_id, referee_id AS lead_id, made AS referral_at, current_status AS lead_status, since AS status_since
FROM (SELECT r.*, l.current_status, l.since,
             row_number() OVER (PARTITION BY referral_id ORDER BY l.since DESC NULLS LAST, l.id DESC) AS n
      FROM r LEFT JOIN l ON r.referee_id = l.lead_id AND l.since <= r.made)
WHERE n = 1 AND made IS NOT NULL"""


@job
def month_end_status_counts(src: Sources) -> DataFrame:
    """How many referrals stood in each status at the end of every month, as known then.

    The last version of a referral in a month takes it out of the status it had before and puts
    it into its own. These changes are added up over the months, so a referral makes rows only
    in months in which its status changes. Months are those of UTC, from the first version to
    the last. Versions without a time are ignored.
    """
    versions = typed_referrals(src["user_referrals"].select("referral_id", "updated_at", "user_referral_status_id")).where("updated_at is not null")
    last = versions.groupBy("referral_id", utc_month_start("updated_at").alias("month")).agg(F.max(F.struct("updated_at", F.col("user_referral_status_id").alias("status"))).alias("last"))
    by_month = Window.partitionBy("referral_id").orderBy("month")
    moves = last.select("month", F.col("last.status").alias("now"), F.lag("last.status").over(by_month).alias("before"), (F.row_number().over(by_month) == 1).alias("new"))
    # A status that is left again becomes null, which is not the status of a new referral.
    changes = moves.where("new or not (now <=> before)").select(
        "month", F.explode(F.when(F.col("new"), F.array(F.struct(F.col("now").alias("status"), F.lit(1).alias("change")))).otherwise(
            F.array(F.struct(F.col("now").alias("status"), F.lit(1).alias("change")), F.struct(F.col("before").alias("status"), F.lit(-1).alias("change"))))).alias("x")
    )
    sums = changes.groupBy("month", F.col("x.status").alias("status_id")).agg(F.sum("x.change").alias("change"))
    # From here on there is a row for each month and status at most.
    last_month = last.agg(F.max("month")).scalar()
    by_status = Window.partitionBy("status_id").orderBy("month")
    totals = sums.select("month", "status_id", F.sum("change").over(by_status).alias("referrals"), F.lead("month").over(by_status).alias("next")).where("referrals > 0")
    until = F.coalesce(F.add_months("next", -1), last_month)
    months = totals.select(F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "status_id", "referrals")
    names = broadcast_if_small(src["user_referral_statuses"].select(F.col("id").alias("status_id"), F.col("description").alias("status")))
    return months.join(names, "status_id", "left").select("month", F.col("status_id").alias("user_referral_status_id"), "status", "referrals")


MONTH_END_STATUS_COUNTS_SQL = f"""
WITH v AS (SELECT referral_id, user_referral_status_id AS status_id, {Q.instant('updated_at')} AS written
           FROM user_referrals WHERE {Q.instant('updated_at')} IS NOT NULL)
, months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(written)), max(written), INTERVAL 1 MONTH)) AS DATE) AS month FROM v)
, known AS (SELECT month, referral_id, status_id,
                   row_number() OVER (PARTITION BY month, referral_id ORDER BY written DESC, status_id DESC) AS n
            FROM months JOIN v ON v.written < month + INTERVAL 1 MONTH)
SELECT month, status_id AS user_referral_status_id, description AS status, count(*) AS referrals
FROM known LEFT JOIN user_referral_statuses ON id = status_id WHERE n = 1 GROUP BY ALL"""
