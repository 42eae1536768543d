"""The audit report: quota selection, the 24-column report and its data dictionary."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refaudit.functions.text import parse_flag, strip_ws
from refaudit.operators.latest import latest_user_rows
from refaudit.operators.sequence import dense_sequence_ids
from refaudit.plans.enrich import REFERRAL_KEY, attach, display_columns, keyed_referrals, referral_key
from refaudit.plans.quality import profile_sources, read_csv, write_csv, write_profile_csv
from refaudit.plans.verdicts import best_row_per_referral, classified_rows, deciding_row_per_referral
from refaudit.session import new_work_dir, saved
from refaudit.sources.tables import Sources, job

# Report size the programme asks for; earned referrals are all kept even beyond it.
DEFAULT_QUOTA = 46

# Report columns in order, with the description shown in the data dictionary.
REPORT_COLUMNS: list[tuple[str, str]] = [
    ("referral_details_id", "Sequential id of the referral in the report, ordered by referral id"),
    ("referral_id", "Referral key"),
    ("referral_source", "Channel the referral came from"),
    ("referral_source_category", "Online or Offline; lead referrals take the lead's own category"),
    ("referral_at", "Time of the referral on the local wall clock of the referrer's club"),
    ("referrer_id", "Member who made the referral"),
    ("referrer_name", "Referrer's current name, title-cased"),
    ("referrer_phone_number", "Referrer's current phone number"),
    ("referrer_homeclub", "Referrer's current home club"),
    ("referee_id", "Person who was referred"),
    ("referee_name", "Referee's name as typed, title-cased"),
    ("referee_phone", "Referee's phone as typed"),
    ("referral_status", "Status of the referral: Menunggu, Berhasil or Tidak Berhasil"),
    ("num_reward_days", "Whole reward days promised for the referral"),
    ("transaction_id", "Payment linked to the referral"),
    ("transaction_status", "Status of that payment"),
    ("transaction_at", "Payment time on the local wall clock of the payment's zone"),
    ("transaction_location", "Club where the payment was made"),
    ("transaction_type", "NEW or REJOIN"),
    ("updated_at", "Time the referral was last updated, local wall clock"),
    ("reward_granted_at", "Time the reward was granted according to the latest log, local wall clock"),
    ("is_business_logic_valid", "Whether the referral passes the programme's business rules"),
    ("business_logic_reason", "Code of the first rule that decided the verdict"),
    ("reward_value", "Reward amount read from the reward text"),
]

# Defaults applied after the rules run (the rules see the nulls).
_TEXT_DEFAULTS = [
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referee_name",
    "referee_phone",
    "transaction_status",
    "transaction_location",
    "transaction_type",
]


#: What report columns are made of. Other columns of judged referrals need not be carried along.
_JUDGED_COLUMNS = [
    REFERRAL_KEY,
    "report_tier",
    "referral_id",
    "referral_source",
    "referral_source_category",
    "referral_at",
    "referral_at_local",
    "referrer_id",
    "referrer_name_raw",
    "referrer_phone_raw",
    "referrer_homeclub",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "num_reward_days",
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "timezone_transaction",
    "transaction_type",
    "updated_at",
    "reward_granted_at",
    "is_business_logic_valid",
    "business_logic_reason",
    "reward_value",
]


def judged_referrals(src: Sources) -> DataFrame:
    """One verdict row per current referral, with all that its report row is made of."""
    return best_row_per_referral(classified_rows(src, with_text=True)).select(*_JUDGED_COLUMNS)


def report_rows(src: Sources, judged: DataFrame | None = None) -> DataFrame:
    """One verdict row per current referral, in report columns, ``report_tier`` kept.

    ``judged`` are some of the :func:`judged_referrals`, if not all are wanted;
    ``referral_details_id`` counts all referrals of ``src`` either way.
    """
    best = display_columns(judged_referrals(src) if judged is None else judged)
    # Every current referral is one distinct referral id, so the ids need only that column.
    ids = dense_sequence_ids(src["user_referrals"], "referral_id", "referral_details_id")
    df = best.join(ids.select(referral_key("referral_id").alias(REFERRAL_KEY), "referral_details_id"), REFERRAL_KEY, "left")
    cols: dict[str, Column] = {
        "referral_details_id": F.col("referral_details_id"),
        "referral_id": F.col("referral_id"),
        "referral_source": F.col("referral_source"),
        "referral_source_category": F.coalesce(F.col("referral_source_category"), F.lit("Unknown")),
        "referral_at": F.col("referral_at_local"),
        "referrer_id": F.col("referrer_id"),
        "referrer_name": F.col("referrer_name"),
        "referrer_phone_number": F.col("referrer_phone_number"),
        "referrer_homeclub": F.col("referrer_homeclub"),
        "referee_id": F.col("referee_id"),
        "referee_name": F.col("referee_name_display"),
        "referee_phone": F.col("referee_phone_display"),
        "referral_status": F.coalesce(F.col("referral_status"), F.lit("Unknown")),
        "num_reward_days": F.coalesce(F.col("num_reward_days"), F.lit(0)).cast("int"),
        "transaction_id": F.col("transaction_id"),
        "transaction_status": F.col("transaction_status"),
        "transaction_at": F.col("transaction_at_local"),
        "transaction_location": F.col("transaction_location"),
        "transaction_type": F.col("transaction_type"),
        "updated_at": F.col("updated_at_local"),
        "reward_granted_at": F.col("reward_granted_at_local"),
        "is_business_logic_valid": F.col("is_business_logic_valid"),
        "business_logic_reason": F.col("business_logic_reason"),
        "reward_value": F.coalesce(F.col("reward_value"), F.lit(0.0)).cast("double"),
    }
    for name in _TEXT_DEFAULTS:
        cols[name] = F.coalesce(cols[name], F.lit(""))
    out = df.select(
        *[cols[name].alias(name, metadata={"comment": desc}) for name, desc in REPORT_COLUMNS],
        F.col("report_tier"),
        F.col("transaction_at").alias("_order_transaction_at"),
        F.col("referral_at").alias("_order_referral_at"),
    )
    return out


def report_order() -> list[Column]:
    return [
        F.col("report_tier").asc(),
        F.when(F.col("report_tier") < 3, F.col("_order_transaction_at")).desc_nulls_last(),
        F.col("_order_referral_at").desc_nulls_last(),
        F.col("referral_id").asc(),
    ]


def quota_select(rows: DataFrame, quota: int | None = DEFAULT_QUOTA) -> DataFrame:
    """Pick report rows: every tier-1 row, then tiers 2 and 3 up to ``quota`` rows in total.

    Tiers 1 and 2 order by latest payment then latest referral time; tier 3 by latest
    referral time only (instants, nulls last, then referral id). The cut is a top-N over
    one row per referral, so only ``quota`` rows ever reach the driver-side merge.
    ``quota=None`` keeps every row.
    """
    order = report_order()
    if quota is None:
        return rows.orderBy(*order)
    top = rows.orderBy(*order).limit(quota).where(F.col("report_tier") > 1)
    return rows.where(F.col("report_tier") == 1).unionByName(top).orderBy(*order)


def candidates(judged: DataFrame, quota: int) -> DataFrame:
    """Every tier-1 row and the first ``quota`` others: all that :func:`quota_select` can pick.

    Tasks drop other rows before anything moves, and ``judged`` is computed once.
    """
    alone = F.when(F.col("report_tier") == 1, F.col(REFERRAL_KEY))
    rank = F.row_number().over(Window.partitionBy(alone).orderBy(*report_order()))
    return judged.withColumn("_rank", rank).where(F.col("_rank") <= max(quota, 1)).drop("_rank")


def chosen_rows(src: Sources, quota: int | None = DEFAULT_QUOTA) -> tuple[DataFrame, DataFrame]:
    """Report rows of at least the report's referrals, and the ids of these with a ``place`` that ascends in report order.

    All referrals are judged once, with names and phones: finding the chosen ones again in the large
    tables would move these tables a second time. Few others than the chosen ones are written and
    made ready for display.
    """
    order = [F.col("transaction_at").alias("_order_transaction_at"), F.col("referral_at").alias("_order_referral_at")]
    judged = judged_referrals(src).select("*", *order)
    rows = saved(judged if quota is None else candidates(judged, quota), "report-candidates")
    places = saved(quota_select(rows, quota).select("referral_id", F.monotonically_increasing_id().alias("place")), "report-places")
    # Written once, since sorting reads its input twice.
    return saved(report_rows(src, rows), "report-rows"), places


def in_report_order(rows: DataFrame, places: DataFrame) -> DataFrame:
    return rows.join(places, "referral_id").orderBy("place").drop("place")


@job
def quota_selection(src: Sources, quota: int | None = DEFAULT_QUOTA) -> DataFrame:
    """The report's referrals with their tier, in report order."""
    rows = in_report_order(*chosen_rows(src, quota))
    return rows.select("report_tier", *[name for name, _ in REPORT_COLUMNS])


@job
def audit_report(src: Sources, quota: int | None = DEFAULT_QUOTA) -> DataFrame:
    """The prioritised report in its 24 documented columns."""
    return quota_selection(src, quota).drop("report_tier")


@job
def unreported_referrals(src: Sources, quota: int | None = DEFAULT_QUOTA) -> DataFrame:
    """Referrals left out of the quota report, with their verdict, for follow-up."""
    # Nearly all referrals are left out, so all are judged once and the few of the report taken away.
    rows = saved(report_rows(src), "judged-referrals")
    names = [name for name, _ in REPORT_COLUMNS]
    if quota is None:
        return rows.where("false").select(*names)
    top = rows.orderBy(*report_order()).limit(quota).select("referral_id")
    return rows.where("report_tier > 1").join(top, "referral_id", "left_anti").select(*names)


def data_dictionary(spark, schema: StructType) -> DataFrame:
    """``column``, ``description`` and ``data_type`` of each report column, from its schema."""
    rows = [(f.name, f.metadata.get("comment", ""), f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column string, description string, data_type string")


def referee_member_lookup(src: Sources) -> DataFrame:
    """The referee's current member record, when the referee is an existing member."""
    u = latest_user_rows(src["user_logs"])
    return u.select(
        F.col("user_id").alias("referee_user_id"),
        F.col("name").alias("referee_member_name"),
        F.col("phone_number").alias("referee_member_phone"),
        strip_ws("homeclub").alias("referee_homeclub"),
        parse_flag("is_deleted").alias("referee_member_deleted"),
    )


@job
def referral_enrichment(src: Sources) -> DataFrame:
    """One wide, cleaned row per current referral.

    Status, reward, latest log, referrer, referee (member record and lead) and the
    payment row the verdict rests on (first matching rule, then the latest payment), with the
    source category, the chosen zone and local times, and the verdict itself.
    """
    best = deciding_row_per_referral(classified_rows(src, with_text=True))
    rows = display_columns(attach(best, keyed_referrals(src, with_text=True), "referee_id", referee_member_lookup(src), "referee_user_id"))
    return rows.select(
        "referral_id",
        "referral_at",
        "referral_at_local",
        "referral_source",
        F.coalesce(F.col("referral_source_category"), F.lit("Unknown")).alias("referral_source_category"),
        "referral_zone",
        "zone_origin",
        "zone_valid",
        "referrer_id",
        "referrer_name",
        "referrer_phone_number",
        "referrer_homeclub",
        "referrer_timezone",
        "referrer_expiry",
        "referrer_is_deleted",
        "membership_active",
        "referee_id",
        F.col("referee_name_display").alias("referee_name"),
        F.col("referee_phone_display").alias("referee_phone"),
        "referee_member_name",
        "referee_member_phone",
        "referee_homeclub",
        "referee_member_deleted",
        "lead_source_category",
        "lead_timezone",
        "user_referral_status_id",
        "referral_status",
        "referral_reward_id",
        "reward_value",
        "num_reward_days",
        "log_id",
        "log_created_at",
        "log_granted",
        "reward_granted_at",
        "transaction_id",
        "transaction_status",
        "transaction_at",
        "transaction_at_local",
        "transaction_location",
        "timezone_transaction",
        "transaction_type",
        "same_month_after",
        "updated_at",
        "updated_at_local",
        "is_business_logic_valid",
        "business_logic_reason",
    )


@job
def referral_audit_report(src: Sources, out_dir: str | None = None, quota: int | None = DEFAULT_QUOTA) -> DataFrame:
    """The end-to-end audit job.

    Profiles the seven sources, judges every referral, and writes under ``out_dir``:
    ``profiling_report`` (CSV), ``final_report`` (CSV, the prioritised report) and
    ``data_dictionary`` (CSV). Returns the written report, in its order.
    """
    spark = src.spark
    out = out_dir or new_work_dir(spark, "referral-audit")
    write_profile_csv(profile_sources(src), os.path.join(out, "profiling_report"))
    rows, places = chosen_rows(src, quota)
    report = in_report_order(rows, places).select(*[name for name, _ in REPORT_COLUMNS])
    write_csv(report, os.path.join(out, "final_report"))
    write_csv(data_dictionary(spark, report.schema), os.path.join(out, "data_dictionary"))
    written = read_csv(spark, os.path.join(out, "final_report"), report.schema)
    # Files are read in any order.
    return in_report_order(written, places).select(*report.columns)
