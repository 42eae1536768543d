"""Referral enrichment: one cleaned, joined row per current referral.

The fact table (``user_referrals``) is joined to

* the two fixed lookups (statuses, rewards), broadcast after a size check;
* the referrer's current member row (highest history id), by ``referrer_id``;
* the referee's current lead row (null time counts latest), by ``referee_id``;
* the referral's latest log row, by ``referral_id``;

and then, in :func:`referral_payment_rows`, fanned out to one row per distinct payment
row of its ``transaction_id``. Every dimension is reduced to one row per key *before*
its join, so no join multiplies referral rows.

A referral's row is shuffled once, by its own key, and stays there. Members, leads and payments
are looked up with pairs of that key and the looked-up id, and only what is found travels back
(:func:`attach`). Referrals without such an id send nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.functions.text import lower_trim, parse_flag, strip_ws, title_case
from refaudit.functions.times import DEFAULT_ZONE, is_valid_zone, parse_iso_date, to_wall_clock
from refaudit.operators.joins import broadcast_if_small, hot_keys, left_join_spread_nulls
from refaudit.operators.latest import (
    current_referrals,
    latest_lead_rows,
    latest_referral_logs,
    latest_user_rows,
)
from refaudit.session import saved
from refaudit.sources.schemas import STATUS_FAILED, STATUS_PENDING, STATUS_SUCCESSFUL
from refaudit.sources.tables import (
    Sources,
    typed_lead_logs,
    typed_referral_logs,
    typed_referrals,
    typed_rewards,
    typed_transactions,
)

# Normalised (trimmed, lower-case) status descriptions used by the business rules.
PENDING_KEY = STATUS_PENDING.lower()
SUCCESSFUL_KEY = STATUS_SUCCESSFUL.lower()
FAILED_KEY = STATUS_FAILED.lower()


# Free-text referral columns; only jobs that show or compare them read them.
REFERRAL_TEXT_COLUMNS = ("referee_name", "referee_phone")


def current_referral_rows(src: Sources, with_text: bool = False) -> DataFrame:
    """Current version of every referral, typed (times parsed after deduplication).

    Without ``with_text`` the free-text name and phone columns are dropped before the
    deduplication shuffle, so the scan never reads them. The chosen version is the same
    either way: text columns only break ties between versions equal in every other column.
    """
    raw = src["user_referrals"]
    if not with_text:
        raw = raw.drop(*REFERRAL_TEXT_COLUMNS)
    return typed_referrals(current_referrals(raw))


#: Names a referral like ``referral_id``, but is never null. Spark then adds no filter of its own to some
#: uses of the current referrals, and all of them read the same shuffle.
REFERRAL_KEY = "referral_key"


def referral_key(referral_id: str) -> Column:
    return F.coalesce(F.concat(F.lit("r"), F.col(referral_id)), F.lit("n"))


def keyed_referrals(src: Sources, with_text: bool = False) -> DataFrame:
    """The current referrals as in :func:`current_referral_rows`, lying by ``REFERRAL_KEY``."""
    raw = src["user_referrals"]
    if not with_text:
        raw = raw.drop(*REFERRAL_TEXT_COLUMNS)
    current = current_referrals(raw.withColumn(REFERRAL_KEY, referral_key("referral_id")).drop("referral_id"), REFERRAL_KEY)
    key = F.col(REFERRAL_KEY)
    return typed_referrals(current).withColumn("referral_id", F.when(key != "n", F.substring(key, 2, 1 << 30)))


def attach(rows: DataFrame, referrals: DataFrame, key: str, found: DataFrame, found_key: str, hot: list | None = None) -> DataFrame:
    """``rows`` LEFT JOIN ``found`` on ``key = found_key``, without moving ``rows``.

    ``rows`` lie by ``REFERRAL_KEY`` and ``referrals`` are the :func:`keyed_referrals` that they come
    from. ``hot`` lists ids that very many referrals share, see :func:`hot_keys`.
    """
    pairs = referrals.select(REFERRAL_KEY, key).where(F.col(key).isNotNull())
    if hot:
        matches = left_join_spread_nulls(pairs, found, key, found_key, hot=hot).where(F.col(found_key).isNotNull())
    else:
        matches = pairs.join(found, F.col(key) == F.col(found_key))
    return rows.join(matches.drop(key, found_key), REFERRAL_KEY, "left")


#: One referral version in so many is still few.
MANY_CHOSEN = 4


def for_referrals(src: Sources, referral_ids: DataFrame) -> Sources:
    """The same sources with only the rows that a verdict on some referrals depends on.

    ``referral_ids`` has a column of that name. The chosen versions are written once, and the
    members, leads, log rows and payments that they name are then found by semi-joins, which
    send no row of those large tables anywhere if few referrals are chosen. If many are, these
    tables stay whole, since finding the rows would cost more than it saves.
    """
    versions = saved(src["user_referrals"].join(referral_ids.select("referral_id").distinct(), "referral_id", "left_semi"), "chosen-versions")
    chosen = src.with_table("user_referrals", versions)
    if versions.count() * MANY_CHOSEN > src["user_referrals"].count():
        return chosen
    keys = {"user_referral_logs": ("user_referral_id", ["referral_id"]), "paid_transactions": ("transaction_id", ["transaction_id"]), "user_logs": ("user_id", ["referrer_id", "referee_id"]), "lead_logs": ("lead_id", ["referee_id"])}
    for table, (key, names) in keys.items():
        named = versions.select(F.explode(F.array(*names)).alias(key)).where(F.col(key).isNotNull()).distinct()
        chosen = chosen.with_table(table, src[table].join(named, key, "left_semi"))
    return chosen


def status_lookup(src: Sources) -> DataFrame:
    """Status id -> description as stored and its normalised key."""
    s = src["user_referral_statuses"]
    return s.select(
        F.col("id").alias("status_lookup_id"),
        F.col("description").alias("referral_status"),
        lower_trim("description").alias("status_key"),
    )


def reward_lookup(src: Sources) -> DataFrame:
    r = typed_rewards(src["referral_rewards"])
    return r.select(
        F.col("id").alias("reward_lookup_id"),
        "reward_value",
        "num_reward_days",
        "reward_type",
    )


def referrer_lookup(src: Sources) -> DataFrame:
    """Referrer's current member row, prefixed, with parsed expiry and deleted flag."""
    u = latest_user_rows(src["user_logs"])
    return u.select(
        F.col("user_id").alias("referrer_user_id"),
        F.col("name").alias("referrer_name_raw"),
        F.col("phone_number").alias("referrer_phone_raw"),
        strip_ws("homeclub").alias("referrer_homeclub"),
        F.col("timezone_homeclub").alias("referrer_timezone"),
        F.col("membership_expired_date").alias("referrer_expiry_raw"),
        parse_iso_date("membership_expired_date").alias("referrer_expiry"),
        F.col("is_deleted").alias("referrer_deleted_raw"),
        parse_flag("is_deleted").alias("referrer_deleted"),
    )


def lead_lookup(src: Sources) -> DataFrame:
    l = latest_lead_rows(typed_lead_logs(src["lead_logs"]))
    return l.select(
        F.col("lead_id").alias("lead_lookup_id"),
        F.col("source_category").alias("lead_source_category"),
        F.col("timezone_location").alias("lead_timezone"),
        F.col("preferred_location").alias("lead_preferred_location"),
        F.col("current_status").alias("lead_current_status"),
    )


def log_lookup(src: Sources) -> DataFrame:
    g = latest_referral_logs(typed_referral_logs(src["user_referral_logs"]))
    return g.select(
        F.col("user_referral_id").alias("log_referral_id"),
        F.col("id").alias("log_id"),
        F.col("created_at").alias("log_created_at"),
        F.col("is_reward_granted").alias("log_granted"),
        F.when(F.col("is_reward_granted"), F.col("created_at")).alias("reward_granted_at"),
    )


def distinct_payment_rows(src: Sources) -> DataFrame:
    """Distinct whole payment rows, typed; exact re-deliveries collapse. They lie by their id."""
    p = src["paid_transactions"].where(F.col("transaction_id").isNotNull()).repartition("transaction_id").dropDuplicates()
    return typed_transactions(p).withColumnRenamed("transaction_id", "pay_transaction_id")


def source_category(source: str = "referral_source", lead_category: str = "lead_source_category"):
    """``User Sign Up`` is Online, ``Draft Transaction`` Offline, ``Lead`` takes the lead's category.

    Sources compare exactly; any other source (null, ``lead``, `` Lead``) gives null.
    """
    s = F.col(source)
    return (
        F.when(s == "User Sign Up", F.lit("Online"))
        .when(s == "Draft Transaction", F.lit("Offline"))
        .when(s == "Lead", F.col(lead_category))
    )


def referral_zone_columns() -> dict[str, object]:
    """Zone chosen for a referral's local times: referrer's club zone, lead zone, default."""
    zone = F.coalesce(F.col("referrer_timezone"), F.col("lead_timezone"), F.lit(DEFAULT_ZONE))
    origin = (
        F.when(F.col("referrer_timezone").isNotNull(), F.lit("referrer"))
        .when(F.col("lead_timezone").isNotNull(), F.lit("lead"))
        .otherwise(F.lit("default"))
    )
    return {"referral_zone": zone, "zone_origin": origin, "zone_valid": is_valid_zone(zone)}


def referral_details(
    src: Sources, with_log: bool = True, with_lead: bool = True, with_text: bool = False
) -> DataFrame:
    """One enriched row per current referral (no payment columns yet)."""
    referrals = df = keyed_referrals(src, with_text)
    if with_log:
        logs = src["user_referral_logs"]
        logs = log_lookup(src.with_table("user_referral_logs", logs.withColumn("user_referral_id", F.concat(F.lit("r"), "user_referral_id"))))
        df = df.join(logs.withColumnRenamed("log_referral_id", REFERRAL_KEY), REFERRAL_KEY, "left")
    status = broadcast_if_small(status_lookup(src))
    reward = broadcast_if_small(reward_lookup(src))
    df = df.join(status, df.user_referral_status_id == status.status_lookup_id, "left").drop("status_lookup_id")
    df = df.join(reward, df.referral_reward_id == reward.reward_lookup_id, "left").drop("reward_lookup_id")
    # Referrers that hold a large share of all referrals are spread over many join tasks.
    hot = hot_keys(src["user_referrals"], "referrer_id")
    df = attach(df, referrals, "referrer_id", referrer_lookup(src), "referrer_user_id", hot)
    if with_lead:
        df = attach(df, referrals, "referee_id", lead_lookup(src), "lead_lookup_id")
    else:
        df = df.withColumns({"lead_source_category": F.lit(None).cast("string"), "lead_timezone": F.lit(None).cast("string")})
    df = df.withColumns(referral_zone_columns())
    local_at = to_wall_clock("referral_at", "referral_zone")
    expiry_midnight = F.col("referrer_expiry").cast("timestamp_ntz")
    return df.withColumns(
        {
            "referral_at_local": local_at,
            "referral_source_category": source_category(),
            "membership_active": F.coalesce(expiry_midnight >= local_at, F.lit(True)),
            "referrer_is_deleted": F.coalesce(F.col("referrer_deleted"), F.lit(False)),
        }
    )


def referral_payment_rows(details: DataFrame, src: Sources, with_text: bool = False) -> DataFrame:
    """Fan each referral out to one row per distinct payment row of its transaction id.

    A referral with a null or unmatched id keeps one row with null payment columns. ``details``
    come from :func:`keyed_referrals` with the same ``with_text``.
    """
    df = attach(details, keyed_referrals(src, with_text), "transaction_id", distinct_payment_rows(src), "pay_transaction_id")
    zone = F.col("referral_zone")
    same_month = (
        F.col("transaction_at").isNotNull()
        & F.col("referral_at").isNotNull()
        & (F.col("transaction_at") >= F.col("referral_at"))
        & (
            F.trunc(to_wall_clock("transaction_at", zone).cast("date"), "month")
            == F.trunc(to_wall_clock("referral_at", zone).cast("date"), "month")
        )
    )
    return df.withColumn("same_month_after", F.coalesce(same_month, F.lit(False)))


def display_columns(df: DataFrame) -> DataFrame:
    """Title-cased display names and phones, and local transaction/update/grant times."""
    tx_zone = F.coalesce(F.col("timezone_transaction"), F.lit(DEFAULT_ZONE))
    return df.withColumns(
        {
            "referrer_name": title_case("referrer_name_raw"),
            "referrer_phone_number": title_case("referrer_phone_raw"),
            "referee_name_display": title_case("referee_name"),
            "referee_phone_display": title_case("referee_phone"),
            "transaction_at_local": to_wall_clock("transaction_at", tx_zone),
            "updated_at_local": to_wall_clock("updated_at", F.lit(DEFAULT_ZONE)),
            "reward_granted_at_local": to_wall_clock("reward_granted_at", F.lit(DEFAULT_ZONE)),
        }
    )
