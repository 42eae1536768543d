"""Shared DuckDB SQL fragments for the reference queries that state what jobs return.

The reference queries run over the source tables registered as views under their own
names. They restate the documented semantics in plain SQL so tests can compare every
job's output with an independent formulation.
"""

from __future__ import annotations

def instant(col: str) -> str:
    """SQL for an ISO 8601 text column as a naive UTC timestamp; no offset means UTC."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), "
        r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?') "
        f"THEN timezone('UTC', try_cast(trim({col}) || CASE WHEN regexp_matches(trim({col}), "
        r"'(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)) END)"
    )


def flag(col: str) -> str:
    """SQL for the true/1/yes flag rule (anything else, null included, is false)."""
    return f"coalesce(lower(trim({col})) IN ('true', '1', 'yes'), false)"


def number(col: str) -> str:
    """SQL for a number read from text: whole text if numeric, else first signed decimal."""
    s = f"trim({col})"
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN try_cast({s} AS DOUBLE) END, "
        f"try_cast(nullif(regexp_extract({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)', 0), '') AS DOUBLE))"
    )


def phone(col: str) -> str:
    """SQL for the phone key: digits only, leading 62 read as 0, blank as null."""
    return f"nullif(regexp_replace(regexp_replace({col}, '\\D', '', 'g'), '^62', '0'), '')"


# Current version per referral: latest updated_at, then larger status id, then a version
# carrying a transaction id, then one carrying a reward id, then the one with fewer nulls.
CURRENT_REFERRALS_CTE = f"""
cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY referral_id
      ORDER BY {instant('updated_at')} DESC NULLS LAST, user_referral_status_id DESC NULLS LAST,
               (transaction_id IS NOT NULL) DESC, (referral_reward_id IS NOT NULL) DESC,
               len(list_filter([referral_at IS NULL, referee_id IS NULL, referral_reward_id IS NULL, referral_source IS NULL,
                                referrer_id IS NULL, transaction_id IS NULL], lambda x: x)),
               referral_at, referee_id, referee_name, referee_phone, referral_reward_id,
               referral_source, referrer_id, transaction_id, updated_at) AS rn_
    FROM user_referrals) WHERE rn_ = 1
)"""

# Highest-id member row per user.
LATEST_USERS_CTE = """
lu AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS rn_
    FROM user_logs WHERE user_id IS NOT NULL) WHERE rn_ = 1
)"""

# Latest lead row per lead: a null time counts latest, then latest time, then highest id.
LATEST_LEADS_CTE = f"""
ll AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY lead_id
      ORDER BY ({instant('created_at')} IS NULL) DESC, {instant('created_at')} DESC NULLS LAST, id DESC) AS rn_
    FROM lead_logs WHERE lead_id IS NOT NULL) WHERE rn_ = 1
)"""

# Latest log row per referral: a null time counts latest, then latest time, then highest id.
LATEST_LOGS_CTE = f"""
lg AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_referral_id
      ORDER BY ({instant('created_at')} IS NULL) DESC, {instant('created_at')} DESC NULLS LAST, id DESC,
               is_reward_granted, source_transaction_id) AS rn_
    FROM user_referral_logs WHERE user_referral_id IS NOT NULL) WHERE rn_ = 1
)"""

# Status description and its trimmed, lower-case key.
STATUS_CTE = """
st AS (SELECT id AS status_id, description, lower(trim(description)) AS status_key FROM user_referral_statuses)"""

# Reward value read from the reward text.
REWARD_CTE = f"""
rw AS (SELECT id AS reward_id, {number('reward_value')} AS reward_value FROM referral_rewards)"""

# Transaction ids with at least one PAID payment row.
PAID_CTE = """
paid AS (SELECT DISTINCT transaction_id AS paid_tx FROM paid_transactions
         WHERE upper(trim(transaction_status)) = 'PAID')"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def valid_zone(col: str) -> str:
    """SQL test that a zone name is an IANA Area/Location zone."""
    return f"coalesce({col} LIKE '%/%' AND {col} IN (SELECT name FROM pg_timezone_names()), false)"


def wall_clock(ts: str, zone: str) -> str:
    """SQL for the wall-clock time of a naive UTC timestamp in a zone; invalid zones keep UTC."""
    return (
        f"(CASE WHEN {valid_zone(zone)} THEN timezone({zone}, timezone('UTC', {ts})) ELSE {ts} END)"
    )


# Referral zone: referrer's current club zone, else the referee's latest lead zone, else default.
ZONED_CTE = f"""
zr AS (
  SELECT cur.*, lu.homeclub AS referrer_homeclub, lu.membership_expired_date AS referrer_expiry_text,
         lu.is_deleted AS referrer_deleted_text, lu.user_id AS referrer_user_id,
         lu.timezone_homeclub, ll.timezone_location, ll.source_category AS lead_source_category,
         coalesce(lu.timezone_homeclub, ll.timezone_location, 'Asia/Jakarta') AS zone,
         {instant('cur.referral_at')} AS referral_ts
  FROM cur LEFT JOIN lu ON cur.referrer_id = lu.user_id LEFT JOIN ll ON cur.referee_id = ll.lead_id
)"""


def expiry_date(col: str) -> str:
    """SQL for a YYYY-MM-DD text column as a DATE when it is a real calendar date."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(trim({col}) AS DATE) END)"


def title(col: str) -> str:
    """SQL for run-based title case; null and results 'Nan' or 'None' become ''."""
    t = (
        f"array_to_string(list_transform(regexp_extract_all({col}, '(\\pL+|\\PL+)'), "
        "lambda x: upper(x[1]) || lower(x[2:])), '')"
    )
    return f"(CASE WHEN {t} IS NULL OR {t} IN ('Nan', 'None') THEN '' ELSE {t} END)"
