"""Latest-row-per-key selection.

Implemented as ``row_number() == 1`` over a window partitioned by the key. Catalyst
turns that filter into a ``WindowGroupLimit`` that keeps one row per key inside each
map task before the shuffle, so a key holding a large share of the rows sends at
most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refaudit.functions.times import parse_instant


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ties: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the first row under ``order`` (a list of sort expressions).

    Callers put the newest-first criteria in ``order``; every remaining column is
    appended ascending as a final tie-break so the choice is deterministic. Callers that know
    which columns can differ between rows of a key name them in ``ties``; columns that nobody
    reads later then need not be carried along.
    """
    rest = [F.col(c).asc_nulls_last() for c in (df.columns if ties is None else ties) if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Columns that break remaining ties between versions, before any free-text column.
REFERRAL_TIE_BREAK = (
    "referral_at", "referee_id", "referral_reward_id", "referral_source", "referrer_id", "transaction_id",
)


def number_of_nulls(columns: Sequence[str]) -> Column:
    return F.size(F.filter(F.array(*[F.col(c).isNull() for c in columns]), lambda missing: missing))


def current_referrals(refs: DataFrame, key: str = "referral_id") -> DataFrame:
    """One row per ``referral_id``, or another ``key``: the version with the latest ``updated_at``.

    Ties go to the larger status id, then a version carrying a transaction id, then one
    carrying a reward id, then the one with fewer nulls. Exact re-deliveries are identical and collapse to one row.
    Late-arriving versions win only when their ``updated_at`` is later. Works on raw
    rows (``updated_at`` as ISO text) or typed rows; columns are returned unchanged.
    """
    typed = dict(refs.dtypes).get("updated_at") == "timestamp"
    updated = F.col("updated_at") if typed else parse_instant("updated_at")
    others = [c for c in REFERRAL_TIE_BREAK if c in refs.columns]
    return latest_per_key(
        refs,
        [key],
        [
            updated.desc_nulls_last(),
            F.col("user_referral_status_id").desc_nulls_last(),
            F.col("transaction_id").isNotNull().desc(),
            F.col("referral_reward_id").isNotNull().desc(),
            number_of_nulls(others).asc(),
            *[F.col(c).asc_nulls_last() for c in others],
        ],
    )


def latest_user_rows(users: DataFrame) -> DataFrame:
    """Current member record: the highest-id history row per ``user_id``."""
    return latest_per_key(users.where(F.col("user_id").isNotNull()), ["user_id"], [F.col("id").desc_nulls_last()])


def newest_first_null_time(time_col: str, id_col: str = "id") -> list[Column]:
    """History order where a row with no time counts as the latest, then latest time, then id."""
    return [
        F.col(time_col).isNull().desc(),
        F.col(time_col).desc_nulls_last(),
        F.col(id_col).desc_nulls_last(),
    ]


def latest_lead_rows(typed_leads: DataFrame) -> DataFrame:
    """Current lead record per ``lead_id`` (null time counts latest, then time, then id)."""
    return latest_per_key(
        typed_leads.where(F.col("lead_id").isNotNull()), ["lead_id"], newest_first_null_time("created_at")
    )


def latest_referral_logs(typed_logs: DataFrame) -> DataFrame:
    """Latest log row per ``user_referral_id`` (null time counts latest, then time, then id)."""
    return latest_per_key(
        typed_logs.where(F.col("user_referral_id").isNotNull()),
        ["user_referral_id"],
        newest_first_null_time("created_at"),
    )
