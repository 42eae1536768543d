"""Declared schemas of the seven referral-programme source tables, as exported.

The operational system exports text wherever it stores text: times, flags, dates and
reward amounts stay strings here and are parsed by the typed loaders.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L = StringType(), LongType()

RAW_SCHEMAS: dict[str, StructType] = {
    "user_referrals": _schema(
        ("referral_id", S), ("referral_at", S), ("referee_id", S), ("referee_name", S),
        ("referee_phone", S), ("referral_reward_id", L), ("referral_source", S),
        ("referrer_id", S), ("transaction_id", S), ("updated_at", S),
        ("user_referral_status_id", L),
    ),
    "user_referral_logs": _schema(
        ("id", L), ("user_referral_id", S), ("source_transaction_id", S), ("created_at", S),
        ("is_reward_granted", S),
    ),
    "user_logs": _schema(
        ("id", L), ("user_id", S), ("name", S), ("phone_number", S), ("homeclub", S),
        ("timezone_homeclub", S), ("membership_expired_date", S), ("is_deleted", S),
    ),
    "lead_logs": _schema(
        ("id", L), ("lead_id", S), ("source_category", S), ("created_at", S),
        ("preferred_location", S), ("timezone_location", S), ("current_status", S),
    ),
    "paid_transactions": _schema(
        ("transaction_id", S), ("transaction_status", S), ("transaction_at", S),
        ("transaction_location", S), ("timezone_transaction", S), ("transaction_type", S),
    ),
    "referral_rewards": _schema(
        ("id", L), ("reward_value", S), ("created_at", S), ("reward_type", L),
    ),
    "user_referral_statuses": _schema(("id", L), ("description", S), ("created_at", S)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns holding ISO 8601 instants, per table.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "user_referrals": ("referral_at", "updated_at"),
    "user_referral_logs": ("created_at",),
    "user_logs": (),
    "lead_logs": ("created_at",),
    "paid_transactions": ("transaction_at",),
    "referral_rewards": ("created_at",),
    "user_referral_statuses": ("created_at",),
}

# Key columns that must be present for a row to be usable, per table.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "user_referrals": ("referral_id",),
    "user_referral_logs": ("id",),
    "user_logs": ("id", "user_id"),
    "lead_logs": ("id", "lead_id"),
    "paid_transactions": ("transaction_id",),
    "referral_rewards": ("id",),
    "user_referral_statuses": ("id",),
}

# Status descriptions of the programme (Indonesian): pending, successful, failed.
STATUS_PENDING = "Menunggu"
STATUS_SUCCESSFUL = "Berhasil"
STATUS_FAILED = "Tidak Berhasil"
