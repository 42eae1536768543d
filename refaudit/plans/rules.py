"""The programme's ordered validity rules.

Each rule is a boolean Column over one joined row (a referral and one of its payment
rows). The rules are folded, in order, into a single ``CASE WHEN`` so the first match
wins and the whole classification stays one code-generated projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.plans.enrich import FAILED_KEY, PENDING_KEY, SUCCESSFUL_KEY

# Reason codes written to ``business_logic_reason``, in rule order.
REASON_EARNED = "valid_cond_1_all_checks_passed"
REASON_PENDING_NO_REWARD = "valid_cond_2_pending_or_failed_no_reward"
REASON_REWARD_NOT_SUCCESSFUL = "invalid_cond_1_reward_positive_status_not_berhasil"
REASON_REWARD_NO_TRANSACTION = "invalid_cond_2_reward_positive_no_transaction"
REASON_PAID_NO_REWARD = "invalid_cond_3_no_reward_but_paid_transaction"
REASON_SUCCESSFUL_NO_REWARD = "invalid_cond_4_berhasil_but_no_reward"
REASON_TRANSACTION_BEFORE = "invalid_cond_5_transaction_before_referral"
REASON_UNMATCHED = "unknown_invalid_or_unmatched_rules"


@dataclass(frozen=True)
class Rule:
    reason: str
    valid: bool
    predicate: Column


def _c(name: str) -> Column:
    return F.col(name)


def rule_columns() -> dict[str, Column]:
    """Shared sub-predicates, each a non-null boolean."""
    reward = _c("reward_value")
    status = _c("status_key")
    paid = F.coalesce(_c("transaction_status") == "PAID", F.lit(False))
    at_or_after = F.coalesce(_c("transaction_at") >= _c("referral_at"), F.lit(False))
    return {
        "positive": F.coalesce(reward > 0, F.lit(False)),
        "no_reward": reward.isNull() | (reward == 0),
        "successful": F.coalesce(status == SUCCESSFUL_KEY, F.lit(False)),
        "pending_or_failed": F.coalesce(status.isin(PENDING_KEY, FAILED_KEY), F.lit(False)),
        "has_tx_id": _c("transaction_id").isNotNull(),
        "paid": paid,
        "is_new": F.coalesce(_c("transaction_type") == "NEW", F.lit(False)),
        "paid_at_or_after": paid & at_or_after,
        "tx_before": F.coalesce(_c("transaction_at") < _c("referral_at"), F.lit(False)),
    }


def ordered_rules() -> list[Rule]:
    p = rule_columns()
    earned = (
        p["positive"]
        & p["successful"]
        & p["has_tx_id"]
        & p["paid"]
        & p["is_new"]
        & _c("same_month_after")
        & _c("membership_active")
        & ~_c("referrer_is_deleted")
        & _c("reward_granted_at").isNotNull()
    )
    return [
        Rule(REASON_EARNED, True, earned),
        Rule(REASON_PENDING_NO_REWARD, True, p["pending_or_failed"] & p["no_reward"]),
        Rule(REASON_REWARD_NOT_SUCCESSFUL, False, p["positive"] & ~p["successful"]),
        Rule(REASON_REWARD_NO_TRANSACTION, False, p["positive"] & ~p["has_tx_id"]),
        Rule(REASON_PAID_NO_REWARD, False, p["no_reward"] & p["has_tx_id"] & p["paid_at_or_after"]),
        Rule(REASON_SUCCESSFUL_NO_REWARD, False, p["successful"] & p["no_reward"]),
        Rule(REASON_TRANSACTION_BEFORE, False, p["tx_before"]),
    ]


def classify(rows: DataFrame) -> DataFrame:
    """Add ``is_business_logic_valid`` and ``business_logic_reason`` (never null)."""
    rules = ordered_rules()
    reason: Column | None = None
    for r in rules:
        reason = F.when(r.predicate, F.lit(r.reason)) if reason is None else reason.when(r.predicate, F.lit(r.reason))
    valid_reasons = [r.reason for r in rules if r.valid]
    return rows.withColumn("business_logic_reason", reason.otherwise(F.lit(REASON_UNMATCHED))).withColumn(
        "is_business_logic_valid", F.col("business_logic_reason").isin(valid_reasons)
    )


def rule_number() -> Column:
    """Place of a row's reason in the order of the rules; rows that no rule decides come last."""
    reasons = [rule.reason for rule in ordered_rules()]
    return F.array_position(F.array(*map(F.lit, [*reasons, REASON_UNMATCHED])), F.col("business_logic_reason"))


def tier(reason: Column | str = "business_logic_reason") -> Column:
    """Report priority: 1 earned, 2 pending/failed without reward, 3 everything else."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return F.when(r == REASON_EARNED, 1).when(r == REASON_PENDING_NO_REWARD, 2).otherwise(3)
