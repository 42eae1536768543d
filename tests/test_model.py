"""The invalidity model: one score per referral and a useful held-out accuracy."""

from __future__ import annotations

from refaudit.plans import lookups, model


def test_scores_every_referral(spark, sf001):
    rows = model.invalid_referral_model(spark, sf001).collect()
    ids = [r.referral_id for r in rows]
    assert len(ids) == len(set(ids)) == lookups.referral_current_state(spark, sf001).count()
    assert all(0 <= r.invalid_score <= 1 for r in rows)
    assert {r.holdout for r in rows} == {True, False}
    assert rows[0].holdout_auc > 0.9
