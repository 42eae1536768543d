"""The enrichment has one row per current referral and agrees with the narrower jobs."""

from __future__ import annotations

import os

import pytest

from refaudit.plans import lookups, report, verdicts


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_enrichment_one_row_per_referral(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    enr = report.referral_enrichment(spark, folder).collect()
    ids = [r.referral_id for r in enr]
    assert len(ids) == len(set(ids)) == lookups.referral_current_state(spark, folder).count()
    by_id = {r.referral_id: r for r in enr}
    for p in lookups.referee_profiles(spark, folder).collect():
        assert by_id[p.referral_id].referee_member_name == p.referee_member_name
        assert by_id[p.referral_id].referee_homeclub == p.referee_homeclub
    for v in verdicts.referral_verdicts(spark, folder).collect():
        assert by_id[v.referral_id].business_logic_reason == v.business_logic_reason
    for z in lookups.local_referral_times(spark, folder).collect():
        assert by_id[z.referral_id].referral_at_local == z.referral_at_local
