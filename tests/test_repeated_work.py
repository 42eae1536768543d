"""Jobs do their costly steps once, and only for the rows that need them."""

from __future__ import annotations

from refaudit.plans import graph, report
from refaudit.streaming import streams
from tests.tables import write_tables


def _counted(monkeypatch, module, name: str) -> list:
    calls, step = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a, **k: calls.append(a) or step(*a, **k))
    return calls


def _referral(i: int, phone: str, referrer: str | None = None) -> tuple:
    return (f"r{i}", "2024-05-01T08:00:00Z", f"p{i}", None, phone, None, None, referrer, None, "2024-06-01T00:00:00Z", 1)


def test_left_out_referrals_are_judged_once(spark, sf001, monkeypatch):
    calls = _counted(monkeypatch, report, "classified_rows")
    report.unreported_referrals(spark, sf001)
    assert len(calls) == 1


def test_referrals_of_the_report_are_judged_once(spark, sf001, monkeypatch):
    calls, kept = _counted(monkeypatch, report, "classified_rows"), _counted(monkeypatch, report, "report_rows")
    tiers = [r.report_tier for r in report.quota_selection(spark, sf001, quota=3000).collect()]
    assert len(calls) == 1 and len(tiers) == 3000 and tiers == sorted(tiers)
    # Few others than the chosen ones are made ready for display.
    assert kept[0][1].count() == 3000 + tiers.count(1)


def test_phones_of_one_id_make_no_edges(spark, tmp_path, monkeypatch):
    # Made-up numbers: the first two people share one.
    rows = [_referral(1, "0811"), _referral(2, "0811"), _referral(3, "0812"), _referral(4, "0813")]
    folder = write_tables(spark, str(tmp_path / "phones"), {"user_referrals": rows})
    calls = _counted(monkeypatch, graph, "connected_components")
    groups = {tuple(r) for r in graph.phone_linked_accounts(spark, folder).collect()}
    assert groups == {("p1", "p1", 2), ("p2", "p1", 2)}
    assert calls[0][0].count() == 1


def test_rank_finds_current_referrals_once(spark, tmp_path, monkeypatch):
    folder = write_tables(spark, str(tmp_path / "rank"), {"user_referrals": [_referral(1, "0811", "a"), _referral(2, "0812", "p1")]})
    calls = _counted(monkeypatch, graph, "current_referral_rows")
    scores = {r.member_id: r.score for r in graph.referrer_influence_rank(spark, folder).collect()}
    assert len(calls) == 1 and abs(sum(scores.values()) - 1) < 1e-6 and scores["a"] < scores["p1"] < scores["p2"]


def test_first_load_of_verdicts_looks_for_no_touched_referrals(spark, sf001, monkeypatch):
    calls = _counted(monkeypatch, streams, "for_referrals")
    counts = streams.reason_counts_stream(spark, sf001)
    assert not calls and counts.count() > 1
