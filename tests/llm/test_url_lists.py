"""Captures judged by dated lists, against a search of all entries for each capture."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from refaudit.llm.url_lists import judged_captures


def test_equal_to_a_search_of_all_entries(spark):
    rng = random.Random(4)
    day = lambda: datetime(2024, 1, 1) + timedelta(days=rng.randrange(40))
    domains = ["com", "b.com", "a.b.com", "x.a.b.com", "c.org"]
    entries = list({(rng.choice(domains), day()): rng.random() < 0.6 for _ in range(40)}.items())
    entries = [(d, t, x) for (d, t), x in entries]
    urls = [f"https://{d}/p?q=http://c.org" for d in domains] + ["http://u:p@A.b.com:80", None, "", "no url", "ftp://zz.net"]
    captures = [(i, rng.choice(urls), rng.choice([day(), day(), None])) for i in range(200)]
    df = spark.createDataFrame([(*c, "x") for c in captures + captures[:5]], "page_id long, url string, fetched_at timestamp, listed string")
    listed = spark.createDataFrame(entries + [(None, day(), True), ("b.com", None, True)], "domain string, dated_at timestamp, listed boolean")
    got = {r.page_id: r.blocked for r in judged_captures(df, listed).collect()}

    def blocked(url: str | None, at: datetime | None) -> bool:
        if not url or "://" not in url or at is None:
            return False
        host = url.split("://")[1].split("/")[0].split("@")[-1].split(":")[0].lower()
        while host:
            past = [(t, x) for d, t, x in entries if d == host and t <= at]
            if past:
                return max(past)[1]
            host = host.partition(".")[2]
        return False

    assert got == {i: blocked(url, at) for i, url, at in captures}
    assert judged_captures(df.limit(0), listed).count() == 0
    assert judged_captures(df, listed.limit(0)).where("blocked").count() == 0
