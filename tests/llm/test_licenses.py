"""License notices against a plain search for their words."""

from __future__ import annotations

import re

from refaudit.llm.licenses import NOTICES, document_licenses, with_licenses


def plain(text: str) -> str:
    return " " + " ".join(re.sub(r"[\x00-\x7f]", lambda m: m[0] if m[0].isalnum() else " ", text.lower()).split()) + " "


def test_every_whole_notice_is_found(spark, sf001):
    texts = {r.doc_id: plain(r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: {x.license for x in r.licenses} for r in document_licenses(spark, sf001).collect()}
    assert got == {doc: {name for name, notice in NOTICES.items() if plain(notice) in text} for doc, text in texts.items()}
    assert any(got.values())


def test_changed_notices_and_odd_rows(spark):
    long = NOTICES["MIT (permission notice)"]
    texts = [None, "", "filler " * 700 + long.replace("merge", "join").upper() + " filler" * 90, long[: len(long) // 2], "all rights\nRESERVED", "rights reserved all"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licenses int")
    got = [[x.license for x in r.licenses] for r in with_licenses(df).orderBy("doc_id").collect()]
    assert got == [[], [], ["MIT (permission notice)"], [], ["all rights reserved"], []]
    assert with_licenses(df.limit(0)).count() == 0
    assert all(not r.licenses for r in with_licenses(df, {}).collect())


def test_no_shortened_notice_is_missed(spark):
    start = " ".join(NOTICES["BSD (notice)"].split()[:18])
    filler = lambda doc, side, n: " ".join(f"{side}{doc}-{i}" for i in range(n))
    texts = [(doc, f"{filler(doc, 'a', 40 + doc % 64)} {start} {filler(doc, 'b', 100)}") for doc in range(8000)]
    found = with_licenses(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.where("licenses[0].license <=> 'BSD (notice)'").count() == len(texts)
