"""Text statistics against a plain Python count, and the verdicts on labelled documents."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refaudit.llm.quality import document_quality, jensen_shannon, judged_documents


def counted(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_statistics_of_samples(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((r.doc_id, *counted(r.text)) for r in texts)
    got = document_quality(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == want
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)


def test_verdicts_agree_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = document_quality(spark, sf001).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("double")).alias("kept"))
    kept = {r.quality: r.kept for r in found.collect()}
    assert kept[1] > 0.99
    assert kept.get(0, 0) < 0.35


def test_odd_rows(spark):
    texts = [None, "", " \n\n\x0b", "a a a a", "a b c a b c", "x\n\nx \nx\n", "👍 é\r\nü|<>", "a b " * 3000]
    rows = [(i % 7, None if i % 2 else "xx", t, 1.0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, kept double")
    got = judged_documents(df).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter((i % 7, *counted(t)) for i, t in enumerate(texts))
    assert not any(r.kept for r in got)
    assert judged_documents(df.limit(0)).count() == 0


def test_noise_is_rejected_however_rare_its_language(spark, sf001):
    """The noise is made up for this test."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    clean = [r.text for r in docs.where("lang = 'en' and length(text) between 2000 and 3000").orderBy("doc_id").limit(40).collect()]
    noise = " ".join(f"@{i}~^ =={i * 7}!?" for i in range(150))
    rows = [(-1 - 100 * n - i, f"rare{n}", noise if i == 0 else clean[i]) for n in (1, 2, 19, 20, 21) for i in range(n)]
    got = judged_documents(docs.unionAll(spark.createDataFrame(rows, docs.schema))).where("doc_id < 0").collect()
    kept = {r.doc_id: r.kept for r in got}
    assert [kept[-1 - 100 * n] for n in (1, 2, 19, 20, 21)] == [False] * 5
    others = [k for d, k in kept.items() if (-1 - d) % 100]
    assert sum(others) > 0.9 * len(others)


def test_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.25, 0.25, 0.5]
    got = spark.range(1).select(jensen_shannon(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()[0]
    m = [(x + y) / 2 for x, y in zip(p, q)]
    side = lambda a: sum(x * math.log2(x / y) for x, y in zip(a, m) if x)
    assert got == pytest.approx(math.sqrt((side(p) + side(q)) / 2))
