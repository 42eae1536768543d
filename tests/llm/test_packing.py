"""Pieces against the tokenizer itself, and sequences without gaps or overlaps."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from refaudit.llm import packing
from refaudit.llm.packing import WordTokens, packed, packed_documents, training_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity: int, most: float) -> None:
    used = defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for spans in used.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(used) <= 1 + most * sum(r.length for r in rows) / capacity


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_samples(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = training_sequences(spark, folder).collect()
    check_places(rows, 4096, 1.01)
    own = Tokenizer.from_file(FILE)
    want = set()
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array([*own.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(r.doc_id, i, s, len(ids[s : s + 4096]), zlib.crc32(ids[s : s + 4096].tobytes())) for i, s in enumerate(range(0, len(ids), 4096))}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want


def test_odd_rows(spark):
    texts = [None, "", "  ", "a b́ <|endoftext|> c", "́x 　y", "word " * 9000, "İΣ ς'S don't 12", "ab.'s c'd.. x'. don't!' İ.. क़,, x_y_ ª!!"]
    df = spark.createDataFrame([(i % 5 or None, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = packed_documents(df, FILE, 64).collect()
    check_places(rows, 64, 1.2)
    own = Tokenizer.from_file(FILE)
    assert sum(r.length for r in rows) == sum(len(own.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert packed_documents(df.limit(0), FILE).count() == 0


def test_other_columns_travel_along(spark):
    df = spark.createDataFrame([(i, 0, 1 + i % 9, "x", 7) for i in range(200)], "doc_id long, piece int, length long, share string, offset int")
    rows = packed(df, 2, 10).collect()
    check_places(rows, 10, 1.1)
    assert len({r.doc_id for r in rows}) == 200


def test_token_ids_stay_out_of_the_packing_task(spark):
    # Sorted by length, the longest ids would fill the memory of Python workers.
    df = spark.createDataFrame([(i, 0, 1 + i % 9, bytes(4)) for i in range(20)], "doc_id long, piece int, length long, ids binary")
    plan = packed(df, 2, 10)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython [place(length" in plan and "MapInArrow" not in plan
    rows = packed(df, 2, 10).where("doc_id < 5").collect()
    every = {r.doc_id: (r.sequence_id, r.offset) for r in packed(df, 2, 10).collect()}
    assert {r.doc_id: (r.sequence_id, r.offset) for r in rows} == {i: every[i] for i in range(5)}


def test_words_met_again_stay_while_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    tokens, encoded = WordTokens(FILE), []
    encode = tokens._encode
    monkeypatch.setattr(tokens, "_encode", lambda texts: encoded.extend(w for t in texts for w in t.split()) or encode(texts))
    own = Tokenizer.from_file(FILE)
    for i in range(20):
        words = ["often", "seen,", *(f"word{i}x{j}" for j in range(30))]
        got = [np.frombuffer(x, "<u4").tolist() for x in tokens.of_words(words)]
        assert got == [own.encode(w, add_special_tokens=False).ids for w in words]
    assert encoded.count("often") == encoded.count("seen") == encoded.count(",") == 1
    assert len(tokens.recent) + len(tokens.older) < 300
