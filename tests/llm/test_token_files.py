"""Token files against the tokenizer itself, and searches against plain lists."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from refaudit.llm.token_files import SpacedTokens, stored_documents, stored_token_ids, token_counts, token_places, write_token_files
from refaudit.llm.wavelets import WaveletMatrix

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_matrix_searches(size):
    numbers = np.random.default_rng(size).integers(0, 9, size).astype(np.uint32) ** 2
    matrix = WaveletMatrix.of(numbers, 7)
    assert matrix.numbers().tolist() == numbers.tolist() == matrix.at(np.arange(size)).tolist()
    for n in (0, 1, 2, 64, 127, 128):
        assert matrix.places(n).tolist() == np.flatnonzero(numbers == n).tolist()
        assert matrix.count(n, size // 3, size // 2) == np.count_nonzero(numbers[size // 3 : size // 2] == n)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_samples(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    own, want, start = Tokenizer.from_file(FILE), {}, 0
    for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*own.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want[r.doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    rows = stored_token_ids(spark, folder).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == want
    assert len(rows) == len(want)


def test_odd_texts_and_searches(spark, scratch):
    # Made-up texts with all kinds of spaces, a special token and a long one.
    texts = [None, "", " ", "a  b \n c\t d ", " x", "e\u3000 f \u00a0g \x1c h \u2028i\u180e \u180ej \x85k \u200bl", "go <|endoftext|> on", "don't 'S  12 34é ñ,, ..", "word  " * 300_000, "中文" * 9000, "a\n b\n\n  c"]
    df = spark.createDataFrame([(i % 9 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    path = os.path.join(scratch, "tokens")
    write_token_files(df, path, FILE, shard_tokens=100)
    files = spark.read.parquet(path)
    own = Tokenizer.from_file(FILE)
    want = sorted((i % 9, [*own.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in enumerate(texts))
    found = stored_documents(files).collect()
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids) // 4
    assert [r.doc_id or 0 for r in sorted(found, key=lambda r: r.start)] == [i for i, _ in want]
    token = own.encode(" b").ids[0]
    assert {r.token: r.n for r in token_counts(files, [0, token]).collect()} == {t: sum(ids.count(t) for _, ids in want) for t in (0, token)}
    assert sorted((r.doc_id or 0, r.place) for r in token_places(files, token).collect()) == [(i, k) for i, ids in want for k, t in enumerate(ids) if t == token]


def test_words_are_encoded_without_their_signs_and_line_breaks():
    tokens = SpacedTokens(FILE)
    # Made-up texts: all pairs of gaps between words, signs and line breaks.
    gaps = ["", " ", "\n", "\t", "\u3000", " \n", "\n\n", "  ", "\r\n", ".\n", "'s ", "... "]
    texts = [f"{a}word{b}Other{c}" for a in gaps for b in gaps for c in gaps]
    assert [x.tolist() for x in tokens.of(pa.array(texts))] == [[*x.ids, 0] for x in tokens.tokenizer.encode_batch(texts, add_special_tokens=False)]
    known = SpacedTokens(FILE)
    list(known.of(pa.array(["one two, three.\nOne two three, (one)"])))
    assert {"two", "three"} <= set(known) and not {"two,", "three.", "three,", "three.\nOne"} & set(known)


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id string, text string"), path, FILE)
    assert stored_documents(spark.read.parquet(path)).count() == 0
