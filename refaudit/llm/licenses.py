"""License scans: known notices in documents, found by MinHash over overlapping windows.

Text is cut into windows three times as long as a notice, one beginning at each notice length,
so that each copy up to twice that long lies whole in one. A window and a notice that share a
MinHash value are compared shingle by shingle. There are as many one-row bands as it takes to
miss at most one in a million of the full windows that hold just enough of a notice.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refaudit.llm.words import mixed, shingles, word_hashes

#: Usual license notices.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT (permission notice)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL (notice)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD (notice)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "all rights reserved": "All rights reserved.",
}
SHINGLE_WORDS = 5
#: Windows by notice lengths.
WINDOW = 3
#: Highest chance that a window with enough of a notice shares no MinHash value with it.
MISSED = 1e-6
_SIGNS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("at_word", pa.int64())]))


def _words(text: bytes) -> np.ndarray:
    return word_hashes(text.lower().translate(_SIGNS))


def bands_for(known: int, length: int, least: float) -> int:
    """Bands that find a notice of ``known`` different shingles in a full window.

    The least similar window holds only the share ``least`` of them, and no shingle twice.
    """
    shared = min(max(math.ceil(least * known), 1), known)
    similarity = shared / (WINDOW * length + known - shared)
    return math.ceil(math.log(MISSED) / math.log1p(-similarity))


def minhash(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of the set under the hash function of each seed."""
    return mixed(values[None, :] ^ seeds[:, None]).min(axis=1)


class Notices:
    """Notices by shingle size and length, with their MinHash values."""

    def __init__(self, notices: dict[str, str], least: float) -> None:
        self.least = least
        self.groups: dict[tuple[int, int], dict[str, np.ndarray]] = defaultdict(dict)
        for name, text in notices.items():
            words = _words(text.encode())
            if len(words):
                k = min(SHINGLE_WORDS, len(words))
                own = shingles(words, k)
                self.groups[k, len(own)][name] = np.unique(own)
        self.tables = {}
        for (k, length), group in self.groups.items():
            bands = max(bands_for(len(own), length, least) for own in group.values())
            seeds, table = mixed(np.arange(1, bands + 1, dtype=np.uint64)), defaultdict(set)
            for name, own in group.items():
                for band, value in enumerate(minhash(own, seeds).tolist()):
                    table[band, value].add(name)
            self.tables[k, length] = seeds, table, np.unique(np.concatenate([*group.values()]))

    def find(self, words: np.ndarray) -> list[dict]:
        best: dict[str, tuple[float, int]] = {}
        texts = {k: shingles(words, k) for k in {k for k, _ in self.groups}}
        for (k, length), group in self.groups.items():
            seeds, table, known = self.tables[k, length]
            text = texts[k]
            shared = np.flatnonzero(known[np.minimum(np.searchsorted(known, text), len(known) - 1)] == text)
            # Windows without a shingle of any notice can't share a MinHash value with one.
            numbers = np.unique(np.maximum(shared[:, None] // length - np.arange(WINDOW), 0))
            for start in (numbers * length).tolist():
                window = text[start : start + WINDOW * length]
                for name in set().union(*(table.get(x, ()) for x in enumerate(minhash(window, seeds).tolist()))):
                    inside = np.isin(window, group[name])
                    share = len(np.unique(window[inside])) / len(group[name])
                    if share >= self.least:
                        at = start + int(inside.argmax())
                        best[name] = max(best.get(name, (0.0, 0)), (share, -at))
        return [{"license": name, "containment": share, "at_word": -at} for name, (share, at) in sorted(best.items())]


def with_licenses(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """doc_id and licenses (license, containment, at_word) for each row of ``docs``.

    A notice counts if at least ``least`` of its five-word shingles stand in one window;
    shorter notices must occur word for word. Case and punctuation don't matter. Texts that
    are null or have no notice get an empty list; other columns are ignored.
    """
    chosen = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(chosen, least)
        for batch in batches:
            found = [known.find(_words(t.as_py() or b"")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _FOUND)], ["doc_id", "licenses"])

    rows = docs.selectExpr("doc_id", "cast(cast(text as string) as binary) as text")
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, licenses array<struct<license:string,containment:double,at_word:bigint>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return with_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
