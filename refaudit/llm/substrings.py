"""Substring dedup: words that an earlier document already has in the same long run.

Suffix automata of the reference text give, for each word of a document, how long a run
ending there also occurs in the reference. One automaton of a whole corpus fits no machine, so
the reference is cut into shards: a window of words belongs to the shard named by the smallest
hash among its short word runs, which is the same wherever the window occurs. Only shards that
two documents share are built. Within a shard documents arrive in order of doc_id, are first
matched against the automaton of all earlier ones and then added to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm.words import shingles, word_hashes
from refaudit.session import saved

GRAM = 6
#: So many segments are remembered in a task, to answer repeats without a shuffle.
REMEMBERED_SEGMENTS = 200_000
_WORD = re.compile(rb"[^ \t-\r]+")
_KEY = ["doc_order", "text_hash"]


class SuffixAutomaton:
    """All word runs of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, q: int, word: int) -> int:
        """The state of exactly the runs that end ``p``'s runs with ``word``."""
        if self.length[p] + 1 == self.length[q]:
            return q
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, self.next[last][word], word)
                continue
            new, p = self._state(self.length[last] + 1, 0, {}), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, self.next[p][word], word)
            last = new

    def matches(self, words: list[int]) -> list[int]:
        """For each word, the length of the longest known run that ends with it."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found.append(length)
        return found


def window_shards(hashes: np.ndarray, window: int) -> np.ndarray:
    """The shard of each window of a text: the smallest hash of its short runs."""
    grams = shingles(hashes, GRAM)
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.int64)
    width, least = window - GRAM + 1, grams
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[: len(least) - step], least[step:])
        step *= 2
    return np.minimum(least[:n], least[width - step : width - step + n]).view(np.int64)


def _shard_lists(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_shards(word_hashes(t.as_py()), window)) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_order"), batch.column("text_hash"), lists], [*_KEY, "shards"])

    return run


def _segments(window: int):
    """Runs of windows of one shared shard, as word hashes. A segment that an earlier
    document of the same task had is known to be covered: it is sent without its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            rows = []
            for order, text_hash, text, shared in zip(*(batch.column(c) for c in (*_KEY, "text", "shards")), strict=True):
                words = word_hashes(text.as_py())
                shards = window_shards(words, window)
                starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
                ends = np.r_[starts[1:], len(shards)]
                wanted = np.isin(shards[starts], shared.values.to_numpy(zero_copy_only=False))
                order, text_hash = order.as_py(), text_hash.as_py()
                for start, end in zip(starts[wanted].tolist(), ends[wanted].tolist()):
                    segment = words[start : end + window - 1].tobytes()
                    first = seen.get(segment)
                    if first is None and len(seen) < REMEMBERED_SEGMENTS:
                        seen[segment] = order
                    known = first is not None and first < order
                    rows.append((None if known else int(shards[start]), order, text_hash, start, end + window - 1, None if known else segment))
            columns = zip(*rows) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", *_KEY, "start", "end", "words"])

    return run


def _covered(window: int):
    """Matches the sorted segments of each shard against those of earlier documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = doc = automaton = None
        known, waiting, own = set(), [], []
        for batch in batches:
            out = []
            for of, order, text_hash, start, segment in zip(*(batch.column(c).to_pylist() for c in ("shard", *_KEY, "start", "words")), strict=True):
                if of != shard:
                    shard, doc, automaton, known, waiting, own = of, order, None, set(), [], []
                if order != doc:
                    for x in own:
                        if x not in known:
                            known.add(x)
                            waiting.append(x)
                    doc, own = order, []
                own.append(segment)
                if segment in known:
                    out.append((order, text_hash, start, start + len(segment) // 8))
                elif known:
                    automaton = automaton or SuffixAutomaton()
                    for x in waiting:
                        automaton.add(np.frombuffer(x, np.uint64).tolist())
                    waiting = []
                    for at, length in enumerate(automaton.matches(np.frombuffer(segment, np.uint64).tolist()), start + 1):
                        if length >= window:
                            if out and out[-1][:2] == (order, text_hash) and out[-1][2] <= at - window <= out[-1][3]:
                                out[-1] = (*out[-1][:3], at)
                            else:
                                out.append((order, text_hash, at - window, at))
            columns = zip(*out) if out else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*_KEY, "start", "end"])

    return run


def _without_words(text: bytes, keep: np.ndarray) -> bytes:
    """``text`` without the words not in ``keep``; the space before each removed run goes too."""
    places = np.array([m.span() for m in _WORD.finditer(text)])
    edges = np.flatnonzero(np.diff(np.r_[True, keep, True]))
    pieces, at = [], 0
    for first, after in edges.reshape(-1, 2).tolist():
        pieces.append(text[at : places[first - 1, 1] if first else 0])
        at = places[after - 1, 1]
    return b"".join([*pieces, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, left, texts = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            whole = text.as_py() or b""
            words = whole.split()
            keep = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                keep[span["start"] : span["end"]] = False
            totals.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            left.append(_without_words(whole, keep) if removed[-1] else text.as_py())
            texts.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()), pa.array(texts, pa.binary())],
            ["row", "n_words", "n_removed", "kept_text", "kept_words"],
        )


def without_repeated_spans(docs: DataFrame, window: int = 50, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the words that an earlier document has.

    A word goes if it lies in a run of ``window`` words that also occurs in a document with a
    smaller doc_id; what is removed from a document still counts as its text for later ones.
    Returns row (a struct of the columns ``keep``), n_words, n_removed, kept_text (what is left
    of the text, with its line breaks and indentation) and kept_words (its words joined by one
    space), both as UTF-8. A null text has no words and stays null. A null doc_id counts as
    larger than any other. Rows that repeat a doc_id don't affect each other. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_order"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    key = "doc_order bigint, text_hash bigint"
    listed = rows.select(*_KEY, "text").mapInArrow(_shard_lists(window), f"{key}, shards array<bigint>").select(*_KEY, F.explode("shards").alias("shard"))
    listed = listed.repartition("shard")
    several = listed.groupBy("shard").agg((F.min("doc_order") != F.max("doc_order")).alias("several")).where("several").select("shard")
    shared = listed.join(several, "shard", "left_semi").groupBy(*_KEY).agg(F.collect_set("shard").alias("shards"))
    segments = rows.join(shared, _KEY).dropDuplicates(_KEY).select(*_KEY, "text", "shards").mapInArrow(_segments(window), f"shard bigint, {key}, start int, end int, words binary")
    segments = saved(segments, "segments")
    by_shard = segments.where("shard is not null").repartition("shard").sortWithinPartitions("shard", "doc_order")
    covered = by_shard.mapInArrow(_covered(window), f"{key}, start int, end int").unionAll(segments.where("shard is null").select(*_KEY, "start", "end"))
    spans = covered.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return rows.join(spans, _KEY, "left").select("row", "text", "spans").mapInArrow(
        _cut, f"row {rows.schema['row'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_text binary, kept_words binary"
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without runs of 13 words that an earlier one has."""
    kept = without_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"), window=13)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))
