"""Best-fit packing: token sequences of fixed length, filled by the sum-of-squares rule.

Documents become token ids; only those longer than a sequence are cut. Each piece goes into
the open sequence, or a new one, that makes the sum of squares of the numbers of open
sequences per remaining gap smallest: no gap size piles up, so pieces of any length keep
finding a place. Longer pieces go first. Tasks pack shares of many thousand pieces, so the
sequence or two that each leaves half empty hardly count.
"""

from __future__ import annotations

import os
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm.word_ids import groups, joined

END_OF_TEXT = 1
#: When a Python worker has met so many different words, those that it does not meet again among as
#: many more are forgotten.
REMEMBERED_WORDS = 200_000
#: New words that are encoded together; the tokenizer needs some hundred bytes for each.
ENCODED_AT_ONCE = 5000
#: ASCII punctuation but the apostrophe, which the tokenizer may join to letters after it.
SIGNS = string.punctuation.replace("'", "")
#: Pieces that one task packs; the number of tasks follows the number of documents.
DOCUMENTS_PER_SHARE = 100_000
#: Bytes of text whose words are looked up together. Smaller groups save memory, but words with
#: signs at their end are put together again in each.
TEXT_AT_ONCE = 1 << 21


class WordTokens:
    """Token ids of words, as bytes, for a tokenizer that never joins text across white space
    and marks the last token of a run of letters.

    Words met lately are remembered, so that memory has a bound however many there are."""

    def __init__(self, path: str) -> None:
        # A task has one core. Threads of the tokenizer would each hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` that are not remembered. The others become recent."""
        words = words.difference(self.recent)
        again = {w: self.older[w] for w in words if w in self.older}
        self.recent.update(again)
        return words.difference(again)

    def _learn(self, new: set[str]) -> None:
        letters = [w for w in new if w.isalpha()]
        for some in (letters[i : i + ENCODED_AT_ONCE] for i in range(0, len(letters), ENCODED_AT_ONCE)):
            ids = self._encode([" ".join(some)])[0]
            cuts = np.flatnonzero(self.last[ids]) + 1
            if len(cuts) == len(some):
                whole, at = ids.tobytes(), [0, *(4 * cuts).tolist()]
                self.recent.update(zip(some, map(whole.__getitem__, map(slice, at, at[1:])), strict=True))
        others = [w for w in new if w not in self.recent]
        for some in (others[i : i + ENCODED_AT_ONCE] for i in range(0, len(others), ENCODED_AT_ONCE)):
            self.recent.update(zip(some, (x.tobytes() for x in self._encode(some)), strict=True))

    def of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. New ones are encoded, runs of letters all at once."""
        if len(self.recent) > REMEMBERED_WORDS:
            self.recent, self.older = {}, self.recent
        new = self._unknown(set(words))
        # Letters and the signs after them are tokens of their own, unless the letters end in a
        # mark once the tokenizer has normalised them. Only the parts are remembered.
        heads = {w: x for w in new if not w.isalpha() and (x := w.rstrip(SIGNS)) != w and normalize("NFC", x).lower().isalpha()}
        signs = [w[len(x) :] for w, x in heads.items()]
        self._learn(self._unknown(new.difference(heads).union(heads.values(), signs)))
        known = self.recent
        ends = {w: known[x] + known[sign] for (w, x), sign in zip(heads.items(), signs, strict=True)}
        return [ends[w] if w in ends else known[w] for w in words]


@cache
def word_tokens(path: str) -> WordTokens:
    """One for each Python worker, which serves many tasks."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each row (doc_id, text): doc_id, piece, start,
    length and ids (little-endian unsigned 32-bit). Each text ends with the token 1; a null
    text is empty. Rows that repeat a doc_id give pieces of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        for batch in batches:
            first = 0
            for texts in groups(batch.column("text").fill_null(""), TEXT_AT_ONCE):
                # A-Z become a-z here, as the tokenizer has it, so that fewer words differ; not
                # where that could spell a special token.
                plain = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
                rows, numbers, starts, ids = [], [], [], []
                for row, found in enumerate(joined(pc.replace_substring(plain, "\n", " "), tokens.of_words, "<u4"), first):
                    found = np.append(found, np.uint32(END_OF_TEXT))
                    for number, start in enumerate(range(0, len(found), capacity)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        ids.append(found[start : start + capacity].tobytes())
                first += len(texts)
                # Arrow would keep what it has freed, beside the memory of Python and of the tokenizer.
                pa.default_memory_pool().release_unused()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start bigint, length bigint, ids binary")


class OpenSequences:
    """Open sequences by remaining gap, filled by the sum-of-squares rule."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.started = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes ``length`` tokens, and their offset in it.

        Moving a sequence from gap g to g - length changes the sum by
        2 * (count[g - length] - count[g]) + 2; a full one leaves it, a new one joins it.
        """
        counts, capacity = self.counts, self.capacity
        change = 2 * (counts[: capacity + 1 - length] - counts[length:]) + 2
        change[0] = 1 - 2 * counts[length]
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * counts[capacity - length] + 1 if length < capacity else 0
        gap = length + int(change.argmin())
        if gap == capacity:
            number, self.started = self.started, self.started + 1
        else:
            number = self.open[gap].pop()
            counts[gap] -= 1
        if gap > length:
            self.open[gap - length].append(number)
            counts[gap - length] += 1
        return number, capacity - gap


def packed(pieces: DataFrame, shares: int, capacity: int = 4096) -> DataFrame:
    """``pieces`` (with a length of 1 to ``capacity``) with sequence_id and offset.

    Each of ``shares`` tasks packs a random share of the rows, longest first. Other columns
    travel along; those named sequence_id or offset are replaced. Only lengths go to Python: token
    ids, of which the longest come together, stay in Spark's rows.
    """

    @F.arrow_udf("number bigint, offset bigint")
    def place(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sequences = OpenSequences(capacity)
        for batch in lengths:
            placed = np.array([sequences.place(n) for n in batch.to_pylist()], np.int64).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(placed[:, 0]), pa.array(placed[:, 1])], ["number", "offset"])

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "share", "place")]
    dealt = pieces.select(*kept).repartition(shares, F.xxhash64("doc_id", "piece")).withColumn("share", F.spark_partition_id().cast("long"))
    # A place depends on the rows before it, so no later filter may go first.
    found = dealt.sortWithinPartitions(F.desc("length")).withColumn("place", place.asNondeterministic()("length"))
    return found.select(*kept, (F.shiftleft("share", 32) + F.col("place.number")).alias("sequence_id"), "place.offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Every piece of ``docs`` with its token ids and its place in a sequence."""
    return packed(token_pieces(docs, tokenizer_file, capacity), 1 + docs.count() // DOCUMENTS_PER_SHARE, capacity)


def training_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in sequences of 4096, with a checksum of the ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(docs, file).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
