"""Token files: the ids of a corpus in document order, compressed and searchable in place.

A file is Parquet with one row for each shard, a run of whole documents with about a million
tokens. Its ids are the bit-planes of a wavelet matrix, so that tokens can be read, counted
and found from the file alone. Files and shards follow the order of doc_id.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refaudit.llm.wavelets import WaveletMatrix
from refaudit.llm.word_ids import groups, joined
from refaudit.session import new_work_dir

END_OF_TEXT = 0
SHARD_TOKENS = 1 << 20
#: Different words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_400_000
#: New words that are encoded together; the tokenizer needs some hundred bytes for each.
ENCODED_AT_ONCE = 5000
#: Characters of a long text that are encoded at once.
SLICE = 1 << 20
#: The tokenizer always starts a new token at a space before a visible character.
_VISIBLE = r"[^\s\x85\u180e\u200b-\u200d\u2060\ufeff]"
_PLAIN = re.compile(f"\n?{_VISIBLE}[^ \n]*")
_WORD_START = re.compile(f" (?={_VISIBLE})")
#: Three characters that aren't visible, or two at an end of the text: their tokens may span words.
_BLANK = "[\t-\r\x1c- \x85\xa0\u1680\u180e\u2000-\u200d\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]"
_LONG_GAP = f"(^|{_BLANK}){_BLANK}({_BLANK}|$)"


class SpacedTokens(dict):
    """Ids, as bytes, of words for a byte-level tokenizer, which divides a text before the last
    space or line break of a gap. A word that starts a line has the line break before it; all
    others follow a space. Each is encoded once."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.kind = "<u2" if self.bits <= 16 else "<u4"
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        # Byte-level vocabularies write a space and a line break as these letters.
        self.starts[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(("Ġ", "Ċ"))]] = True
        self.line_break = self._encode("\n").nbytes

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _learn(self, new: set[str]) -> None:
        plain = [w for w in new if _PLAIN.fullmatch(w)]
        for some in (plain[i : i + ENCODED_AT_ONCE] for i in range(0, len(plain), ENCODED_AT_ONCE)):
            # All at once; the ids are then cut where a space or line break begins a token.
            ids = self._encode("".join(map(_spaced, some)))
            cuts = np.flatnonzero(self.starts[ids])
            if len(cuts) == len(some):
                found, at = ids.tobytes(), [*(ids.itemsize * cuts).tolist(), ids.nbytes]
                self.update(zip(some, map(found.__getitem__, map(slice, at, at[1:])), strict=True))
        self.update([(w, self._encode(_spaced(w)).tobytes()) for w in new if w not in self])

    def of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoding those that are new."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = set(words).difference(self)
        # Signs after a letter are tokens of their own.
        heads = {w: w.rstrip(string.punctuation) for w in new}
        signed = [w for w, x in heads.items() if len(x) < len(w) and x[-1:].isalpha()]
        signs = ["\n" + w[len(heads[w]) :] for w in signed]
        self._learn(new.difference(signed).union(map(heads.__getitem__, signed), signs).difference(self))
        ends = {w: self[heads[w]] + self[x][self.line_break :] for w, x in zip(signed, signs, strict=True)}
        return [ends[w] if w in ends else self[w] for w in words]

    def _of_gaps(self, text: str) -> np.ndarray:
        """The ids of a text with long gaps, or with what may be a special token."""
        if "<|" in text:  # it may take what is around it
            return self._encode(text)
        found = []
        for part in _slices(text):
            first, *rest = _WORD_START.split(part)
            found += [self._encode(first).tobytes(), *self.of_words(rest)]
        return np.frombuffer(b"".join(found), self.kind)

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, then the end of text."""
        end, skipped = np.array(END_OF_TEXT, self.kind), self.line_break // np.dtype(self.kind).itemsize
        for group in groups(texts):
            slow = pc.or_(pc.match_substring_regex(group, _LONG_GAP), pc.match_substring(group, "<|"))
            lines = pc.binary_join_element_wise("\n", pc.replace_substring(pc.if_else(slow, "", group), "\n", " \n"), "")
            for i, ids in enumerate(joined(lines, self.of_words, self.kind)):
                yield np.append(self._of_gaps(group[i].as_py()) if slow[i].as_py() else ids[skipped:], end)


def _spaced(word: str) -> str:
    return word if word[:1] == "\n" else " " + word


def _slices(text: str) -> list[str]:
    """A long text in parts that begin at a word."""
    found, at = [], 0
    while len(text) - at > SLICE and (cut := _WORD_START.search(text, at + SLICE)):
        found.append(text[at : cut.start()])
        at = cut.start()
    return [*found, text[at:]]


@cache
def spaced_tokens(path: str) -> SpacedTokens:
    """One for each Python worker, which serves many tasks."""
    return SpacedTokens(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of ``docs`` (doc_id, text; others ignored) under ``path``.

    Each text ends with the token 0; a null text is empty. A null doc_id comes first. Rows that
    repeat a doc_id follow each other, each as a document of its own. A shard ends with the
    document that fills it, so a very long document makes a long shard.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = spaced_tokens(tokenizer_file), TaskContext.get().partitionId()
        number = before = size = 0
        names, found = [], []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(found), tokens.bits)
            planes, ones = ([x.tobytes() for x in parts] for parts in (matrix.planes, matrix.ones))
            row = [task, number, before, matrix.size, pa.concat_arrays(names), np.cumsum([0, *map(len, found[:-1])]), planes, ones, matrix.zeros]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row[:4], [pa.int32(), pa.int32(), pa.int64(), pa.int64()])] + [_one_list(x) for x in row[4:]], FIELDS)

        for batch in batches:
            for i, ids in enumerate(tokens.of(batch.column("text").fill_null(""))):
                names.append(batch.column("doc_id").slice(i, 1))
                found.append(ids)
                size += len(found[-1])
                if size >= shard_tokens:
                    yield shard()
                    number, before, size, names, found = number + 1, before + size, 0, [], []
        if found:
            yield shard()

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"task int, shard int, before bigint, size bigint, doc_ids array<{kind}>, starts array<bigint>, planes array<binary>, ones array<binary>, zeros array<bigint>"
    rows.mapInArrow(shards, schema).write.option("compression", "zstd").parquet(path)


FIELDS = ["task", "shard", "before", "size", "doc_ids", "starts", "planes", "ones", "zeros"]


def _one_list(values: pa.Array | np.ndarray | list) -> pa.Array:
    """A column with one row, the list of ``values``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, WaveletMatrix]]:
    """Each row of a token file, as a batch of its own, with its matrix."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            yield row, WaveletMatrix.load(*(row.column(c)[0].as_py() for c in ("size", "planes", "ones", "zeros")))


def _documents_of(row: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The doc_ids of a shard, and where each document starts in it."""
    return row.column("doc_ids")[0].values, row.column("starts")[0].values.to_numpy()


def _id_type(files: DataFrame) -> str:
    return dict(files.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")


def stored_documents(files: DataFrame) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and ids (little-endian unsigned 32-bit)
    of each document in token files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _shards(batches):
            names, starts = _documents_of(row)
            ends = pa.py_buffer((4 * np.append(starts, matrix.size)).astype(np.int64))
            ids = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, ends, pa.py_buffer(matrix.numbers().astype("<u4"))]).cast(pa.binary())
            task = pa.array(np.full(len(starts), row.column("task")[0].as_py(), np.int32))
            yield pa.RecordBatch.from_arrays([task, names, pa.array(starts + row.column("before")[0].as_py()), ids], ["task", "doc_id", "inside", "ids"])

    found = files.mapInArrow(run, f"task int, doc_id {_id_type(files)}, inside bigint, ids binary")
    # One row for each task that wrote a file, however large the corpus.
    sizes = files.groupBy(F.col("task").alias("of_task")).agg(F.sum("size").alias("size"))
    earlier = Window.orderBy("of_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("of_task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return found.join(F.broadcast(firsts), F.col("task") == F.col("of_task")).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "ids")


def token_counts(files: DataFrame, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in token files: token, n. Ids are not unpacked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _shards(batches):
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())], ["token", "n"])

    return files.mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def token_places(files: DataFrame, token: int) -> DataFrame:
    """Where ``token`` occurs: doc_id, and place (from 0) in the document's ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _shards(batches):
            names, starts = _documents_of(row)
            places = matrix.places(token)
            document = np.searchsorted(starts, places, side="right") - 1
            yield pa.RecordBatch.from_arrays([names.take(pa.array(document)), pa.array(places - starts[document])], ["doc_id", "place"])

    return files.mapInArrow(run, f"doc_id {_id_type(files)}, place bigint")


def stored_token_ids(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Writes the tokens of ``documents`` as token files and returns what these hold of each:
    its start in the corpus, its length and a checksum of its ids."""
    path = new_work_dir(spark, "token-files")
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, file)
    found = stored_documents(spark.read.parquet(path))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
