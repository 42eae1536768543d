"""N-gram Jaccard join: groups of documents whose word shingles overlap, by parity sketches.

A document's shingles are dealt by hash into parts, and each part keeps the XOR of its
shingles: a sketch in which one shingle changes one part. Two sets that differ in at most D
shingles differ in at most D parts, so with more than D parts at least one is equal on both
sides. Documents meet on equal parts, within bands of similar size, since D follows from the
sizes and the threshold. A second sketch, one parity bit for each hash value, bounds the
difference of two sets from below and drops most false candidates before sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm.words import mixed, shingles, word_hashes
from refaudit.operators.components import connected_components
from refaudit.operators.joins import broadcast_if_small, left_join_spread_nulls
from refaudit.session import saved

BAND_GROWTH = 1.5
#: Up to so many ids of candidates go to the texts; beyond that the texts are shuffled to them.
BROADCAST_IDS = 1_000_000
#: A part's low bits name its band.
BAND_BITS = 6
_SETS = "doc_id bigint, n_shingles bigint, set_id bigint, bands array<struct<band:int,sketch:array<bigint>,parts:array<bigint>>>"


@cache
def band_edges() -> np.ndarray:
    """Largest set size of each band, far beyond any text."""
    edges = [6]
    while edges[-1] < 10**10:
        edges.append(int(edges[-1] * BAND_GROWTH) + 1)
    return np.array(edges)


def most_different(total_size: int, percent: int) -> int:
    """Largest symmetric difference of two sets of ``total_size`` shingles together whose
    Jaccard similarity is ``percent`` or more."""
    return (100 - percent) * total_size // (100 + percent)


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Distinct shingles in ascending order; a shorter text is one shingle as a whole."""
    h = word_hashes((text or b"").lower())
    if not len(h):
        return h
    if len(h) < k:
        return mixed(shingles(h, len(h)) + np.uint64(len(h)))
    return np.unique(shingles(h, k))


def set_id(s: np.ndarray) -> int | None:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64))) if len(s) else None


def band_sketch(s: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Parity bits and part signatures of a set in a band; None if only equal sets link there.

    Parts are ranges of the hash value, so the sorted set is cut, not sorted again. There are
    ``spare`` parts more than can differ. A set with fewer empty parts than that must share a
    filled part with each partner; any other (very rare) signs its empty parts too. A set
    that is small for its band differs less from partners no smaller than itself, so the first
    parts are enough for it; larger sets sign these too.
    """
    edge = int(band_edges()[band])
    differ = most_different(2 * edge, percent)
    if not differ:
        return None
    spare = 2 + -(-differ // 10)
    n_parts = differ + spare
    n_signed = spare + most_different(len(s) + min(edge, 100 * len(s) // percent), percent)
    part = ((s >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    part = part[: np.searchsorted(part, np.uint64(n_signed))]
    filled, starts = np.unique(part, return_index=True)
    xor = np.bitwise_xor.reduceat(s[: len(part)], starts)
    if n_signed - len(filled) >= spare:
        empty = np.setdiff1d(np.arange(n_signed, dtype=np.uint64), filled)
        filled, xor = np.r_[filled, empty], np.r_[xor, np.zeros(len(empty), np.uint64)]
    n_bits = max(64, 1 << (edge - 1).bit_length())
    odd = np.bincount((s & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
    parts = mixed(xor + mixed(filled + np.uint64(band << 40)))
    return bits, (parts >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def _sketches(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = band_edges()
        for batch in batches:
            sizes, ids, bands, bits, parts, ends = [], [], [], [], [], [0]
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), k)
                sizes.append(len(s))
                ids.append(set_id(s))
                band = int(np.searchsorted(edges, len(s)))
                # A larger partner may lie in the next band; then both are sketched there.
                for b in [band, band + 1][: 1 + (100 * len(s) >= percent * (int(edges[band]) + 1))] if len(s) else []:
                    if found := band_sketch(s, b, percent):
                        bands.append(b)
                        bits.append(found[0])
                        parts.append(found[1])
                ends.append(len(bands))
            rows = pa.StructArray.from_arrays([pa.array(bands, pa.int32()), _lists(bits), _lists(parts)], ["band", "sketch", "parts"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), k) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["set_id", "shingles"])

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(a, b)
                common = int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _may_link(percent: int) -> Column:
    """What sizes and parity bits say of a pair: it may still reach the threshold."""
    n_a, n_b = F.col("n_a"), F.col("n_b")
    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) & (differ * (100 + percent) <= (n_a + n_b) * (100 - percent))


def _side(sketches: DataFrame, side: str) -> DataFrame:
    return sketches.select(F.col("set_id").alias(side), "band", F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"bits_{side}"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100 are linked; component_id is the smallest doc_id reachable over
    links. A null or wordless text has no shingles and is alone. Rows that repeat a doc_id
    are each judged by their own text. Other columns are ignored.

    Equal sets become one node first. Members of a bucket (an equal part) are compared with two of
    them only, its first set and the one that shares most parts with others. Copies with many
    changes differ too much from each other, but not from the text they come from, so this joins
    a group of copies in a few links a member. Then the other pairs of a bucket that are still in
    different components are compared, so that no link between components is missed. Texts are
    fetched only for pairs that pass the sketches.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sets = saved(rows.mapInArrow(_sketches(shingle_words, percent), _SETS), "shingle-sets")
    in_bands = sets.select("set_id", "n_shingles", F.explode("bands").alias("b")).select("set_id", "n_shingles", "b.*")
    # Buckets are found and filled from one shuffle of the parts: both steps read the same columns.
    parts = in_bands.select("set_id", F.explode("parts").alias("part")).repartition("part")
    buckets = parts.groupBy("part").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"), F.count(F.lit(1)).alias("size")).where("first != last").drop("last")
    band = F.col("part").bitwiseAND(F.lit((1 << BAND_BITS) - 1)).cast("int")
    shared = saved(parts.join(buckets, "part").distinct().withColumn("band", band), "bucket-members")
    weights = shared.groupBy("set_id").agg(F.sum("size").alias("weight"))
    centers = shared.join(weights, "set_id").groupBy("part").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("center"))
    members = shared.drop("size").join(centers, "part").checkpoint()

    in_buckets = broadcast_if_small(weights.select("set_id").checkpoint(), BROADCAST_IDS)
    sketches = in_bands.drop("parts").join(in_buckets, "set_id", "left_semi").dropDuplicates(["set_id", "band"]).checkpoint()

    def links(pairs: DataFrame, contents: DataFrame) -> DataFrame:
        a = contents.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a"))
        b = contents.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b"))
        return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(_linked(percent), "a bigint, b bigint")

    def contents_of(pairs: DataFrame) -> DataFrame:
        """The shingles of every set in ``pairs``, from one text of each."""
        named = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().checkpoint(), BROADCAST_IDS)
        wanted = sets.join(named, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        chosen = broadcast_if_small(wanted.select("doc_id").distinct().checkpoint(), BROADCAST_IDS)
        texts = rows.join(chosen, "doc_id", "left_semi").unionAll(rows.where("doc_id is null")).select("text")
        found = texts.mapInArrow(_sets(shingle_words), "set_id bigint, shingles binary").join(named, "set_id", "left_semi")
        return saved(found.dropDuplicates(["set_id"]), "candidate-sets")

    ends = members.select("band", F.explode(F.array("first", "center")).alias("end"), "set_id").where("end != set_id")
    pairs = ends.select("band", F.least("end", "set_id").alias("a"), F.greatest("end", "set_id").alias("b")).distinct()
    pairs = pairs.join(_side(sketches, "a"), ["a", "band"]).join(_side(sketches, "b"), ["b", "band"]).where(_may_link(percent)).select("a", "b").distinct().checkpoint()
    contents = contents_of(pairs)
    # One comparison a set joins most groups; other pairs are compared unless both sides hang on one set.
    found = links(pairs.groupBy("b").agg(F.min("a").alias("a")), contents).checkpoint()
    of = lambda side: found.select(F.col("b").alias(side), F.col("a").alias(f"in_{side}"))
    across = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where("coalesce(in_a, a) != coalesce(in_b, b)")
    groups = connected_components(found.unionAll(links(across, contents))).checkpoint()

    placed = members.where("set_id != first and set_id != center").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.select("part", "band", "set_id", F.coalesce("component", "set_id").alias("component"))
    mixed_parts = placed.groupBy("part").agg((F.min("component") != F.max("component")).alias("mixed")).where("mixed").select("part")
    left = placed.join(mixed_parts, "part", "left_semi").join(sketches, ["set_id", "band"]).checkpoint()
    side = lambda s: left.select("part", F.col("set_id").alias(s), F.col("component").alias(f"in_{s}"), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"bits_{s}"))
    rest = side("a").join(side("b"), "part").where((F.col("a") < F.col("b")) & (F.col("in_a") != F.col("in_b")) & _may_link(percent)).select("a", "b").distinct().checkpoint()
    if not rest.isEmpty():
        more = links(rest, contents_of(rest))
        groups = connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionAll(more)).checkpoint()

    firsts = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
    firsts = firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = firsts.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = firsts.join(named, "component").select(F.col("set_id").alias("of_set"), "component_id")
    result = left_join_spread_nulls(sets.select("doc_id", "n_shingles", "set_id"), names, "set_id", "of_set")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, percent=85)
