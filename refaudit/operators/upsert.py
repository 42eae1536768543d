"""A keyed table that is changed in place, a bucket of keys at a time.

Rows lie in buckets by the hash of their key. An upsert writes the buckets that its changes
touch to a new folder and leaves all others as they are. A small list then says in which folder
each bucket lies now. It gets its new entries as one file, which is there as a whole or not at
all, so readers see the table before the upsert or after it, and a failed one changes nothing.
Replaced folders stay until someone removes them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

#: So many that a bucket is a few hundred MB; a table keeps the number that it began with.
BUCKETS = 16


def _places(spark: SparkSession, target: str) -> dict[int, tuple[int, str, int]]:
    """Number of the upsert, folder and number of buckets for each bucket; one row for each."""
    try:
        entries = spark.read.schema("upsert bigint, bucket int, folder string, buckets int").parquet(os.path.join(target, "places"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return {}
    last = entries.groupBy("bucket").agg(F.max(F.struct("upsert", "folder", "buckets")).alias("last"))
    return {r["bucket"]: tuple(r["last"]) for r in last.collect()}


def _read(spark: SparkSession, target: str, schema: StructType, places: dict[int, tuple[int, str, int]]) -> DataFrame:
    paths = [os.path.join(target, "rows", folder, f"bucket={bucket}") for bucket, (_, folder, _) in places.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows of the table as it is now; none if nothing was written yet."""
    return _read(spark, target, schema, _places(spark, target))


def upsert(changes: DataFrame, target: str, key: str, current: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> None:
    """Bring ``changes`` into the table at ``target``.

    ``current`` chooses what to keep from the stored and the new rows with the same keys. A null
    key is a key like any other. One writer at a time.
    """
    spark = changes.sparkSession
    places = _places(spark, target)
    buckets = next(iter(places.values()))[2] if places else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = {r[0] for r in changes.select(bucket).distinct().collect()}
    if not touched:
        return
    stored = _read(spark, target, changes.schema, {b: place for b, place in places.items() if b in touched})
    folder = uuid.uuid4().hex
    merged = current(stored.unionByName(changes)).withColumn("bucket", bucket)
    merged.repartition("bucket").write.partitionBy("bucket").parquet(os.path.join(target, "rows", folder))
    number = 1 + max((n for n, _, _ in places.values()), default=0)
    entries = spark.createDataFrame([(number, b, folder, buckets) for b in sorted(touched)], "upsert bigint, bucket int, folder string, buckets int")
    entries.coalesce(1).write.mode("append").parquet(os.path.join(target, "places"))
