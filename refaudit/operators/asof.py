"""As-of join: each row gets the last event of its key at or before its time.

Both sides are merged in the order of key and time, and each event is carried forward to the
rows after it, so no row is paired with every event of its key. The merged rows are divided by
ranges of key and time. A very busy key then lies in several partitions, and a partition that
begins inside one takes over the last event of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refaudit.session import saved


def last_event_before(rows: DataFrame, events: DataFrame, key: str, time: str, tie: Column | None = None, name: str = "event") -> DataFrame:
    """``rows`` with the last of ``events`` as a struct ``name``, null if there is none yet.

    Both sides have the columns ``key`` and ``time``. An event at the very time of a row counts.
    Of events at the same time the one with the highest ``tie`` counts. Events without a key or
    a time are ignored; rows without one keep a null.
    """
    kind = events.select(F.struct("*").alias("e")).schema["e"].dataType
    tie = F.lit(0) if tie is None else tie
    tie_kind = events.select(tie.alias("t")).schema["t"].dataType
    sides = [
        rows.select(F.col(key).alias("k"), F.col(time).alias("at"), F.lit(1).alias("side"), F.lit(None).cast(tie_kind).alias("tie"), F.struct("*").alias("row"), F.lit(None).cast(kind).alias("event")),
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
            F.col(key).alias("k"), F.col(time).alias("at"), F.lit(0).alias("side"), tie.alias("tie"), F.lit(None).cast(rows.select(F.struct("*").alias("r")).schema["r"].dataType).alias("row"), F.struct("*").alias("event")
        ),
    ]
    order = ["at", "side", "tie"]
    merged = saved(sides[0].unionByName(sides[1]).repartitionByRange("k", *order).withColumn("part", F.spark_partition_id()), "merged-by-time")
    # The last event of each key in a partition goes on to the later partitions of that key. Only
    # a key that reaches over a border has those, so there are fewer than partitions.
    ends = merged.groupBy("part", "k").agg(F.max(F.when(F.col("side") == 0, F.struct("at", "tie", "event"))).alias("end"))
    earlier = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("carried", F.last("end", ignorenulls=True).over(earlier)).where("carried is not null")
    carried = carried.select(F.col("part").alias("to_part"), F.col("k").alias("to_k"), F.col("carried.event").alias("carried"))
    so_far = Window.partitionBy("part", "k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = merged.withColumn("here", F.last("event", ignorenulls=True).over(so_far)).where("side = 1")
    joined = here.join(F.broadcast(carried), (F.col("part") == F.col("to_part")) & (F.col("k") == F.col("to_k")), "left")
    known = F.col("k").isNotNull() & F.col("at").isNotNull()
    return joined.select("row.*", F.when(known, F.coalesce("here", "carried")).alias(name))
