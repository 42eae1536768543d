"""Running counts within groups that may hold a large share of all rows.

``Window.partitionBy(group).orderBy(t)`` sorts each group inside a single task, so a
group holding a third of the data becomes one enormous task. Here rows are instead
range-partitioned on ``(group, order...)``: Spark samples split points, so a hot group
is spread over many partitions. The partitioned rows are checkpointed, which fixes
each row's partition id, and the running value of a row is

    (running value inside its partition and group) + (group total in earlier partitions)

where the second term comes from a small table with one row per (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value: Column,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same group up to and
    including this row in ``order_cols`` order (ascending; ties broken by the given
    columns only, so callers pass a total order when ties matter)."""
    n = num_partitions or _num_partitions(df)
    sort_names = [f"_ord{i}" for i in range(len(order_cols))]
    x = df.withColumns({name: c for name, c in zip(sort_names, order_cols)}).withColumn("_val", value)
    x = x.repartitionByRange(n, *group_cols, *sort_names).withColumn("_pid", F.spark_partition_id())
    x = x.checkpoint(eager=True)
    local_w = (
        Window.partitionBy("_pid", *group_cols)
        .orderBy(*sort_names)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    x = x.withColumn("_local", F.sum("_val").over(local_w))
    totals = x.groupBy("_pid", *group_cols).agg(F.sum("_val").alias("_part_total"))
    # One row per (partition, group): a small table, whatever the data size.
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_total").over(before), F.lit(0))).drop("_part_total")
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in ["_pid", *group_cols]], "_offset")
    cond = F.col("_pid") == F.col("_o__pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = x.join(offsets, cond, "left")
    return joined.withColumn(out_col, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).drop(
        "_pid", "_local", "_offset", "_val", *sort_names, *[f"_o_{c}" for c in ["_pid", *group_cols]]
    )
