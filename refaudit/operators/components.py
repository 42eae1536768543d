"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    Every round hangs each node's larger neighbours on its smallest neighbour, then its
    smaller neighbours too. Paths shorten by a constant factor, so the rounds grow with the
    logarithm of the longest path, and no node ever gathers its neighbours in one row:
    a round is a minimum per node and a join. The loop ends when no edge changes.
    Rows with a null end are ignored.
    """
    ends = edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"), (F.col(a) != F.col(b)).alias("two"))
    e = ends.where("two").select("lo", "hi").distinct().checkpoint()
    before = None
    while True:
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionAll(e.select("hi", "lo"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.least("m", "u").alias("lo"), F.col("v").alias("hi")).distinct()
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(root, "hi").where("lo != m").select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
        e = small.unionAll(root.select("m", "hi")).distinct().checkpoint()
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(roots)
