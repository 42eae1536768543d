"""Strongly connected components of a directed edge table.

Each round writes what is left of the graph to the shared folder and reads it back. Spark then
knows how small it has become; after a checkpoint it would go on multiplying its estimates.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.session import saved


def _ends(edges: DataFrame) -> DataFrame:
    """How many edges leave and enter each node, with one node after it and one before it."""
    out = edges.select(F.col("a").alias("node"), F.col("b").alias("after"), F.lit(None).cast(edges.schema["a"].dataType).alias("before"))
    into = edges.select(F.col("b").alias("node"), F.lit(None).cast(edges.schema["b"].dataType).alias("after"), F.col("a").alias("before"))
    return out.unionAll(into).groupBy("node").agg(
        F.count("after").alias("n_after"), F.count("before").alias("n_before"), F.min("after").alias("after"), F.min("before").alias("before")
    )


def _core(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``edges`` without loose ends and with long ways made short.

    A node that nothing enters, or nothing leaves, is in no cycle and goes. One that lies alone
    between two others is skipped: it shares a cycle exactly if these two share one, or are the
    same. The second result names the skipped nodes of each round with their neighbours. In a
    round no two neighbours are skipped, which a new random order of the nodes decides, so a
    way or a ring of any length takes rounds by its logarithm.
    """
    skipped = []
    for seed in count():
        order = lambda node, seed=seed: F.xxhash64(node, F.lit(seed))
        alone = (F.col("n_after") == 1) & (F.col("n_before") == 1)
        loose = (F.col("n_after") == 0) | (F.col("n_before") == 0)
        skip = alone & (order("node") < order("after")) & (order("node") < order("before"))
        nodes = saved(_ends(edges).where(alone | loose).select("node", "before", "after", loose.alias("loose"), skip.alias("skip")), "graph")
        if nodes.isEmpty():
            return edges, skipped
        gone = nodes.where("loose or skip")
        between = nodes.where("skip").select("node", "before", "after")
        skipped.append(between)
        left = edges.join(gone.select(F.col("node").alias("a")), "a", "left_anti").join(gone.select(F.col("node").alias("b"), "loose", "after"), "b", "left")
        edges = saved(left.where("loose is null or not loose").select("a", F.coalesce("after", "b").alias("b")).where("a != b").distinct(), "graph")


def _components_from_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Some components (node, component), and the edges among all other nodes.

    Each node learns the smallest node that reaches it. The nodes that this one reaches, and
    that reach it as well, are its component. Components lie within the nodes that learned the
    same, so edges between others are dropped.
    """
    nodes = saved(edges.select(F.col("a").alias("node")).unionAll(edges.select("b")).distinct().withColumn("least", F.col("node")), "graph")
    while True:
        passed = edges.join(nodes.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("least").alias("passed"))
        nodes = saved(nodes.join(passed, "node", "left").select("node", F.least("least", "passed").alias("least"), (F.col("passed") < F.col("least")).alias("changed")), "graph")
        if nodes.where("changed").isEmpty():
            break
        nodes = nodes.drop("changed")
    nodes = nodes.select("node", F.col("least").alias("component"))
    at = lambda end: nodes.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    within = saved(edges.join(at("a"), "a").join(at("b"), "b").where("of_a = of_b").select("a", "b"), "graph")
    reached = new = saved(nodes.where("node = component"), "graph")
    while not new.isEmpty():
        before = within.join(new.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component").distinct()
        new = saved(before.join(reached, "node", "left_anti"), "graph")
        reached = reached.unionAll(new)
    done = reached.select("node")
    rest = within.join(done.withColumnRenamed("node", "a"), "a", "left_anti").join(done.withColumnRenamed("node", "b"), "b", "left_anti")
    return reached, saved(rest, "graph")


def strong_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges`` that lies on a cycle of two nodes or more.

    Two nodes share a component if each can be reached from the other along the edges from
    ``a`` to ``b``. component is its smallest node. Rows with a null end, repeated edges and
    edges from a node to itself make no difference. Every round is a few joins and aggregations
    over what is left of the graph; no node ever gathers its neighbours in one row.
    """
    edges = saved(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "graph")
    found, skipped = None, []
    while True:
        edges, more = _core(edges)
        skipped += more
        if edges.isEmpty():
            break
        some, edges = _components_from_smallest(edges)
        found = some if found is None else found.unionAll(some)
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component")) if found is None else found
    # Skipped nodes come back, the last ones first. A node without a component is one by itself.
    for between in reversed(skipped):
        own = lambda end, found=found: found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
        sides = between.join(own("before"), "before", "left").join(own("after"), "after", "left")
        component = F.coalesce("of_before", "before")
        back = sides.where(component == F.coalesce("of_after", "after")).select("node", component.alias("component"))
        found = saved(found.unionAll(back), "graph")
    names = found.unionAll(found.select("component", "component")).distinct()
    smallest = names.groupBy("component").agg(F.min("node").alias("smallest"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return names.join(smallest, "component").select("node", F.col("smallest").alias("component"))
