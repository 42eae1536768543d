"""Referral-graph jobs: chain depth, phone-linked account groups and influence rank.

Each is an iterative DataFrame algorithm: one join and one aggregation per round, with
the round's result checkpointed to the shared checkpoint folder so lineage stays short
and a lost executor only recomputes the current round. Only a scalar per round (how
many rows changed) comes back to the driver to decide whether to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.functions.text import phone_key
from refaudit.operators.components import connected_components
from refaudit.operators.cycles import strong_components
from refaudit.plans.enrich import current_referral_rows
from refaudit.session import saved
from refaudit.sources.tables import Sources, job


def referral_edges(src: Sources) -> DataFrame:
    """Distinct (referrer, referee) pairs of current referrals, both set and different."""
    cur = current_referral_rows(src)
    return (
        cur.where(F.col("referrer_id").isNotNull() & F.col("referee_id").isNotNull() & (F.col("referrer_id") != F.col("referee_id")))
        .select(F.col("referrer_id").alias("src"), F.col("referee_id").alias("dst"))
        .distinct()
    )


@job
def referral_chain_depth(src: Sources) -> DataFrame:
    """Fewest referral hops from any chain root (a referrer never referred) to each member."""
    edges = referral_edges(src).checkpoint(eager=True)
    roots = edges.select(F.col("src").alias("member_id")).distinct().join(
        edges.select(F.col("dst").alias("member_id")), "member_id", "left_anti"
    )
    visited = roots.withColumn("depth", F.lit(0)).checkpoint(eager=True)
    frontier = visited
    for depth in count(1):
        nxt = (
            frontier.join(edges, frontier.member_id == edges.src)
            .select(F.col("dst").alias("member_id"))
            .distinct()
            .join(visited.select("member_id"), "member_id", "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return visited.select("member_id", F.col("depth").cast("int"))


@job
def phone_linked_accounts(src: Sources) -> DataFrame:
    """Groups of member and referee ids linked through shared phone numbers.

    A phone links each of its ids to the smallest of them, so a phone of a single id, as most are,
    adds nothing to the graph. Its connected components are the groups; a group is named after its
    smallest id.
    """
    users = src["user_logs"].select(F.col("user_id").alias("id"), phone_key("phone_number").alias("pk"))
    refs = src["user_referrals"].select(F.col("referee_id").alias("id"), phone_key("referee_phone").alias("pk"))
    links = users.unionByName(refs).where(F.col("id").isNotNull() & F.col("pk").isNotNull())
    shared = links.groupBy("pk").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    labels = connected_components(links.join(shared, "pk").where("id != first"), "first", "id")
    labels = labels.select(F.col("node").alias("id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("id").alias("member_id"), F.col("label").alias("group_id"), F.col("size").cast("long"))


@job
def referral_rings(src: Sources) -> DataFrame:
    """People who refer each other in a circle, directly or through others.

    Every version of a referral counts. Each member of a ring gets the ring's smallest id and
    the number of its members; ids need no member record.
    """
    members = strong_components(src["user_referrals"], "referrer_id", "referee_id")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select(F.col("node").alias("member_id"), F.col("component").alias("ring_id"), "size")


# Damping factor and convergence tolerance of the influence rank.
DAMPING = 0.85
RANK_TOLERANCE = 1e-5


@job
def referrer_influence_rank(src: Sources) -> DataFrame:
    """Damped random-walk (PageRank) score of every member in the referral graph.

    Members without outgoing referrals spread their score evenly over all members, so
    scores always sum to one. Iterates until no member's score changes by more than
    ``RANK_TOLERANCE`` of itself in a round.

    Only members who refer others pass a score on, so the rounds go over them alone. The others
    follow from the last round: each is a sum of terms that changed by no more than the tolerance.
    """
    current = current_referral_rows(src).select("referrer_id", "referee_id")
    pairs = saved(current.groupBy("referrer_id", "referee_id").agg(F.lit(1).alias("one")).drop("one"), "referral-pairs")
    edges = pairs.where("referrer_id != referee_id").select(F.col("referrer_id").alias("src"), F.col("referee_id").alias("dst"))
    nodes = pairs.select(F.explode(F.array("referrer_id", "referee_id")).alias("member_id")).where("member_id is not null").distinct()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # Members who refer others get a number, which is all that the rounds carry.
    referrers = saved(out_deg.withColumn("number", F.monotonically_increasing_id()), "referrers")
    numbered = edges.join(referrers, "src").select("dst", F.col("number").alias("from"), "deg")
    numbered = saved(numbered.join(referrers.select(F.col("src").alias("dst"), F.col("number").alias("to")), "dst", "left"), "numbered-referrals")
    n = nodes.count()
    if n == 0:
        return nodes.select("member_id", F.lit(0.0).alias("score"))
    inner = numbered.where("to is not null").select("from", "to", "deg").repartition("from").checkpoint(eager=True)
    scores = referrers.select("number", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    held = scores.agg(F.sum("score")).first()[0] or 0.0

    def next_scores(members: DataFrame, key: str, inflow: DataFrame, *kept: str) -> DataFrame:
        # Whatever the referring members don't hold is held by the others.
        base = (1.0 - DAMPING) / n + DAMPING * (1.0 - held) / n
        return members.join(inflow, key, "left").select(key, (F.lit(base) + F.lit(DAMPING) * F.coalesce("inflow", F.lit(0.0))).alias("score"), *kept)

    def inflow(referrals: DataFrame, to: str, key: str) -> DataFrame:
        given = referrals.join(scores.withColumnRenamed("number", "from"), "from")
        return given.groupBy(F.col(to).alias(key)).agg(F.sum(F.col("score") / F.col("deg")).alias("inflow"))

    while held > 0:
        new = next_scores(scores.withColumnRenamed("score", "old"), "number", inflow(inner, "to", "number"), "old").checkpoint(eager=True)
        # One pass gives both the round's largest relative change and what the referring members hold.
        stats = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("old")).alias("delta"), F.sum("score").alias("held")).first()
        scores, held = new.drop("old"), stats["held"]
        if stats["delta"] < RANK_TOLERANCE:
            break
    return next_scores(nodes, "member_id", inflow(numbered, "dst", "member_id"))
