"""Graph algorithms on a membership graph (members linked through shared groups).

Two members are neighbours when they share a group (people sharing a title).
The algorithms work on the bipartite member-group graph directly: a label or
a frontier moves member -> group -> member, so no step ever forms the pairs of
members within a group, whose number grows with the square of the group size.

Iterations cut their lineage with ``checkpoint()`` into the session's shared
checkpoint folder, and stop on a count of changed rows (a number, not data,
reaches the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import shared_dir

# So many ids at most, a few megabytes, are sent whole to every executor.
FEW_NODES = 100_000


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def linked_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a`` and ``b``): its smallest node.

    Each round ties the larger neighbours of every node to the smallest one around it,
    then the smaller ones. Long paths fold up, so the number of rounds grows with the
    logarithm of their length; the rounds end when no link changes.
    """
    _ensure_checkpoint_dir(links.sparkSession)
    order = lambda df: df.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current, last = order(links).checkpoint(), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = order(larger).checkpoint()
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = order(smaller.unionByName(nearest.select("a", F.col("least").alias("b")))).checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return nodes.join(current, nodes["node"] == current["a"], "left").select(
                "node", F.coalesce("b", "node").alias("component"))
        last = state


def connected_components(edges: DataFrame, group: str, member: str) -> DataFrame:
    """Component of every member: the smallest member id reachable through
    shared groups, and the component's size.

    ``edges`` holds one row per (group, member); rows with a null are left out.
    Every member is tied to the smallest one of each of its groups, which links
    the same members as all pairs would. Edges and links are read several times, so both are stored.
    """
    _ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(group).alias("g"), F.col(member).alias("a")).dropna().distinct().checkpoint()
    labels = linked_components(e.join(e.groupBy("g").agg(F.min("a").alias("b")), "g").select("a", "b").distinct().checkpoint())
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(member), "component", "component_size")


def hops_from(edges: DataFrame, group: str, member: str, source: str) -> DataFrame:
    """Fewest shared-group steps from ``source`` to every reachable member
    (breadth-first, one member -> group -> member step per iteration, until no new member is reached).

    All edges are shuffled only for steps that reach many members or groups; a few are sent to the edges instead.
    """
    spark = edges.sparkSession
    _ensure_checkpoint_dir(spark)
    few = lambda df, n: F.broadcast(df) if n <= FEW_NODES else df
    e = edges.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna().distinct().checkpoint()
    frontier = e.where(F.col("m") == source).select("m").distinct().checkpoint()
    seen, seen_groups, steps = frontier.withColumn("hops", F.lit(0)), e.select("g").limit(0), 0
    while reached := frontier.count():
        steps += 1
        groups = e.join(few(frontier, reached), "m").select("g").distinct().join(seen_groups, "g", "left_anti").checkpoint()
        frontier = e.join(few(groups, groups.count()), "g").select("m").distinct().join(seen.select("m"), "m", "left_anti").checkpoint()
        seen_groups, seen = seen_groups.unionByName(groups), seen.unionByName(frontier.withColumn("hops", F.lit(steps)))
        if steps % 10 == 0:  # keeps the plans of long paths short
            seen_groups, seen = seen_groups.checkpoint(), seen.checkpoint()
    return seen.select(F.col("m").alias(member), F.col("hops").cast("int"))
