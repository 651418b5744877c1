"""Graph walks as iterated DataFrame joins that finish in few rounds.

The number of rounds grows with the logarithm of the longest path, not with its
length. Every round is checkpointed to the shared checkpoint folder, which keeps
the plan short and lets work go on after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, group: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node reachable from it, per ``group``.

    ``edges`` holds undirected links; a link from a node to itself lists a node
    that may have no other. Each round first hangs every node's larger
    neighbours, then its smaller ones, on the smallest neighbour, until every
    component is a star around its smallest node. Minima are aggregated
    partially and joined back, so a node with very many neighbours is never
    gathered in one task.
    """
    given = edges.select(*group, F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint()
    links = given.where(F.col("a") != F.col("b")).select(*group, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        both = links.unionByName(links.select(*group, F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(*group, "a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, [*group, "a"]).where(F.col("b") > F.col("a"))
        links = larger.select(*group, F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy(*group, "a").agg(F.min("b").alias("low"))
        smaller = links.join(low, [*group, "a"])
        links = (
            smaller.where(F.col("b") != F.col("low"))
            .select(*group, F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select(*group, "a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    nodes = given.select(*group, F.col("a").alias("node")).unionByName(given.select(*group, F.col("b").alias("node"))).distinct()
    labels = links.select(*group, F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(labels, [*group, "node"], "left").select(*group, "node", F.coalesce("label", "node").alias("label"))


def _loop_nodes(steps: DataFrame, group: list[str]) -> DataFrame:
    """The nodes on loops: what is still reached when the walk's length doubles again and again."""
    reached = None
    while True:
        ends = steps.select(*group, F.col("next").alias("node")).distinct()
        now = ends.count()
        if now == reached or now == 0:
            return ends
        reached = now
        onward = steps.select(*group, F.col("node").alias("next"), F.col("next").alias("after"))
        steps = steps.join(onward, [*group, "next"]).select(*group, "node", F.col("after").alias("next")).checkpoint()


def _loop_lengths(loop: DataFrame, group: list[str]) -> DataFrame:
    """Each loop node with the number of nodes on its loop, which share their smallest member."""
    walk = loop.select(*group, "node", "next", F.least("node", "next").alias("low")).checkpoint()
    while True:
        onward = walk.select(*group, F.col("node").alias("next"), F.col("next").alias("after"), F.col("low").alias("low2"))
        walk = (
            walk.join(onward, [*group, "next"])
            .select(*group, "node", F.col("after").alias("next"), F.least("low", "low2").alias("low"), (F.col("low2") < F.col("low")).alias("moved"))
            .checkpoint()
        )
        if walk.where("moved").limit(1).count() == 0:
            break
    sizes = walk.groupBy(*group, "low").agg(F.count(F.lit(1)).cast("int").alias("loop_len"))
    return walk.join(sizes, [*group, "low"]).select(*group, "node", "loop_len")


def follow_chains(next_map: DataFrame, group: list[str]) -> DataFrame:
    """Follow each node's single successor until a node without one or a repeated node.

    ``next_map`` has one row per node with a successor (``node``, ``next``).
    Returns, for every node with a successor: ``final_code`` (the node without a
    successor that the walk ends on, null when it loops), ``hops`` (steps taken;
    for a loop, the steps up to and including the one reaching a repeated node)
    and ``in_cycle``.

    All walks double their length each round. With the loops cut out, every walk
    ends: at a node without a successor, or at the loop node where it would
    start to repeat itself after one more turn.
    """
    steps = next_map.select(*group, "node", "next").checkpoint()
    on_loop = _loop_nodes(steps, group).checkpoint()
    lengths = _loop_lengths(steps.join(on_loop, [*group, "node"], "left_semi"), group).checkpoint()
    walks = steps.join(on_loop, [*group, "node"], "left_anti").select(*group, "node", F.col("next").alias("end"), F.lit(1).alias("hops"))
    while True:
        onward = walks.select(*group, F.col("node").alias("end"), F.col("end").alias("end2"), F.col("hops").alias("hops2"))
        walks = (
            walks.join(onward, [*group, "end"], "left")
            .select(*group, "node", F.coalesce("end2", "end").alias("end"), (F.col("hops") + F.coalesce("hops2", F.lit(0))).alias("hops"), F.col("end2").isNotNull().alias("moved"))
            .checkpoint()
        )
        if walks.where("moved").limit(1).count() == 0:
            break
    entered = lengths.select(*group, F.col("node").alias("end"), "loop_len")
    tails = walks.join(entered, [*group, "end"], "left").select(
        *group,
        "node",
        F.when(F.col("loop_len").isNull(), F.col("end")).alias("final_code"),
        (F.col("hops") + F.coalesce("loop_len", F.lit(0))).cast("int").alias("hops"),
        F.col("loop_len").isNotNull().alias("in_cycle"),
    )
    turns = lengths.select(*group, "node", F.lit(None).cast(steps.schema["next"].dataType).alias("final_code"), F.col("loop_len").alias("hops"), F.lit(True).alias("in_cycle"))
    return tails.unionByName(turns)
