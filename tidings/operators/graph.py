"""Graph operators over edge frames: connected components and multi-source
nearest-neighbour search.

Both iterate joins and aggregations in a loop on Spark's driver, one shuffle round
per step, and cut the lineage every round with a reliable checkpoint in the
session's checkpoint folder, so a lost executor recomputes one round, not
the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.tables import shared_dir


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; only when none is configured,
    fall back to a folder under the shared work location."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/tidings-checkpoints")


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every distinct edge, self-loops dropped."""
    e = edges.where(F.col(src) != F.col(dst)).select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()
    return e.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        e.select(F.col("b").alias("src"), F.col("a").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node of its
    connected component.

    Each round, a node takes the smallest label around it and passes it on to
    the node that its old label names, so that whole groups move at once;
    then every node takes its label's label.  The loop ends when a round
    changes no label, after a number of rounds that grows with the logarithm
    of the longest path.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = undirected(edges).checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        around = (both.join(labels, both["src"] == labels["node"])
                  .select(both["dst"].alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old")))
        seen = (labels.select("node", "label", F.col("label").alias("_old")).unionByName(around)
                .groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old")))
        passed = seen.where(F.col("label") < F.col("_old")).select(
            F.col("_old").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old"))
        hooked = seen.unionByName(passed).groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        via = hooked.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        new = (hooked.join(via, hooked["label"] == via["_via"], "left")
               .select("node", F.least("label", "_via_label").alias("label"), "_old")).checkpoint()
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def nearest_sources(nodes: DataFrame, edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """For every node within ``max_hops`` of a source node: the nearest source
    (ties by smallest id) and its distance.  Sources themselves get hop 0.

    Breadth-first from all sources at once: a node first reached at hop h
    takes the smallest source id among its neighbours reached at hop h - 1,
    which is the smallest among its nearest sources.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = undirected(edges).checkpoint()
    reached = sources.select(F.col("node"), F.col("node").alias("source"), F.lit(0).alias("hops")).distinct().checkpoint()
    frontier = reached
    for h in range(1, max_hops + 1):
        cand = (frontier.join(both, frontier["node"] == both["src"])
                .select(both["dst"].alias("node"), frontier["source"]))
        fresh = (cand.join(reached.select("node"), "node", "left_anti")
                 .groupBy("node").agg(F.min("source").alias("source"))
                 .withColumn("hops", F.lit(h))).checkpoint()
        if not fresh.limit(1).count():
            break
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh
    return reached


def nearest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """``node, source, hops, path, weights`` for every node that ``links`` (``src, dst, weight``) join to a source node.

    ``links`` count in both directions.  The path leads from the node over the
    fewest links to its nearest source, the smallest of several.  Of several
    such paths it is the one that is smaller where they first differ.
    ``weights`` has the weight of each of its links.  Sources have no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")).checkpoint()
    frontier = sources.select("node", F.col("node").alias("source"), F.array("node").alias("path"),
                              F.array().cast("array<bigint>").alias("weights")).distinct().checkpoint()
    reached, found = frontier.select("node"), frontier.where("false")
    while not frontier.isEmpty():
        steps = frontier.join(both, frontier["node"] == both["src"]).select(
            F.col("dst").alias("_to"), F.struct("source", F.col("node").alias("via")).alias("_order"), "source", "path", "weights", "weight")
        frontier = (steps.join(reached, steps["_to"] == reached["node"], "left_anti").groupBy("_to")
                    .agg(F.min_by(F.struct("source", "path", "weights", "weight"), "_order").alias("best"))
                    .select(F.col("_to").alias("node"), "best.source", F.concat(F.array("_to"), "best.path").alias("path"),
                            F.concat(F.array("best.weight"), "best.weights").alias("weights"))).checkpoint()
        reached, found = reached.unionByName(frontier.select("node")), found.unionByName(frontier)
    return found.select("node", "source", F.size("weights").alias("hops"), "path", "weights")


def spread_scores(own: DataFrame, links: DataFrame, damping: float = 0.5, tolerance: float = 1e-10) -> DataFrame:
    """``node, own, score``: each node's ``own`` value mixed with the scores around it.

    ``score`` is ``1 - damping`` times ``own`` plus ``damping`` times the mean
    score of linked nodes, weighted by ``links`` (``src, dst, weight``, both
    directions).  A node without links keeps its own value.  Scores are
    computed again from each other until they are within ``tolerance`` of the
    only solution, which each round brings nearer by ``damping`` at least.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    ensure_checkpoint_dir(own.sparkSession)
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    totals = both.groupBy("src").agg(F.sum("weight").alias("_total"))
    shares = both.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("_total")).alias("_share")).checkpoint()
    scores = own.select("node", "own", F.col("own").alias("score"), F.col("own").alias("_last")).checkpoint()
    while True:
        for _ in range(4):  # rounds between two looks at what has changed
            around = (shares.join(scores.select(F.col("node").alias("dst"), "score"), "dst")
                      .groupBy(F.col("src").alias("node")).agg(F.sum(F.col("_share") * F.col("score")).alias("_around")))
            scores = scores.join(around, "node", "left").select("node", "own", F.coalesce(
                (1 - damping) * F.col("own") + damping * F.col("_around"), F.col("own")).alias("score"), F.col("score").alias("_last"))
        scores = scores.checkpoint()
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("_last")))).first()[0] or 0.0
        if change * damping / (1 - damping) <= tolerance:
            return scores.select("node", "own", "score")
