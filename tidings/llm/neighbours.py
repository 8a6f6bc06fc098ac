"""Nearest neighbours by largest inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into one of
its leaves.  A query walks the tree best bin first: a priority queue holds the
open branches by how near their vectors are likely to come, and the walk ends
after a number of leaves, but not before these hold enough vectors.  That
number is widened, on queries from the sample, until the share of true
neighbours found reaches the target.  Leaves and queries meet in groups of
bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.stored import stored
from tidings.sources.tables import read_table

#: Vectors that the tree is fitted on, and those among them that calibrate the walk.
SAMPLE = 20_000
CALIBRATION = 400
BRANCHES = 8
#: Branches with no more sampled vectors than this are leaves.
LEAF_SAMPLE = 128
RECALL = 0.97
#: Vectors, and queries, that meet in one group.
PART = 8192


class Tree(NamedTuple):
    """``children[node]`` are node numbers, none for a leaf; ``spread`` is the mean distance from the center."""

    centers: np.ndarray
    spread: np.ndarray
    children: list[np.ndarray]


def _clusters(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The number of each vector's cluster after a few rounds of k-means."""
    centers = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(8):
        own = np.argmin((centers ** 2).sum(axis=1) - 2 * vectors @ centers.T, axis=1)
        for k in np.unique(own):
            centers[k] = vectors[own == k].mean(axis=0)
    return own


def fit_tree(sample: np.ndarray) -> Tree:
    """A tree over the vectors in ``sample``; equal vectors stay in one leaf."""
    rng = np.random.default_rng(7)
    tree = Tree([], [], [])
    open_ = [np.arange(len(sample))]
    for members in open_:
        vectors = sample[members]
        center = vectors.mean(axis=0) if len(members) else np.zeros(sample.shape[1])
        tree.centers.append(center)
        tree.spread.append(np.linalg.norm(vectors - center, axis=1).mean() if len(members) else 0.0)
        own = _clusters(vectors, rng) if len(members) > LEAF_SAMPLE else np.zeros(len(members), int)
        parts = [members[own == k] for k in np.unique(own)]
        tree.children.append(np.arange(len(open_), len(open_) + len(parts)) if len(parts) > 1 else np.zeros(0, int))
        if len(parts) > 1:
            open_ += parts
    return Tree(np.array(tree.centers), np.array(tree.spread), tree.children)


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector: on every level the branch with the nearest center."""
    found = np.zeros(len(vectors), int)
    for node, children in enumerate(tree.children):
        here = np.flatnonzero(found == node) if len(children) else ()
        if len(here):
            centers = tree.centers[children]
            found[here] = children[np.argmin((centers ** 2).sum(axis=1) - 2 * vectors[here] @ centers.T, axis=1)]
    return found


def best_bins(tree: Tree, query: np.ndarray, visits: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
    """The first ``visits`` leaves of a best-bin-first walk for ``query``.

    With ``held``, the number of vectors in each node's leaf, more leaves
    follow until they hold ``least`` vectors together or none is left.
    """
    promise = tree.centers @ query + 0.3 * np.linalg.norm(query) * tree.spread
    queue, found, seen = [(0.0, 0)], [], 0
    while queue and (len(found) < visits or held is not None and seen < least):
        _, node = heapq.heappop(queue)
        if not len(tree.children[node]):
            found.append(node)
            seen += held[node] if held is not None else 0
        for child in tree.children[node]:
            heapq.heappush(queue, (-promise[child], int(child)))
    return found


def calibrated_visits(tree: Tree, sample: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many leaves to visit so that sampled queries find ``recall`` of their ``k`` nearest in the sample."""
    leaves = leaves_of(tree, sample)
    count = sum(not len(c) for c in tree.children)
    needed = []
    for i in range(min(CALIBRATION, len(sample))):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        nearest = np.argsort(-scores)[:min(k, len(sample) - 1)]
        order = {leaf: n + 1 for n, leaf in enumerate(best_bins(tree, sample[i], count))}
        needed += [order[leaf] for leaf in leaves[nearest]]
    return int(np.ceil(np.quantile(needed, recall, method="higher"))) if needed else 1


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query among ``vectors`` (``vec_id, embedding``) its ``k`` nearest other rows.

    ``score`` is the inner product in double precision; the largest is
    nearest, and the smaller ``vec_id`` among equals.  Vectors that are null,
    zero or hold null or non-finite components take no part, nor do those
    whose length is not the commonest.  Of rows with equal vectors only the
    ``k + 1`` smallest ids can be among the nearest, so the others are not
    compared.  Each row is a query or candidate of its own, even if a
    ``vec_id`` repeats.
    """
    usable = stored(vectors.where(_usable(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("vector") == (lengths["length"] if lengths else 0))
    drawn = usable.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = np.stack(drawn) if len(drawn) else np.zeros((0, 1))
    tree = fit_tree(sample)
    visits = calibrated_visits(tree, sample, k, recall)

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=leaves_of(tree, np.stack(batch["vector"])))

    sampled = leaves_of(tree, sample)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bins = [best_bins(tree, query, visits, held, k + 1) for query in batch["vector"]]
                # The k-th sampled vector in these leaves, the query itself aside: what is farther is not needed.
                known = [np.sort(sample[np.isin(sampled, own)] @ query) for own, query in zip(bins, batch["vector"])]
                least = [scores[-k - 1] if len(scores) > k else -np.inf for scores in known]
                yield batch.assign(least=least, leaf=bins).explode("leaf").astype({"leaf": "int64"})

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            stacked = np.stack(candidates["vector"])
            rows, ids = candidates["row"].to_numpy(), candidates["vec_id"].to_numpy()
            for query in queries.itertuples():
                rough = stacked @ query.vector
                rough[rows == query.row] = -np.inf
                limit = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero(rough >= max(limit, query.least) - 1e-9 * np.abs(query.vector).sum() * np.abs(stacked).max())
                near = near[rows[near] != query.row]
                # Summed the same way for every pair, so that equal vectors have equal scores.
                exact = (stacked[near] * query.vector).sum(axis=1)
                best = np.lexsort((rows[near], ids[near], -exact))[:k]
                found.append(pd.DataFrame({"query": query.row, "query_id": query.vec_id, "row": rows[near][best],
                                           "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("query", "query_id", "row", "vec_id", "score")})

    columns = "row long, vec_id long, vector array<double>"
    copies = Window.partitionBy("vector").orderBy("vec_id", "row")
    distinct = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    leaves = stored(distinct.select("row", "vec_id", "vector").mapInPandas(put, f"{columns}, leaf long"), "leaves")
    held = np.zeros(len(tree.children), int)
    for leaf, rows in leaves.groupBy("leaf").count().collect():
        held[leaf] = rows
    queries = usable.where("is_query").select("row", "vec_id", "vector")
    query_parts = -(-queries.count() // PART) or 1
    # One row for each leaf of the tree.
    sizes = F.broadcast(leaves.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts")))
    group = ["leaf", "part", "query_part"]
    right = (leaves.join(sizes, "leaf").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
             .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))).drop("parts"))
    left = (queries.mapInPandas(walk, f"{columns}, least double, leaf long").join(sizes, "leaf")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("query_part", F.pmod(F.xxhash64("row"), F.lit(query_parts)).cast("int")).drop("parts"))
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(
        compare, "query long, query_id long, row long, vec_id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every vector whose id is divisible by 20, among all other vectors."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
