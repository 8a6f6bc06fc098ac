"""Nearest neighbours by inner product."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm.neighbours import embedding_neighbours, fit_tree, leaves_of, nearest


def brute(rows, queries, k):
    """For each query row, the ids and scores of its k nearest other rows."""
    vectors, ids = np.array([v for _, v in rows], float), np.array([i for i, _ in rows])
    found = {}
    for at in queries:
        scores = (vectors * vectors[at]).sum(axis=1)
        order = [b for b in np.lexsort((ids, -scores)) if b != at][:k]
        found[ids[at]] = [(ids[b], scores[b]) for b in order]
    return found


def test_recall_and_order(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(40, 12))
    rows = [(i, [float(x) for x in np.float32(centers[i % 40] + rng.normal(size=12) * 0.4)]) for i in range(4000)]
    rows += [(10_000 + i, rows[7][1]) for i in range(60)]  # copies of one vector
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("leaf", F.lit("clash"))
    got = nearest(df, F.col("vec_id") % 50 == 0).toPandas()
    true = brute(rows, [a for a, (i, _) in enumerate(rows) if i % 50 == 0], 20)
    assert (got.groupby("query_id").size() == 20).all() and set(got["query_id"]) == set(true)
    shared = 0
    for query, own in got.sort_values("rank").groupby("query_id"):
        assert list(own["rank"]) == list(range(1, 21)) and query not in set(own["vec_id"]) - {10_000, 10_050}
        pairs = list(zip(-own["score"], own["vec_id"]))
        assert pairs == sorted(pairs)
        shared += len(set(own["vec_id"]) & {i for i, _ in true[query]})
    assert shared / got.shape[0] >= 0.93


def test_outliers_beside_tight_groups(spark):
    centers = np.eye(6) * 10
    rows = [(i + 1000, [float(x) for x in centers[i % 6]]) for i in range(3000)]
    rows += [(i, [float(x) for x in -50.0 * np.eye(6)[i]]) for i in range(6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(df, (F.col("vec_id") < 6) | (F.col("vec_id") % 100 == 0)).groupBy("query_id").count().collect()
    assert len(got) == 36 and all(r["count"] == 20 for r in got)


def test_odd_vectors(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (1, [2.0, 1.0]), (2, [2.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (40, [0.0, 0.0]), (8, [1.0]), (9, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in embedding_neighbours(spark, str(tmp_path)).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 20, 0.5), (20, 1, 1, 1.5), (20, 2, 2, 1.5), (20, 3, 0, 0.5)]


@pytest.mark.parametrize("rows", [[], [(20, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, None)]])
def test_nothing_to_find(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_neighbours(spark, str(tmp_path)).collect() == []


def test_equal_vectors_stay_in_one_leaf():
    sample = np.concatenate([np.ones((500, 3)), np.random.default_rng(1).normal(size=(500, 3))])
    tree = fit_tree(sample)
    assert len(set(leaves_of(tree, sample[:500]))) == 1 and len(set(leaves_of(tree, sample))) > 3
