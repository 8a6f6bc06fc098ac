"""Placement on weighted shards."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from tidings.llm.sharding import Shard, document_shards, even_tree, grow, place


def placed(spark, keys, tree):
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    return {r["key"]: r["shard"] for r in df.select("key", place(F.col("key"), tree).alias("shard")).collect()}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = [None, *range(-500, 4500)]
    tree = even_tree(24)
    before, after = placed(spark, keys, tree), placed(spark, keys, grow(tree))
    moved = {k for k in keys if before[k] != after[k]}
    assert set(before.values()) == set(range(24))
    assert {after[k] for k in moved} == {24}
    assert 100 < len(moved) < 320


def test_changed_weights_move_rows_only_through_their_subtree(spark):
    tree = [Shard(0, 0, 0), Shard(0, 0, 1), Shard(0, 1, 2), Shard(1, 2, 3), Shard(1, 3, 4)]
    heavier = [s._replace(weight=3.0) if s.shard == 3 else s for s in tree]
    keys = range(3000)
    before, after = placed(spark, keys, tree), placed(spark, keys, heavier)
    assert all(after[k] in (3, 4) for k in keys if before[k] != after[k])
    assert sum(s == 3 for s in after.values()) > sum(s == 3 for s in before.values())


def test_weights_decide_shares_and_zero_takes_nothing(spark):
    shares = placed(spark, range(6000), [Shard(0, 0, 0, 3.0), Shard(0, 1, 1, 1.0), Shard(1, 2, 2, 0.0)]).values()
    assert set(shares) == {0, 1}
    assert 0.71 < sum(s == 0 for s in shares) / 6000 < 0.79


def test_document_shards_on_odd_rows(spark, tmp_path):
    rows = [(1, "ab", "x"), (1, "ab", "x"), (None, "ü", "y"), (2, None, "z"), (3, "", None), (4, "w " * 50_000, "z")]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shards(spark, str(tmp_path), 3).collect()
    assert sorted((r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_shards(spark, str(tmp_path)).collect() == []
