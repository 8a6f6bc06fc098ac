"""Mixing sources to target weights."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidings.llm.mixing import mix_documents, mix_texts, permuted, source_mix, source_targets


def water_filling(sizes, weights=(5, 2, 1), most=3):
    """Targets by the round-by-round rule: share, stop at the cap, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    open_, left = set(names), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            target |= share
            break
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 10, "c": 1000, None: 50}, {"a": 7}, {"a": 0, "b": 0}, {"a": 1, "b": 3000, "c": 2, "d": 40, "é": 900, "": 5}])
def test_targets_follow_the_round_by_round_rule(spark, sizes):
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(df).collect()}
    assert got == pytest.approx(water_filling(sizes))


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_permutations_reach_every_index_once(spark, count):
    got = [r[0] for r in spark.range(count).select(permuted(F.col("id"), F.lit(count), F.lit(9))).collect()]
    assert sorted(got) == list(range(count))
    assert count < 100 or got != sorted(got)


@pytest.fixture
def documents(spark, tmp_path):
    rows = [(i, "w " * (i % 40), f"s{i % 3}") for i in range(300)]
    rows += [(7, "w " * 7, "s1"), (7, "w " * 7, "s1"), (None, "a b c", None), (900, None, "s2"), (901, "", None),
             (902, "long " * 30_000, "s0"), (903, " \t", "only white space")]
    (spark.createDataFrame(rows, "doc_id long, text string, source string")
     .withColumn("start", F.lit("x")).withColumn("size", F.lit("y")).write.parquet(f"{tmp_path}/documents.parquet"))
    return str(tmp_path), rows


def test_each_source_meets_its_target_and_no_document_is_overused(spark, documents):
    root, rows = documents
    got = source_mix(spark, root).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted(r["size"] for r in got) == sorted(size(t) for _, t, _ in rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    by_source = defaultdict(int)
    for r in got:
        by_source[r["source_size"], r["target"]] += r["taken"]
    assert all(taken == pytest.approx(target, abs=1) for (_, target), taken in by_source.items())
    again = source_mix(spark, root).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_slots_are_filled_once_and_shards_mix_the_sources(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("size"),
                                    F.concat(F.lit("s"), F.col("id") % 2).alias("source"))
    _, taken = mix_documents(docs, ["doc_id"], block_words=8)
    slots = taken.groupBy("shard", "slot").agg(F.sum("words").alias("words"), F.countDistinct("source_no").alias("sources")).toPandas()
    assert slots["words"].max() <= 8 and (slots["sources"] == 1).all()
    assert slots.groupby("shard")["slot"].count().iloc[0] == 4096
    share = taken.where("source_no = 0").groupBy("shard").agg(F.sum("words").alias("w")).join(
        taken.groupBy("shard").agg(F.sum("words").alias("all")), "shard").select(F.col("w") / F.col("all")).toPandas()
    assert share.iloc[:, 0].between(0.66, 0.77).all()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert source_mix(spark, str(tmp_path)).collect() == []


def test_a_very_long_text_is_mixed_whole_words_at_a_time(spark):
    words = [f"w{i}" for i in range(200_000)]
    rows = [(1, "a", " ".join(words), "kept"), (2, "b", "few other words", "kept")]
    got = mix_texts(spark.createDataFrame(rows, "doc_id long, source string, text string, start string")).collect()
    assert {r["start"] for r in got} == {"kept"}
    taken = [w for r in got if r["doc_id"] == 1 for w in r["text"].split()]
    assert len(taken) == 200_003 - 9 and set(taken) <= set(words)
