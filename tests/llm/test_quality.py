"""The quality classifier on held-out texts, and its compiled rules against plain ones."""

from __future__ import annotations

import math
import random
import zlib

import pytest

from tidings.llm.quality import document_quality, fit_rules, labelled_statistics, quality_score


def text_of(rng, good):
    words = ["".join(rng.choices("abcdeiou", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
    if good:
        return " ".join(words) + "."
    return rng.choice([" ### ".join(words), " ".join(words).upper(), " ".join(words[:3] * 20)])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A made-up table in which bad texts are shouted, repeated or full of symbols."""
    rng, path = random.Random(6), str(tmp_path_factory.mktemp("quality"))
    labels = [(i, int(rng.random() < 0.7)) for i in range(500)]
    docs = [(i, text_of(rng, good)) for i, good in labels] + [(None, "no id"), (900, None), (901, ""), (902, "### " * 100_000)]
    spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, symbols double").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*labels, (None, 1), (3, None), (901, 5)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_held_out_texts(spark, root):
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").where("quality in (0, 1)").collect()}
    got = document_quality(spark, root).collect()
    assert len(got) == 504 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    assert all(r["held_out"] == (r["doc_id"] is None or zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got)
    held = [r["predicted"] == truth[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(held) > 100 and sum(held) / len(held) > 0.95
    assert next(r for r in got if r["doc_id"] == 902)["predicted"] == 0


def test_rules_add_up(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    table = labelled_statistics(docs, labels)
    model = fit_rules(table)
    assert model.rules and all(len(rule.bounds) <= 3 for rule in model.rules)
    for row in table.withColumn("score", quality_score(model)).limit(50).collect():
        odds = model.intercept + sum(rule.weight for rule in model.rules if all(
            (row[name] > threshold) == above for name, above, threshold in rule.bounds))
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-odds)))


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    good = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for labels, expected in ((none, 0.5), (good, 1.0)):
        table = labelled_statistics(docs, labels)
        model = fit_rules(table)
        assert docs.select(quality_score(model)).first()[0] == pytest.approx(expected)
