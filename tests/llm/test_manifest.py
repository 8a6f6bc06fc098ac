"""The hash tree over a table, against a plain version that keeps whole levels."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidings.llm.manifest import folded_root, manifest, proof_digest, row_digest

SCHEMA = "doc_id long, source string, text string, leaf string, row int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_row(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root of ``leaves`` and, for each, the digests beside its path."""
    nodes, beside, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            first = node - node % 16
            beside[i] += [n for k, n in enumerate(nodes[first:first + 16], first) if k != node]
            at[i] = node // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def plain_manifest(rows):
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_row(row[:3])))
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for _, _, leaf in sorted(parts[name])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return sorted((leaf, trees[name][0], root, digest("".join(beside + above[i])))
                  for i, name in enumerate(names) for (_, _, leaf), beside in zip(sorted(parts[name]), trees[name][1]))


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_plain_version(spark, levels):
    rng = random.Random(3)
    rows = [(i * 3, "big", f"text {i}") for i in range(4500)] + [(rng.randrange(1 << 60), f"s{i % 19}", "é" * i) for i in range(100)]
    rows += [(None, None, None), (None, None, ""), (7, None, "x"), (7, "", "x"), (7, "", "x"), (8, "one", "long " * 100_000)]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(6)
    got = manifest(docs, row_digest("doc_id", "source", "text"), levels=levels).select(
        "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof"), folded_root(F.col("leaf"), F.col("proof")).alias("folded"))
    got = [tuple(r) for r in got.collect()]
    assert sorted(r[:4] for r in got) == plain_manifest(rows)
    assert all(r[4] == r[2] for r in got)


def test_a_changed_row_fails(spark):
    rows = [(i, f"s{i % 2}", f"Text {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    now = row_digest("doc_id", "source", F.when(F.col("doc_id") % 5 == 0, "changed").otherwise(F.col("text")))
    found = manifest(docs.withColumn("now", now), row_digest("doc_id", "source", "text"), also=["now"])
    wrong = found.where(folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert sorted(r["doc_id"] for r in wrong.collect()) == list(range(0, 40, 5))


def test_few_rows(spark):
    one = spark.createDataFrame([(1, "s", "x")], "doc_id long, source string, text string")
    row = manifest(one, row_digest("text")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:x") and row["proof"] == []
    assert manifest(one.where("doc_id > 1"), row_digest("text")).collect() == []
