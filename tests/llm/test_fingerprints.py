"""Document fingerprints."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidings.llm.fingerprints import digest, fingerprint, likeness, nearness

# Made-up words.
WORDS = ["".join(random.Random(i).choices("aeiounrstlkmd", k=2 + i % 7)) for i in range(900)]


def prose(seed, words=300):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def near(a, b):
    return float(nearness([digest(a)], [digest(b)])[0])


def test_edits_are_nearer_than_other_texts():
    for seed in range(60):
        text, other = prose(seed), prose(seed + 1000)
        edited = text[:len(text) * 3 // 4] + other[:len(text) // 4]
        assert near(text, text) == 1
        assert near(text, edited) > near(text, other) + 0.1
        assert near(text, edited) == near(edited, text)


def test_length_and_short_texts():
    text = prose(1)
    assert near(text, text * 9) < near(text, text * 2)
    assert near("", "") == 1 and near("ab", "cd") == 1
    assert near("", text) < 0.2 and near("a short line", "other words here") < 0.3
    assert 0 <= near(text * 400, text) <= 1


def test_columns(spark):
    rows = [(1, "abc " * 50), (2, "abc " * 50), (3, None), (None, ""), (4, "é" * 30_000)]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("fingerprint", F.lit("clash"))
    found = df.withColumn("print", fingerprint(F.col("text")))
    got = {r["doc_id"]: r for r in found.withColumn("near", likeness(F.col("print"), F.lit(digest("abc " * 50))))
           .withColumn("none", likeness(F.col("print"), F.lit(None).cast("string"))).collect()}
    assert got[1]["print"] == got[2]["print"] == digest("abc " * 50) and got[3]["print"] == got[None]["print"]
    assert got[1]["near"] == 1 and got[3]["near"] < 0.3 and got[1]["none"] is None
    assert found.where("false").collect() == []
