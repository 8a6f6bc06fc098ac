"""Removal of repeated passages, against a table of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidings.llm.repeats import LAST_ID, cut_repeats, unrepeated_documents, without_repeats


def expected(rows, window):
    """For each row its words and the numbers of those that a smaller id's window covers."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ids = [LAST_ID if i is None else i for i, _ in rows]
    least = {}
    for i, words in zip(ids, texts):
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            least[key] = min(least.get(key, i), i)
    return [(words, {k + n for k in range(len(words) - window + 1) if least[tuple(words[k:k + window])] < i for n in range(window)})
            for i, words in zip(ids, texts)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of about the window's length at all offsets."""
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(30)}" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 57, 90, 400)]
    found = []
    for _ in range(160):
        words = fresh(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            start = rng.randrange(3)
            words += passage[start:len(passage) - rng.randrange(3)] + fresh(rng.randrange(60))
        found.append(rng.choice([" ", "\n", " \t "]).join(words))
    found += ["same " * 300, "same " * 120, "Same " * 120, "é " * 80, "é " * 80]
    ids = rng.sample(range(1000), len(found))
    return [*zip(ids, found), (None, found[0]), (None, " ".join(passages[5])), (2000, None), (2001, ""), (ids[3], found[3]), (ids[3], found[4])]


def test_digests(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in unrepeated_documents(spark, str(tmp_path)).collect()]
    wanted = [(i, len(words), len(gone), hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest())
              for (i, _), (words, gone) in zip(rows, expected(rows, 50))]
    assert sorted(map(str, got)) == sorted(map(str, wanted))
    assert sum(n > 0 for _, _, n, _ in wanted) > 40


@pytest.mark.parametrize("window, block", [(20, 5), (23, 12), (9, 1)])
def test_other_lengths(spark, rows, window, block):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("starts", F.lit("clash"))
    got = [(r["doc_id"], r["unrepeated"]["n_removed"]) for r in without_repeats(df, window, block).collect()]
    assert sorted(map(str, got)) == sorted(str((i, len(gone))) for (i, _), (_, gone) in zip(rows, expected(rows, window)))


def test_documents_keep_their_columns_and_clean_texts(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text"))
    got = [(r["doc_id"], r["text"]) for r in cut_repeats(df).collect()]
    wanted = [(i, text if not gone else " ".join(w for k, w in enumerate(words) if k not in gone))
              for (i, text), (words, gone) in zip(rows, expected(rows, 50)) if len(gone) < len(words) or not words]
    assert sorted(map(str, got)) == sorted(map(str, wanted))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert unrepeated_documents(spark, str(tmp_path)).collect() == []
