"""Language identification by compression."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tidings.llm.languages import document_languages, fit_dictionaries, keep_identified

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["lo", "mi", "ta", "ren", "sha"], "bb": ["kru", "zog", "bak", "dun", "vor"], "cc": ["été", "qui", "eau", "oux", "ille"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = [(i, sentence(rng, lang, rng.randint(4, 120)).upper() if i % 9 == 0 else sentence(rng, lang, rng.randint(4, 120)), lang)
             for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    return found + [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 34 !?", "cc"), (None, "lomita rensha tata", None),
                    (1003, sentence(rng, "bb", 40_000), "bb"), (1004, "x", None), (1004, "x", None)]


def test_held_out_accuracy(spark, rows, tmp_path):
    (spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("found", F.lit(1))
     .write.parquet(f"{tmp_path}/documents.parquet"))
    got = document_languages(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    truth = {i: (text, lang) for i, text, lang in rows}
    held = [r for r in got if r["held_out"]]
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    right = [truth[r["doc_id"]][1] == r["lang_pred"] for r in held if r["doc_id"] < 1000]
    assert len(right) > 100 and sum(right) / len(right) > 0.97
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {1000, 1001, 1002}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_only_certain_texts_are_kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in keep_identified(docs, fit_dictionaries(docs)).collect()}
    assert not kept & {1000, 1001, 1002}
    assert len(kept & set(range(600))) > 590


def test_copies_take_one_place(spark):
    rng = random.Random(8)
    texts = [sentence(rng, "aa", 12) for _ in range(40)]
    rows = [(text, "aa") for text in texts for _ in range(300)]
    learned = fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))["aa"].decode()
    assert all(text in learned for text in texts)


def test_a_shared_header_does_not_fill_the_dictionary(spark):
    rng = random.Random(9)
    header = sentence(rng, "bb", 60)
    rows = [(header + " " + sentence(rng, "aa", 400), "aa") for _ in range(100)] + [("lomita " + "1 " * 5000, "cc")]
    learned = fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    words = learned["aa"].decode().split()
    assert sum(w in header.split() for w in words) < len(words) / 2
    assert "lomita" in learned["cc"].decode()


def test_nothing_learned_and_no_documents(spark, tmp_path):
    spark.createDataFrame([(1, "lo mi", None)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/a/documents.parquet")
    assert [r["lang_pred"] for r in document_languages(spark, f"{tmp_path}/a").collect()] == ["und"]
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/b/documents.parquet")
    assert document_languages(spark, f"{tmp_path}/b").collect() == []
