"""The chain from documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from tidings.llm.stored import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    """Made-up documents in two made-up languages, with copies, a shared passage and junk."""
    rng = random.Random(8)
    kinds = {"aa": ["lo", "mi", "ta", "ren", "sha"], "bb": ["kru", "zog", "bak", "dun", "vor"]}
    rows = [(i, prose(rng, kinds[lang], 150), lang, f"s{i % 3}") for i, lang in enumerate(["aa", "bb"] * 40)]
    passage = prose(rng, kinds["aa"], 70)
    rows += [(100, rows[0][1], "aa", "s0"), (101, rows[1][1] + " kruzog", "bb", None), (100, rows[0][1], "aa", "s0"),
             (102, prose(rng, kinds["aa"], 90) + " " + passage, "aa", "s1"), (103, prose(rng, kinds["aa"], 90) + " " + passage, "aa", "s1"),
             (104, None, "aa", "s2"), (105, "12 345 !", None, "s2"), (None, prose(rng, kinds["bb"], 60), None, None)]
    docs = spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], SCHEMA)
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        seen.append(docs.collect())
    identified, single, cut, mixed, packed = seen
    assert len(identified) == len(rows) - 2 and not {104, 105} & {r["doc_id"] for r in identified}
    assert len(single) == len(identified) - 3 and not {100, 101} & {r["doc_id"] for r in single}
    assert len(cut) == len(single)
    shorter = {r["doc_id"]: len(r["text"].split()) for r in cut}
    assert shorter[102] == 160 and shorter[103] == 90
    taken, total = (sum(len(r["text"].split()) for r in found) for found in (mixed, cut))
    assert abs(taken - total) <= 4 and {r["text"] for r in cut} & {r["text"] for r in mixed}
    assert all(r["n_chars"] == len(r["text"]) for r in mixed)
    assert sum(r["piece"] == 0 for r in packed) == len(mixed)
    assert len({r["sequence_id"] for r in packed}) <= sum(r["length"] for r in packed) // 1024 + 2


def test_run_without_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
