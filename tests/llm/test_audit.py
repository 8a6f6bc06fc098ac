"""The filter audit against a version that runs every order over every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tidings.llm.audit import filter_audit

DOCS = "doc_id long, source string, text string, part string, mask int"


def plain_audit(docs, labels):
    rows, parts = [], {source or "" for _, source, _ in docs}
    last = float("inf")
    for i, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and (last if j is None else j) < (last if i is None else i) for j, _, t in docs)}
        marks = [(q, t) for j, q, t in labels if j is not None and j == i]
        rows.append((source or "", {f for f in fails if fails[f]}, any(q == 1 for q, _ in marks), any(t == 1 for _, t in marks)))
    found, shares = {}, {}
    for part in parts:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, own in enumerate(order, 1):
                gone = [r for r in left if own in r[1]]
                left = [r for r in left if own not in r[1]]
                failing = [r for r in rows if r[0] == part and own in r[1]]
                shares[part, own] = shares.get((part, own), 0) + len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {own} for r in failing),
                    sum(r[2] for r in gone), sum(r[3] for r in gone))
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_equals_every_order(spark, tmp_path):
    rng = random.Random(4)
    words = ["one", "two", "Three", "FOUR", "é", "5%", "six|", " seven"] + [f"w{i}" for i in range(60)]
    docs = []
    for i in range(90):
        few = rng.random() < 0.3
        text = rng.choice([" ", "\n", "  "]).join(rng.choices(words[:8] if few else words[rng.choice([0, 5, 8]):], k=rng.choice([0, 3, 49, 50, 51, 80])))
        docs.append((rng.choice([i, i, None, 7]), rng.choice(["a", "b", "", None]), text))
    docs += [(1000 + i, "a", docs[i % 5][2]) for i in range(40)] + [(2000, "c", None), (2001, "c", "x " * 200_000)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(70)] + [(None, 1, 1), (7, 1, 0), (7, 0, 1)]
    spark.createDataFrame([(*d, "other", 3) for d in docs], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit(spark, str(tmp_path)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(docs, labels)
    assert len(got) == 4 * 120 * 5


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_audit(spark, str(tmp_path)).collect() == []
