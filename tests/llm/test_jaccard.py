"""The n-gram similarity join, against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidings.llm import jaccard
from tidings.llm.jaccard import document_components, one_of_each, similar_documents


def sets_of(rows, words):
    found = []
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set())
    return found


def groups_of(rows, words, percent):
    """The number of each row's component, by comparing every two rows."""
    sets, group = sets_of(rows, words), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    return group


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of many lengths with copies that differ a little, a lot or not at all."""
    rng = random.Random(11)
    found = []
    for length in [1, 2, 3, 4, 5, 7, 9, 12, 20, 35, 60, 110, 260, 700] * 2:
        base = [f"w{rng.randrange(400)}" for _ in range(length)]
        found += [edited(rng, base, rng.choice([0, 0, 1, 1, 2, length // 40, length // 25, length // 12])) for _ in range(7)]
        found.append(" ".join(base + [f"w{rng.randrange(400)}" for _ in range(length // 7)]).upper())
    rng.shuffle(found)
    ids = rng.sample(range(10**9), len(found))
    return [*zip(ids, found), (5, None), (6, ""), (7, " \n"), (ids[0], found[0]), (ids[1], "one id with another text"), (None, found[2]), (None, found[3])]


@pytest.mark.parametrize("words, percent, part", [(4, 85, 500), (5, 80, 2)])
def test_components_equal_those_of_all_pairs(spark, rows, words, percent, part, monkeypatch):
    monkeypatch.setattr(jaccard, "PART_SETS", part)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("clash")).repartition(6)
    got = similar_documents(df, words, percent).select("doc_id", "n_shingles", "component_id").collect()
    groups, sets = groups_of(rows, words, percent), sets_of(rows, words)
    least = {g: min((i for (i, _), h in zip(rows, groups) if h == g and i is not None), default=None) for g in groups}
    expected = [(i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, groups)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert len(set(groups)) < len(rows) - 60


def test_texts_with_a_common_passage_form_no_family(spark):
    """Made-up texts that quote one passage, and two that are similar as well."""
    rng = random.Random(5)
    passage = " ".join(f"quoted{k}" for k in range(30))
    own = [[f"w{rng.randrange(10**6)}" for _ in range(170)] for _ in range(300)]
    rows = [(i, f"{passage} {' '.join(words)}") for i, words in enumerate([*own, own[7][:-3]])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    partners = jaccard._first_partners(jaccard.sketched(df, 4, 85)).collect()
    assert 1 <= len({p.set_id for p in partners}) <= 10
    linked = {r.doc_id: r.component_id for r in similar_documents(df, 4, 85).collect()}
    assert linked == {i: 7 if i == 300 else i for i in range(301)}


def test_one_of_each_group_stays(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("group", F.lit("kept"))
    got = [(r["doc_id"], r["text"]) for r in one_of_each(df, 5, 80).collect()]
    groups, sets = groups_of(rows, 5, 80), sets_of(rows, 5)
    best = {}
    for row, group in zip(rows, groups):
        best[group] = min(best.get(group, row), row, key=lambda r: (r[0] is None, r[0] or 0))
    assert len(got) == len(set(groups))
    assert {i for i, _ in got} == {best[g][0] for g in groups}
    assert {5, 6, 7} <= {i for i, _ in got} and sum(not s for s in sets) == 3


def test_no_documents_and_too_low_a_similarity(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_components(spark, str(tmp_path)).collect() == [] and one_of_each(empty).collect() == []
    with pytest.raises(ValueError):
        similar_documents(empty, percent=60)
