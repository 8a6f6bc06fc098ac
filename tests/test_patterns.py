"""Similar names, bursts, sequences, spans, relation paths and spread scores, against plain versions."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidings.operators.graph import nearest_paths, spread_scores
from tidings.operators.spelling import near_texts
from tidings.plans import estimates, listings, patterns, relations
from tidings.plans.landing import archived_events, landed_all_days


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("most", [1, 2])
def test_texts_a_few_edits_apart(spark, most):
    rng = random.Random(3)
    texts = {"".join(rng.choices("甲乙c", k=rng.randrange(7))) for _ in range(120)} | {"𠮷甲乙", "甲𠮷乙", ""}
    left, right = sorted(texts)[::2], sorted(texts)[1::2]
    frame = lambda rows: spark.createDataFrame([(t,) for t in [*rows, None]], "text string")
    got = {tuple(r) for r in near_texts(frame(left), frame(right), most).collect()}
    assert got == {(a, b, distance(a, b)) for a in left for b in right if distance(a, b) <= most}


def test_misspelled_names(spark, folder):
    norm = lambda name: (name or "").strip(" \u3000").translate(str.maketrans("()", "（）"))
    events = Counter(r[0] for r in archived_events(spark, folder).select("event_subject").collect())
    listed = [r[0] for r in listings.directory(spark, folder).collect() if norm(r[0])]
    expected = {}
    for name in events:
        if norm(name):
            near = defaultdict(list)
            for other in listed:
                if abs(len(norm(other)) - len(norm(name))) <= 2:
                    near[distance(norm(name), norm(other))].append(other)
            if near and 0 < min(near) <= 2:
                expected[name] = (min(near), sorted(near[min(near)]), events[name])
    got = {r[0]: tuple(r[1:]) for r in listings.misspelled_company_names(spark, folder).collect()}
    assert got == expected


def test_bursts(spark, folder):
    rows = archived_events(spark, folder).select("subject_id", "dt").collect()
    days, lines = sorted({r.dt for r in rows}), Counter((r.subject_id, r.dt) for r in rows if r.subject_id)
    expected = set()
    for company in {c for c, _ in lines}:
        counts, run = [lines[company, day] for day in days], []
        for i in range(10, len(days) + 1):
            before = sorted(counts[i - 10:i])
            usual = (before[4] + before[5]) / 2
            if i < len(days) and counts[i] >= 3 and counts[i] >= 2 * usual:
                run.append((days[i], counts[i], usual))
            elif run:
                expected.add((company, run[0][0], run[-1][0], sum(n for _, n, _ in run), run[0][2]))
                run = []
    events = archived_events(spark, folder)
    got = {(r.subject_id, r.from_dt, r.to_dt, r.lines, r.usual) for r in patterns.bursts(events, events, 3, 2).collect()}
    assert got == expected


def test_a_planted_burst_and_steady_news(spark):
    """Made-up counts: one company has news every day, the other all at once."""
    days = [f"202403{day:02}" for day in range(1, 21)]
    rows = [("steady", day) for day in days for _ in range(6)] + [("sudden", day) for day in days[12:14] for _ in range(7)]
    events = spark.createDataFrame(rows, "subject_id string, dt string")
    assert [tuple(r[c] for c in ("subject_id", "from_dt", "to_dt", "lines", "usual")) for r in patterns.bursts(events, events).collect()] == [
        ("sudden", "20240313", "20240314", 14, 0.0)]


def test_sequences_of_event_types(spark, folder):
    rows = archived_events(spark, folder).select("subject_id", "event_type", "dt").distinct().collect()
    days = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r.subject_id and r.event_type is not None:
            days[r.subject_id][r.dt].add(r.event_type)
    counts = Counter()
    for own in days.values():
        for length in (2, 3):
            counts.update({types for chosen in itertools.combinations(sorted(own), length) if len(own) < 13
                           for types in itertools.product(*[own[day] for day in chosen])})
    busy = {company for company, own in days.items() if len(own) >= 13}
    events = archived_events(spark, folder).where(~F.coalesce(F.col("subject_id").isin(list(busy)), F.lit(False)) if busy else F.lit(True))
    total = len(days) - len(busy)
    got = {tuple(r.event_types): (r.companies, r.share) for r in patterns.type_sequences(events, 0.02).collect()}
    assert {k: v for k, v in got.items() if len(k) < 4} == {k: (n, n / total) for k, n in counts.items() if n >= 0.02 * total}
    assert all(got[k[:-1]][0] >= v[0] for k, v in got.items() if len(k) > 2)


def test_companies_of_any_span(spark, root, scratch):
    events, path = landed_all_days(spark, root), os.path.join(scratch, "day-sketches")
    days = sorted(r[0] for r in events.select("dt").distinct().collect())
    estimates.store_day_sketches(events.where(F.col("dt") < days[-2]), path)
    sketches = estimates.store_day_sketches(events.where(F.col("dt") >= days[-2]), path)
    seen = defaultdict(set)
    for r in events.select("dt", "subject_id").distinct().collect():
        seen[r.dt] |= {r.subject_id} - {None, ""}
    got = {(r.from_dt, r.to_dt): r.subjects_est for r in estimates.span_estimates(sketches).collect()}
    assert len(got) == len(days) * (len(days) + 1) // 2
    for (first, last), estimate in got.items():
        exact = len(set().union(*[seen[d] for d in days if first <= d <= last]))
        assert estimate == pytest.approx(exact, rel=0.05)


def test_paths_to_the_nearest_listed_company(spark, folder):
    events = archived_events(spark, folder)
    links = {(r.src, r.dst): r.weight for r in relations.weighted_links(events).collect()}
    around = defaultdict(set)
    for a, b in links:
        around[a].add(b), around[b].add(a)
    level = {r[0]: (r[0],) for r in relations.listed_nodes(events, listings.directory(spark, folder)).collect()}
    paths = dict(level)
    while level:
        found = defaultdict(list)
        for node, path in level.items():
            for other in around[node] - paths.keys():
                found[other].append((other, *path))
        level = {node: min(options, key=lambda p: (p[-1], p)) for node, options in found.items()}
        paths |= level
    got = {r.company_id: r for r in relations.listed_relation_path(spark, folder).collect()}
    assert {c: tuple(r.path) for c, r in got.items()} == {c: p for c, p in paths.items() if len(p) > 1}
    for r in got.values():
        assert r.link_lines == [links[min(p), max(p)] for p in itertools.pairwise(r.path)]
        assert (r.hops, r.listed_id) == (len(r.path) - 1, r.path[-1])


def test_ties_between_paths(spark):
    links = spark.createDataFrame([("a", "m", 1), ("m", "z", 2), ("a", "n", 3), ("n", "z", 4), ("q", "r", 5)], "src string, dst string, weight long")
    got = nearest_paths(links, spark.createDataFrame([("z",)], "node string")).collect()
    assert {r.node: (r.path, r.weights) for r in got} == {"m": (["m", "z"], [2]), "n": (["n", "z"], [4]), "a": (["a", "m", "z"], [1, 2])}


@pytest.mark.parametrize("damping", [0.0, 0.5, 0.8])
def test_scores_spread_over_links(spark, damping):
    rng = random.Random(2)
    own = {i: rng.uniform(-1, 1) for i in range(12)}
    links = {(a, b): rng.randrange(1, 9) for a, b in itertools.combinations(range(11), 2) if rng.random() < 0.3}
    scores = dict(own)
    for _ in range(400):
        last = dict(scores)
        for i in own:
            near = [(last[a + b - i], w) for (a, b), w in links.items() if i in (a, b)]
            if near:
                scores[i] = (1 - damping) * own[i] + damping * sum(s * w for s, w in near) / sum(w for _, w in near)
    got = spread_scores(spark.createDataFrame([*own.items()], "node long, own double"),
                        spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "src long, dst long, weight long"), damping).collect()
    assert {r.node: r.score for r in got} == pytest.approx(scores, abs=1e-9)
