"""Jobs without a expected-result statement, checked against plain-Python
versions computed on the driver from small tables."""

from __future__ import annotations

import collections
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tidings.plans import estimates, relations
from tidings.plans.listings import directory
from tidings.sources.tables import read_table


def split_csv_line(line: str) -> list[str]:
    """Fields of one line under the export quoting rule, quotes kept."""
    fields, i, n = [], 0, len(line)
    while True:
        start = i
        if i < n and line[i] == '"':
            i += 1
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        i += 2
                        continue
                    i += 1
                    break
                i += 1
            while i < n and line[i] != ",":
                i += 1
        else:
            while i < n and line[i] != ",":
                i += 1
        fields.append(line[start:i])
        if i >= n:
            return fields
        i += 1


def unquote(field: str):
    if field.startswith('"'):
        body, j = [], 1
        while j < len(field):
            if field[j] == '"':
                if j + 1 < len(field) and field[j + 1] == '"':
                    body.append('"')
                    j += 2
                    continue
                j += 1
                break
            body.append(field[j])
            j += 1
        value = "".join(body) + field[j:]
    else:
        value = field
    return value or None


def _files(root):
    rows = duckdb.sql(f"SELECT path, line_no, line FROM '{root}/score_files.parquet' ORDER BY path, line_no").fetchall()
    by_path = collections.defaultdict(list)
    for path, no, line in rows:
        by_path[path].append((no, line[:-1] if line.endswith("\r") else line))
    return by_path


@pytest.fixture(params=["sf0.01", "odd"])
def any_root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_nearest_listed_company_matches_bfs(spark, root):
    events = read_table(spark, root, "announcement_events")
    names = {r.company_name for r in directory(spark, root).collect() if r.company_name is not None}
    rows = [tuple(r) for r in events.select("subject_id", "event_subject", "object_id", "event_object").collect()]
    adj = collections.defaultdict(set)
    listed = set()
    for s, sn, o, on in rows:
        if s not in (None, "") and sn in names:
            listed.add(s)
        if o not in (None, "") and on in names:
            listed.add(o)
        if s not in (None, "") and o not in (None, "") and s != o:
            adj[s].add(o)
            adj[o].add(s)
    best = {v: (0, v) for v in listed}
    frontier = set(listed)
    for hop in range(1, 4):
        nxt = {}
        for u in frontier:
            for v in adj[u]:
                if v not in best:
                    cand = best[u][1]
                    nxt[v] = min(nxt.get(v, cand), cand)
        for v, src in nxt.items():
            best[v] = (hop, src)
        frontier = set(nxt)
    want = {(v, src, hop) for v, (hop, src) in best.items() if hop >= 1}
    got = {tuple(r) for r in relations.associated_listed_company(spark, root).collect()}
    assert got == want


def test_distinct_estimates_within_five_percent(spark, root):
    got = {r.dt: r.subjects_est for r in estimates.approx_daily_distinct_subjects(spark, root).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT dt, count(DISTINCT CASE WHEN s <> '' AND s <> '\\N' THEN s END)
        FROM (SELECT dt, string_split(line, chr(1))[4] AS s FROM '{root}/landed_lines.parquet') GROUP BY dt""").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, root):
    got = {r.event_type: r for r in estimates.approx_group_size_quantiles(spark, root).collect()}
    sizes = collections.defaultdict(list)
    for t, n in duckdb.sql(f"""
        WITH p AS (SELECT dt, nullif(string_split(line, chr(1))[8], '\\N') AS t,
                          nullif(string_split(line, chr(1))[4], '\\N') AS s FROM '{root}/landed_lines.parquet')
        SELECT t, count(*) FROM p WHERE t IS NOT NULL GROUP BY dt, t, s""").fetchall():
        sizes[t].append(n)
    assert set(got) == set(sizes)
    for t, xs in sizes.items():
        xs.sort()
        n = len(xs)
        assert got[t].groups == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            target = math.ceil(q * n)
            ok = [xs[r - 1] for r in range(1, n + 1) if abs(r - target) <= 0.01 * n]
            assert v in ok or v == xs[target - 1]


def test_heavy_subjects(spark, root):
    got = {r.subject_id: r.events_est for r in estimates.heavy_subjects_approx(spark, root).collect()}
    total = duckdb.sql(f"SELECT count(*) FROM '{root}/announcement_events.parquet'").fetchall()[0][0]
    counts = dict(duckdb.sql(f"""SELECT subject_id, count(*) FROM '{root}/announcement_events.parquet'
                                WHERE subject_id IS NOT NULL AND subject_id <> '' GROUP BY 1""").fetchall())
    for s, n in counts.items():
        if n >= 0.01 * total:
            assert s in got and abs(got[s] - n) <= 0.01 * n
        if n < 0.009 * total:
            assert s not in got


def test_review_sample_sizes_and_determinism(spark, root):
    events = read_table(spark, root, "announcement_events")
    a = estimates.review_sample(events, k=5, seed=3)
    b = estimates.review_sample(events, k=5, seed=3)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    sizes = collections.Counter(r.event_type for r in a.collect())
    strata = dict(duckdb.sql(f"SELECT event_type, count(*) FROM '{root}/announcement_events.parquet' GROUP BY 1").fetchall())
    assert sizes == {t: min(5, n) for t, n in strata.items()}
    ids = [r[0] for r in rows_a]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_spread_numbering_matches_window_on_a_hot_company(spark, reuse):

    from tidings.operators.ranking import row_number_by, row_number_spread
    from tidings.plans.companies import is_active, status_order

    rows = spark.range(0, 20000).select(
        F.when(F.col("id") % 5 < 2, F.lit("hot")).when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("c"), (F.col("id") % 300).cast("string"))).alias("company_id"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).when(F.col("id") % 3 == 0, F.lit("存续"))
        .otherwise(F.lit("注销")).alias("status"),
        F.when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("2020-"), F.lpad((F.col("id") % 12 + 1).cast("string"), 2, "0"))).alias("pub_date"),
        F.lpad(F.col("id").cast("string"), 6, "0").alias("score"),
        F.xxhash64("id").alias("payload"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        spread = row_number_spread(rows, "company_id", [is_active(), F.col("pub_date")], status_order()).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    window = row_number_by(rows, ["company_id"], status_order())
    assert collections.Counter(map(tuple, spread)) == collections.Counter(tuple(r) for r in window.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = duckdb.sql(f"SELECT subject_id, object_id FROM '{root}/announcement_events.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pair in rows:
        for v in pair:
            if v not in (None, ""):
                parent.setdefault(v, v)
    for s, o in rows:
        if s not in (None, "") and o not in (None, ""):
            a, b = find(s), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in parent}
    size = collections.Counter(comp.values())
    smallest = {}
    for v, c in comp.items():
        smallest[c] = min(smallest.get(c, v), v)
    want = {(v, smallest[comp[v]], size[comp[v]]) for v in parent}
    got = {tuple(r) for r in relations.company_relation_components(spark, root).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):

    from tidings.operators.graph import connected_components

    n = 300
    ids = spark.range(0, n).select(F.format_string("n%05d", F.col("id")).alias("node"))
    edges = spark.range(0, n - 1).select(F.format_string("n%05d", F.col("id") + 1).alias("src"),
                                         F.format_string("n%05d", F.col("id")).alias("dst"))
    comp = connected_components(ids, edges)
    assert {r.component for r in comp.collect()} == {"n00000"}


def test_nearest_sources_on_a_chain(spark):

    from tidings.operators.graph import nearest_sources

    ids = spark.range(0, 50).select(F.format_string("n%03d", F.col("id")).alias("node"))
    edges = spark.range(0, 49).select(F.format_string("n%03d", F.col("id")).alias("src"),
                                      F.format_string("n%03d", F.col("id") + 1).alias("dst"))
    sources = spark.createDataFrame([("n000",), ("n010",)], "node string")
    got = {(r.node, r.source, r.hops) for r in nearest_sources(ids, edges, sources, 3).collect()}
    want = {("n000", "n000", 0), ("n010", "n010", 0), ("n001", "n000", 1), ("n002", "n000", 2),
            ("n003", "n000", 3), ("n009", "n010", 1), ("n008", "n010", 2), ("n007", "n010", 3),
            ("n011", "n010", 1), ("n012", "n010", 2), ("n013", "n010", 3)}
    assert got == want


def _fold(name: str) -> str:
    """Plain-Python version of the folded matching key."""
    out = []
    for ch in name:
        code = ord(ch)
        if 0xFF01 <= code <= 0xFF5E:
            ch = chr(code - 0xFEE0)
        elif ch == "　":
            ch = " "
        out.append(ch)
    return "".join(c for c in "".join(out) if not c.isspace()).lower()


def test_fuzzy_listing_match_matches_python(spark, any_root):
    from tidings.plans.listings import fuzzy_listing_match

    dir_rows = directory(spark, any_root).collect()
    exact = {r.company_name: sorted(r.tags) for r in dir_rows if r.company_name is not None}
    folded = {}
    for name, tags in exact.items():
        key = _fold(name)
        best, all_tags = folded.get(key, (name, []))
        folded[key] = (min(best, name), all_tags + tags)
    subjects = duckdb.sql(f"""
        SELECT nullif(string_split(line, chr(1))[3], '\\N') AS s, count(*)
        FROM '{any_root}/landed_lines.parquet' GROUP BY 1""").fetchall()
    want = {}
    for s, n in subjects:
        if s is None:
            continue
        if s in exact:
            want[s] = (s, "exact", exact[s], n)
        elif _fold(s) in folded:
            m, tags = folded[_fold(s)]
            want[s] = (m, "folded", sorted(tags), n)
        else:
            want[s] = (None, "none", None, n)
    got = {r.event_subject: (r.matched_name, r.method, r.tags, r.events)
           for r in fuzzy_listing_match(spark, any_root).collect()}
    assert got == want


def test_title_models_report_accuracy_and_cover_their_targets(spark, small_root):
    from tidings.functions.labels import event_polarity
    from tidings.plans.models import classify_polarity, title_type_model

    events, ann = read_table(spark, small_root, "announcement_events"), read_table(spark, small_root, "announcements")
    pol, acc = classify_polarity(events, ann, measure=True)
    assert 0.0 <= acc <= 1.0
    titled = ann.select("announcement_id").distinct()
    unknown = events.where(event_polarity("event_type") == "").join(titled, "announcement_id")
    assert pol.count() == unknown.count()
    assert {r.predicted_polarity for r in pol.collect()} <= {"利好", "利空", "中性"}
    types, none = title_type_model(events, ann)
    assert none is None
    bare = titled.join(events.select("announcement_id").distinct(), "announcement_id", "left_anti")
    assert types.count() == bare.count()


def test_components_on_a_path_whose_ids_run_backwards(spark):
    from tidings.operators.graph import connected_components

    path = [0, *range(600, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in path], "node long")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}


def test_a_market_without_names_is_still_counted(spark):
    from tidings.plans.listings import coverage

    listings = spark.createDataFrame([("a", "X"), ("a", None), ("h", None)], "market string, company_name string")
    events = spark.createDataFrame([("X",), ("X",)], "event_subject string")
    assert {tuple(r) for r in coverage(listings, events).collect()} == {("a", 1, 1, 2), ("h", 0, 0, 0)}


@pytest.mark.parametrize("shuffled", [False, True])
def test_titles_tell_types_only_if_they_are_related(spark, root, shuffled):
    from tidings.plans.models import judge_later_titles, skill

    events, ann = read_table(spark, root, "titled_events"), read_table(spark, root, "titled_announcements")
    if shuffled:
        # Every announcement gets the events of another one.
        ids = sorted(r[0] for r in ann.select("announcement_id").distinct().collect())
        other = spark.createDataFrame(list(zip(ids, ids[97:] + ids[:97])), "announcement_id long, other long")
        events = events.join(other, "announcement_id").drop("announcement_id").withColumnRenamed("other", "announcement_id")
    found = skill(judge_later_titles(events, ann)).first()
    assert (found["correct"] >= 3 * found["fixed"]) is not shuffled


def test_history_uses_the_listings_known_on_each_day(spark):
    from tidings.plans.history import known_tags

    listings = spark.createDataFrame([("a", "X", "20240301"), ("a", "Y", "20240308"), ("h", "X", "20240305"), ("h", None, "20240305")],
                                     "market string, company_name string, dt string")
    names = spark.createDataFrame([(d, n) for d in ("20240229", "20240301", "20240306", "20240309") for n in ("X", "Y")], "dt string, company_name string")
    got = {(r["dt"], r["company_name"]): r["tags"] for r in known_tags(names, listings).collect()}
    assert got == {("20240301", "X"): ["a"], ("20240306", "X"): ["a", "h"], ("20240309", "X"): ["h"], ("20240309", "Y"): ["a"]}


def test_reports_are_delivered_and_logged_again(spark, small_root, scratch):
    from tidings.plans.history import deliver_reports, type_drift
    from tidings.plans.landing import landed_all_days

    lines, out = read_table(spark, small_root, "landed_lines"), os.path.join(scratch, "delivered")
    first = {r["run_date"]: r for r in deliver_reports(lines, out).collect()}
    groups = landed_all_days(spark, small_root).select("dt", "event_type", "subject_id").distinct().groupBy("dt").count().collect()
    assert {d: r["records"] for d, r in first.items()} == {r["dt"]: r["count"] for r in groups}
    assert all(os.path.basename(r["path"]) == d and os.path.isdir(r["path"]) for d, r in first.items())
    day = min(first)
    again = {r["run_date"]: r for r in deliver_reports(lines.where(F.col("dt") == day), out).collect()}
    assert again[day]["written_at"] > first[day]["written_at"]
    assert {d: r for d, r in again.items() if d != day} == {d: r for d, r in first.items() if d != day}
    digests = spark.createDataFrame([("c", "1", "x"), ("c", "1", "y"), ("c", "2", "y"), ("c", "3", "y"), ("d", "1", "x"), ("d", "3", "y"), (None, "1", "x")],
                                    "subject_id string, dt string, subject_type string")
    assert [tuple(r) for r in type_drift(digests, digests).collect()] == [("c", "2", "1", ["x", "y"], ["y"])]
