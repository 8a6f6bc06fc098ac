"""File-level steps of the jobs: CSV in and out, text files, quarantine tables."""

from __future__ import annotations

import collections
import contextlib
import io
import os

import pytest

from tidings.plans.articles import run_clause_split
from tidings.plans.extract import orphans, quarantine_orphans
from tidings.sources.tables import read_table


def test_clause_split_text_job(spark, scratch):
    src = os.path.join(scratch, "article.txt")
    # made-up prose for the test: clauses, an empty line and ASCII punctuation
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("甲，乙。丙：\n\n不分,不分.\n")
    out = os.path.join(scratch, "clauses-out")
    run_clause_split(spark, src, out, files=5)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 5
    lines = []
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    assert collections.Counter(lines) == collections.Counter(["甲", "乙", "丙", "", "", "不分,不分."])


def test_orphan_quarantine_table(spark, root, scratch):
    path = os.path.join(scratch, "orphans")
    events, ann = read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements")
    stored = quarantine_orphans(events, ann, path)
    assert stored.count() == orphans(events, ann).count() > 0


def test_sql_over_frames_with_cte(spark, root):
    from tidings.operators.sqlviews import sql_over_frames

    scores = read_table(spark, root, "company_scores")
    df = sql_over_frames(spark, """
        WITH cr AS (SELECT *, CASE WHEN locate('存续', status) > 0 THEN 2 ELSE 1 END AS flag FROM {scores})
        SELECT flag, count(*) AS n FROM cr WHERE flag >= :least GROUP BY flag""", args={"least": 1}, scores=scores)
    assert sum(r.n for r in df.collect()) == scores.count()
