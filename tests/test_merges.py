"""Keyed tables merged in place: re-merging changes nothing and a restart
resumes where the previous run stopped."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from tidings.operators.merge import KeyedTable
from tidings.plans.announcements import latest_versions
from tidings.plans.companies import RECORD_COLUMNS, current_status
from tidings.plans.upserts import (
    combine_registry_day,
    day_groups,
    merge_increments,
    merge_registry_days,
    merge_status_batch,
    mirror_table,
    pending_days,
    registry_table,
    status_table,
)
from tidings.sources.tables import read_table


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_status_merge_is_idempotent(spark, small_root, scratch):
    scores = read_table(spark, small_root, "company_scores").select(*RECORD_COLUMNS)
    older = F.col("pub_date").isNull() | (F.col("pub_date") < "2020")
    table = status_table(spark, os.path.join(scratch, "status-idem"))
    assert merge_status_batch(table, scores.where(older), "batch-1")
    assert merge_status_batch(table, scores.where(~older), "batch-2")
    before = _rows(table.read())
    assert not merge_status_batch(table, scores.where(~older), "batch-2")
    merge_status_batch(table, scores.where(~older), "batch-2-again")
    assert _rows(table.read()) == before == _rows(current_status(scores))


def test_registry_resumes_and_ignores_a_repeated_day(spark, small_root, scratch):
    lines = read_table(spark, small_root, "landed_lines")
    table = registry_table(spark, os.path.join(scratch, "registry-resume"))
    days = sorted(r[0] for r in lines.select("dt").distinct().collect())
    first = merge_registry_days(table, lines.where(F.col("dt") <= days[2]))
    rest = merge_registry_days(table, lines)
    assert first == days[:3] and rest == days[3:]
    before = _rows(table.read())
    day = days[1]
    table.merge(day_groups(lines.where(F.col("dt") == day).select("line"), day), f"again-{day}", combine_registry_day)
    assert _rows(table.read()) == before
    from tidings.plans.landing import landed_all_days

    want = landed_all_days(spark, small_root).groupBy("event_type", "subject_id").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.countDistinct("dt").cast("int").alias("days"), F.count(F.lit(1)).alias("events"))
    assert before == _rows(want)


def test_mirror_remerge_changes_nothing(spark, small_root, scratch):
    ann = read_table(spark, small_root, "announcements")
    table = mirror_table(spark, os.path.join(scratch, "mirror-idem"))
    merged = merge_increments(table, ann)
    assert merged and merge_increments(table, ann) == []
    before = _rows(table.read())
    rule_day = merged[len(merged) // 2]
    from tidings.operators.merge import keep_greatest
    from tidings.plans.announcements import version_order
    from tidings.plans.extract import ANNOUNCEMENT_COLUMNS

    inc = ann.where(F.date_format(F.col("created_at").cast("date"), "yyyyMMdd") == rule_day)
    table.merge(inc, f"again-{rule_day}", keep_greatest(["announcement_id"], version_order, ANNOUNCEMENT_COLUMNS))
    assert _rows(table.read()) == before == _rows(latest_versions(ann))


def test_catch_up_equals_day_by_day(spark, small_root, scratch):
    lines = read_table(spark, small_root, "landed_lines")
    days = sorted(r[0] for r in lines.select("dt").distinct().collect())
    step = registry_table(spark, os.path.join(scratch, "registry-steps"))
    merge_registry_days(step, lines)
    fast = registry_table(spark, os.path.join(scratch, "registry-catch-up"))
    merge_registry_days(fast, lines.where(F.col("dt") <= days[4]))
    assert merge_registry_days(fast, lines, catch_up=True) == days[5:]
    assert merge_registry_days(fast, lines, catch_up=True) == []
    assert _rows(fast.read()) == _rows(step.read())

    ann = read_table(spark, small_root, "announcements")
    mirror = mirror_table(spark, os.path.join(scratch, "mirror-catch-up"))
    assert merge_increments(mirror, ann, catch_up=True)
    assert merge_increments(mirror, ann, catch_up=True) == []
    assert _rows(mirror.read()) == _rows(latest_versions(ann))


def test_a_merge_stopped_anywhere_counts_once(spark, scratch, monkeypatch):
    table = KeyedTable(spark, os.path.join(scratch, "stopped"), ["k"], "k STRING, n BIGINT", buckets=3)

    def add(current, batch):
        return current.unionByName(batch).groupBy("k").agg(F.sum("n").alias("n"))

    batches = [spark.createDataFrame([(str(k % 5), 1) for k in range(start, start + 20)], "k STRING, n BIGINT") for start in (0, 3)]
    table.merge(batches[0], "one", add)
    with monkeypatch.context() as stopped:
        # The rows of the merge are written, its log entry is not.
        stopped.setattr(table.spark, "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(batches[1], "two", add)
    assert {r["n"] for r in table.read().collect()} == {4}
    again = KeyedTable(spark, table.root, ["k"], "k STRING, n BIGINT", buckets=3)
    assert again.merge(batches[1], "two", add) and not again.merge(batches[1], "two", add)
    assert {r["n"] for r in again.read().collect()} == {8}


def test_rows_read_before_a_merge_stay_readable(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "readable"), ["k"], "k STRING, n BIGINT", buckets=2)

    def add(current, batch):
        return current.unionByName(batch).groupBy("k").agg(F.sum("n").alias("n"))

    batch = spark.createDataFrame([(str(k), 1) for k in range(10)], "k STRING, n BIGINT")
    table.merge(batch, "one", add)
    before = table.read()
    assert table.merge_each([("one", batch), ("two", batch), ("two", batch), ("three", batch)], add) == ["two", "three"]
    assert {r["n"] for r in before.collect()} == {1}
    table.drop_replaced()
    assert {r["n"] for r in table.read().collect()} == {3}
    assert len([f for f in os.listdir(table.root) if f.startswith("version=")]) == 1


def test_one_new_day_is_read_alone(spark, scratch):
    table = registry_table(spark, os.path.join(scratch, "registry-new-day"))
    lines = spark.createDataFrame([("x", "20240301"), ("y", "20240302")], "line STRING, dt STRING")
    assert merge_registry_days(table, lines) == ["20240301", "20240302"]
    rows, days = pending_days(table, lines.union(spark.createDataFrame([("z", "20240303")], lines.schema)), "dt")
    assert days == ["20240303"] and [r["line"] for r in rows.collect()] == ["z"]
