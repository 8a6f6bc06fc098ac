"""Jobs that move or compute their rows no more often than needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidings.operators.merge import BUCKET, keep_greatest
from tidings.plans.relations import exposure
from tidings.plans.upserts import mirror_table


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_merge_into_small_buckets_shuffles_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5), (1, 7), (250_000, 1)], "announcement_id BIGINT, version INT")
    dealt = rows.withColumn(BUCKET, mirror_table(spark, str(tmp_path))._bucket())
    merged = keep_greatest(["announcement_id"], lambda: [F.col("version")], ["announcement_id", "version"])(dealt.limit(0), dealt)
    assert shuffles(merged) == 1
    assert sorted(map(tuple, merged.collect())) == [(1, 7, "0"), (250_000, 1, "2")]


def test_exposure_moves_each_relation_once(spark):
    events = spark.createDataFrame([(1, "a", "b", "t"), (2, "b", "a", "t"), (3, "a", "c", "t"), (4, "a", "a", "t")],
                                   "id BIGINT, subject_id STRING, object_id STRING, event_type STRING")
    parsed = spark.createDataFrame([("20240301", "b", "企业亏损"), ("20240301", "b", "企业亏损"), ("20240301", "c", "企业亏损")],
                                   "dt STRING, subject_id STRING, event_type STRING")
    found = exposure(events, parsed)
    assert [tuple(r) for r in found.collect()] == [("20240301", "a", 2, 3, "b")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 0
