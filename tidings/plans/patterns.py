"""Patterns in a company's events over time: bursts and common orders of event types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.graph import ensure_checkpoint_dir
from tidings.plans.landing import archived_events

#: Days whose median is a company's usual level.
LEVEL_DAYS = 10


def bursts(events: DataFrame, days: DataFrame, min_lines: int = 5, factor: float = 3.0) -> DataFrame:
    """Runs of days on which a company has at least ``min_lines`` events and ``factor`` times its usual level.

    ``days`` has all days as ``dt``; on days without events a company counts
    0.  The usual level is the median of the ten days before.
    """
    numbered = days.select("dt").distinct().withColumn("_day", F.row_number().over(Window.orderBy("dt")))
    daily = (events.where("subject_id != ''").groupBy("subject_id", "dt").agg(F.count(F.lit(1)).alias("lines"))
             .join(F.broadcast(numbered), "dt"))
    company = Window.partitionBy("subject_id").orderBy("_day")
    before = F.collect_list("lines").over(company.rangeBetween(-LEVEL_DAYS, -1))
    # Days without events have no row; zeros take their places.
    level = F.array_sort(F.concat(F.array_repeat(F.lit(0).cast("long"), F.lit(LEVEL_DAYS) - F.size(before)), before))
    middle = LEVEL_DAYS // 2
    found = (daily.withColumn("_level", level).withColumn("usual", (F.get("_level", middle - 1) + F.get("_level", middle)) / 2)
             .where((F.col("_day") > LEVEL_DAYS) & (F.col("lines") >= min_lines) & (F.col("lines") >= factor * F.col("usual"))))
    return (found.withColumn("_run", F.col("_day") - F.row_number().over(company)).groupBy("subject_id", "_run").agg(
        F.min("dt").alias("from_dt"), F.max("dt").alias("to_dt"), F.sum("lines").alias("lines"), F.min_by("usual", "_day").alias("usual")).drop("_run"))


def event_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The days on which a company is in the news far more than usual."""
    events = archived_events(spark, root)
    return bursts(events, events)


def type_sequences(events: DataFrame, min_share: float = 0.02) -> DataFrame:
    """``event_types, companies, share``: orders of event types that at least ``min_share`` of the companies follow.

    Frequent sequences grow by one type at a time.  For each company only the
    earliest day on which it completes a sequence is kept, since whatever can
    follow a later completion can follow that one.
    """
    ensure_checkpoint_dir(events.sparkSession)
    days = events.where("subject_id != '' and event_type is not null").select("subject_id", "event_type", "dt").distinct().checkpoint()
    total = days.select("subject_id").distinct().count()
    ends = days.groupBy("subject_id", F.array("event_type").alias("event_types")).agg(F.min("dt").alias("_end"))
    found = None
    while True:
        ends = ends.checkpoint()
        counts = ends.groupBy("event_types").agg(F.count(F.lit(1)).alias("companies")).where(
            F.col("companies") >= min_share * total).withColumn("share", F.col("companies") / total)
        longer = counts.where(F.size("event_types") > 1)
        found = longer if found is None else found.unionByName(longer)
        if counts.isEmpty():
            return found
        after = ends.join(counts.select("event_types"), "event_types", "left_semi").join(days, "subject_id").where("dt > _end")
        ends = after.groupBy("subject_id", F.concat("event_types", F.array("event_type")).alias("event_types")).agg(F.min("dt").alias("_end"))


def event_type_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The orders in which event types commonly follow each other at a company."""
    return type_sequences(archived_events(spark, root))
