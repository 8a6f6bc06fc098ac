"""Daily activity over landed events: polarity, timelines, top companies,
unfavourable-event alerts and seven-day recurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.calendar import day_minus
from tidings.functions.labels import FAVOURABLE, UNFAVOURABLE, event_polarity
from tidings.operators.ranking import top_k_per_group
from tidings.plans.landing import landed_all_days, select_day
from tidings.sources.landed import parse_landed
from tidings.sources.tables import read_table


def _with_subject(df: DataFrame) -> DataFrame:
    return df.where(F.col("subject_id").isNotNull() & (F.col("subject_id") != ""))


def polarity_labels(events: DataFrame) -> DataFrame:
    return events.select("id", "event_type", event_polarity("event_type").alias("polarity"))


def event_polarity_label(spark: SparkSession, root: str) -> DataFrame:
    """Each source event with the lexicon polarity of its type."""
    return polarity_labels(read_table(spark, root, "announcement_events"))


def polarity_summary(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("polarity", event_polarity("event_type")).groupBy("dt", "polarity").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.struct("event_type", "subject_id")).alias("groups"),
        F.countDistinct(F.when(F.col("subject_id") != "", F.col("subject_id"))).alias("subjects"),
    )


def daily_polarity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day and polarity class: events, event groups and companies."""
    return polarity_summary(landed_all_days(spark, root))


def timeline(parsed: DataFrame) -> DataFrame:
    pol = event_polarity("event_type")
    return _with_subject(parsed).groupBy("subject_id", "dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event_type").alias("event_types"),
        F.count_if(pol == F.lit(FAVOURABLE)).alias("favourable"),
        F.count_if(pol == F.lit(UNFAVOURABLE)).alias("unfavourable"),
    )


def company_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per company and landed day: events, kinds, favourable and unfavourable."""
    return timeline(landed_all_days(spark, root))


def top_subjects(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with most events per day, ties by subject id.

    Counts are combined per task before the shuffle; the ranking then runs
    over one row per (day, company), split into salted sub-groups first.
    """
    counts = _with_subject(parsed).groupBy("dt", "subject_id").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k_per_group(counts, ["dt"], [F.col("events").desc(), F.col("subject_id").asc()], k,
                             salt=F.xxhash64("subject_id"))
    return ranked.select("dt", "rank", "subject_id", "events")


def top_subjects_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The companies with the most landed events on each day."""
    return top_subjects(landed_all_days(spark, root), k)


def negative_alerts(parsed: DataFrame, threshold: int = 3) -> DataFrame:
    neg = _with_subject(parsed).where(event_polarity("event_type") == F.lit(UNFAVOURABLE))
    return (neg.groupBy("dt", "subject_id").agg(
        F.count(F.lit(1)).alias("unfavourable"),
        F.sort_array(F.collect_set("event_type")).alias("event_types"),
    ).where(F.col("unfavourable") >= threshold))


def negative_event_alerts(spark: SparkSession, root: str, threshold: int = 3) -> DataFrame:
    """Companies with at least ``threshold`` unfavourable events on one day."""
    return negative_alerts(landed_all_days(spark, root), threshold)


def recurrence(lines: DataFrame, run_date: str | None = None, days: int = 7) -> DataFrame:
    """For each group of ``run_date``, on how many of the last ``days`` days it
    was reported and its events over them.

    Only the requested days are read (a literal ``IN`` list on ``dt``); one
    aggregation computes both counts and whether the group occurs on
    ``run_date`` itself, so no join is needed.
    """
    _, day = select_day(lines, run_date)
    window_days = [day_minus(day, i) for i in range(days)]
    parsed = parse_landed(lines.where(F.col("dt").isin(window_days)), keep=("dt",))
    g = parsed.groupBy("event_type", "subject_id").agg(
        F.countDistinct("dt").cast("int").alias("days_seen"),
        F.count(F.lit(1)).alias("events_7d"),
        F.max(F.col("dt") == F.lit(day)).alias("_today"),
    )
    return g.where("_today").drop("_today")


def event_recurrence_7d(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Seven-day recurrence of each event group of the day."""
    return recurrence(read_table(spark, root, "landed_lines"), run_date)
