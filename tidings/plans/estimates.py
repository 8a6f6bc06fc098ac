"""Estimates and samples: approximate distinct counts and quantiles, heavy
subjects and stratified review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.graph import ensure_checkpoint_dir
from tidings.operators.ranking import top_k_per_group
from tidings.plans.extract import EVENT_COLUMNS
from tidings.plans.landing import landed_all_days
from tidings.sources.tables import read_table, work_dir


def daily_distinct_subjects(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty subjects per day."""
    subj = F.when(F.col("subject_id") != "", F.col("subject_id"))
    return parsed.groupBy("dt").agg(F.approx_count_distinct(subj, rsd).cast("double").alias("subjects_est"))


def approx_daily_distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct companies per landed day."""
    return daily_distinct_subjects(landed_all_days(spark, root))


def group_size_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event type: number of daily groups, and approximate median and 90th
    percentile of group sizes (rank error at most ``1/accuracy`` of n)."""
    sizes = (parsed.where(F.col("event_type").isNotNull())
             .groupBy("dt", "event_type", "subject_id").agg(F.count(F.lit(1)).alias("size")))
    q = F.percentile_approx("size", [0.5, 0.9], accuracy)
    return sizes.groupBy("event_type").agg(F.count(F.lit(1)).alias("groups"), q.alias("_q")).select(
        "event_type", "groups", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))


def approx_group_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of daily group sizes per event type."""
    return group_size_quantiles(landed_all_days(spark, root))


def heavy_subjects(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Subjects with at least ``share`` of all events.

    Counts are exact: they combine per task before the shuffle, so the hot
    subject costs one partial row per task.  The total is a scalar action.
    """
    total = events.count()
    subj = events.where(F.col("subject_id").isNotNull() & (F.col("subject_id") != ""))
    counts = subj.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "subject_id", F.col("n").cast("double").alias("events_est"))


def heavy_subjects_approx(spark: SparkSession, root: str) -> DataFrame:
    """Companies that account for at least one percent of all source events."""
    return heavy_subjects(read_table(spark, root, "announcement_events"))


def review_sample(events: DataFrame, k: int = 20, seed: int = 7, strata: str = "event_type") -> DataFrame:
    """Exactly ``min(k, n)`` rows per stratum, uniformly without replacement.

    Each row's random key is a seeded hash of its content, so the sample
    depends only on the seed and the rows, not on how they are partitioned.
    The hot stratum is ranked in salted sub-groups before the final pick.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in EVENT_COLUMNS])
    staged = events.select(*EVENT_COLUMNS).withColumn("_key", key)
    picked = top_k_per_group(staged, [strata], [F.col("_key"), F.col("id")], k, name="_pick",
                             salt=F.xxhash64(F.lit(seed + 1), F.col("id")))
    return picked.select(*EVENT_COLUMNS)


def event_review_sample(spark: SparkSession, root: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A fixed-size random sample of source events per event type."""
    return review_sample(read_table(spark, root, "announcement_events"), k, seed)


#: Bits that choose a sketch's register: 16 KB a day, and a standard error of 0.8 %.
SKETCH_BITS = 14


def store_day_sketches(events: DataFrame, path: str) -> DataFrame:
    """Store a sketch of the companies of each day of ``events`` and return those of all days stored.

    Days that ``events`` holds replace their sketches; others stay as they are.
    """
    (events.groupBy("dt").agg(F.hll_sketch_agg(F.when(F.col("subject_id") != "", F.col("subject_id")), F.lit(SKETCH_BITS)).alias("companies"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path))
    return events.sparkSession.read.schema("companies binary, dt string").parquet(path)


def span_estimates(sketches: DataFrame) -> DataFrame:
    """``from_dt, to_dt, subjects_est`` for every two days of ``sketches``, a day with itself included.

    Sketches are united to spans of 1, 2, 4, ... days.  Two of these cover any
    span, and days that both hold count once.
    """
    ensure_checkpoint_dir(sketches.sparkSession)
    days = sketches.select("dt", F.row_number().over(Window.orderBy("dt")).alias("day"), "companies")
    count, width, level, blocks = days.count(), 1, days.select("day", "companies"), None
    while width <= max(count, 1):
        own = level.withColumn("width", F.lit(width))
        blocks = own if blocks is None else blocks.unionByName(own)
        later = level.select((F.col("day") - width).alias("day"), F.col("companies").alias("_later"))
        level = level.join(later, "day").select("day", F.hll_union("companies", "_later").alias("companies")).checkpoint()
        width *= 2
    first, last = days.select(F.col("day").alias("_from"), F.col("dt").alias("from_dt")), days.select(F.col("day").alias("_to"), F.col("dt").alias("to_dt"))
    spans = first.join(last, F.col("_from") <= F.col("_to")).withColumn(
        "width", F.pow(F.lit(2), F.floor(F.log2(F.col("_to") - F.col("_from") + 1))).cast("int"))
    left = blocks.select("width", F.col("day").alias("_from"), F.col("companies").alias("_left"))
    right = blocks.select("width", (F.col("day") + F.col("width") - 1).alias("_to"), F.col("companies").alias("_right"))
    return spans.join(left, ["width", "_from"]).join(right, ["width", "_to"]).select(
        "from_dt", "to_dt", F.hll_sketch_estimate(F.hll_union("_left", "_right")).cast("double").alias("subjects_est"))


def distinct_subjects_by_span(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many different companies were in the news over each span of days, from one stored sketch a day."""
    return span_estimates(store_day_sketches(landed_all_days(spark, root), out or work_dir(spark, "day-sketches")))
