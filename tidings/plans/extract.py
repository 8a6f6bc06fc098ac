"""Business-day extract of announcement events.

An event qualifies for a business day when its announcement has news type 5
(A-share) or 6 (Hong Kong) and a publication time inside that day's
half-open window ``[previous day 16:20, day 16:20)``.  Each qualifying
(event, announcement row) pair becomes one row of the eleven landing
columns, with line breaks and the separator deleted from strings.

The single-day extract filters announcements with literal window bounds,
which reach the Parquet scan (or the database) as pushed filters; the
multi-day extract tags each row with its business day instead, so any
number of days is produced by one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.calendar import CUTOFF, business_day, window_filter
from tidings.functions.text import strip_delimiters
from tidings.sources.landed import LANDING_COLUMNS, LANDING_TYPES
from tidings.sources.tables import read_table

QUALIFYING_TYPES = (5, 6)
DEFAULT_RUN_DATE = "2024-03-15"

ANNOUNCEMENT_COLUMNS = ("announcement_id", "stock_name", "stock_code", "news_type", "title", "url",
                        "pubdate", "created_at")
EVENT_COLUMNS = ("id", "announcement_id", "event_subject", "subject_id", "event_object", "object_id",
                 "event_type", "unique_id", "search_id")


def qualifying_announcements(announcements: DataFrame) -> DataFrame:
    return announcements.where(F.col("news_type").isin(*QUALIFYING_TYPES) & F.col("pubdate").isNotNull())


def landing_columns() -> list:
    """The eleven landing columns, strings cleaned of line breaks and U+0001."""
    cols = []
    for name in LANDING_COLUMNS:
        c = F.col(name)
        if LANDING_TYPES[name] == "string":
            c = strip_delimiters(c)
        cols.append(c.alias(name))
    return cols


def join_events(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Inner join of events to announcement rows; NULL ids never match.

    Only the columns the landing layout needs are read from either side.
    """
    ev = events.select("id", "announcement_id", "event_subject", "subject_id", "event_object",
                       "object_id", "event_type", "unique_id", "search_id")
    an = announcements.select("announcement_id", "stock_name", "news_type", "url", "pubdate", "created_at")
    return ev.join(an, "announcement_id", "inner")


def extract_day(events: DataFrame, announcements: DataFrame, run_date=DEFAULT_RUN_DATE,
                cutoff: str = CUTOFF) -> DataFrame:
    """One business day of qualifying events as landing columns."""
    ann = qualifying_announcements(announcements).where(window_filter("pubdate", run_date, cutoff))
    return join_events(events, ann).select(*landing_columns())


def extract_all_days(events: DataFrame, announcements: DataFrame, cutoff: str = CUTOFF,
                     with_created: bool = False) -> DataFrame:
    """Every business day of qualifying events, with ``dt``."""
    pairs = join_events(events, qualifying_announcements(announcements))
    extra = [F.col("pubdate"), F.col("created_at")] if with_created else []
    return pairs.select(*landing_columns(), business_day("pubdate", cutoff).alias("dt"), *extra)


def daily_announcement_extract(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One business day of A-share and Hong Kong announcement events."""
    return extract_day(read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements"),
                       run_date)


def multi_day_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every business day of qualifying events in one pass, tagged with ``dt``."""
    return extract_all_days(read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements"))


def business_day_window(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Announcements published inside one business day's window."""
    ann = read_table(spark, root, "announcements")
    return ann.where(window_filter("pubdate", run_date)).select(*ANNOUNCEMENT_COLUMNS)


def business_day_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each announcement tagged with the business day of its publication time."""
    ann = read_table(spark, root, "announcements")
    return ann.select("announcement_id", "pubdate", business_day("pubdate").alias("dt"))


def window_close(day_col: str = "dt", cutoff: str = CUTOFF) -> F.Column:
    """The 16:20 close of the business day ``dt`` as ``timestamp_ntz``."""
    h, m, s = (int(x) for x in cutoff.split(":"))
    return (F.to_date(F.col(day_col), "yyyyMMdd").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(h), F.lit(m), F.lit(s)))


def late_rows(announcements: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Qualifying announcement rows that entered the source at or after their
    business day's close, with how late in whole seconds."""
    q = qualifying_announcements(announcements).select(
        "announcement_id", "pubdate", "created_at", business_day("pubdate", cutoff).alias("dt"))
    q = q.withColumn("_close", window_close("dt", cutoff))
    return (q.where(F.col("created_at") >= F.col("_close"))
            .select("announcement_id", "pubdate", "created_at", "dt",
                    F.expr("timestampdiff(SECOND, _close, created_at)").cast("bigint").alias("late_seconds")))


def late_announcements(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying announcements that arrived after their extract window closed."""
    return late_rows(read_table(spark, root, "announcements"))


def rerun_days(events: DataFrame, announcements: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Days with late announcements, and the extract rows those late rows carry."""
    late = late_rows(announcements, cutoff).groupBy("dt").agg(F.count(F.lit(1)).alias("late_announcements"))
    pairs = extract_all_days(events, announcements, cutoff, with_created=True)
    missed = (pairs.where(F.col("created_at") >= window_close("dt", cutoff))
              .groupBy("dt").agg(F.count(F.lit(1)).alias("missed_events")))
    return (late.join(missed, "dt", "left")
            .select("dt", "late_announcements", F.coalesce("missed_events", F.lit(0)).cast("bigint").alias("missed_events")))


def late_rows_rerun_days(spark: SparkSession, root: str) -> DataFrame:
    """Business days whose extract must be rerun because events arrived late."""
    return rerun_days(read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements"))


def orphans(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Events whose announcement id is NULL or unknown, with the reason.

    NULL ids are set aside before the anti join: they can never match, and
    sent through the join they would all hash to one task.
    """
    known = announcements.select("announcement_id").distinct()
    missing = events.where(F.col("announcement_id").isNull()).select(
        *EVENT_COLUMNS, F.lit("no_announcement_id").alias("reason"))
    unknown = (events.where(F.col("announcement_id").isNotNull()).join(known, "announcement_id", "left_anti")
               .select(*EVENT_COLUMNS, F.lit("unknown_announcement").alias("reason")))
    return missing.unionByName(unknown)


def quarantine_orphans(events: DataFrame, announcements: DataFrame, path: str) -> DataFrame:
    """Write the orphan events to their own table at ``path`` and return them."""
    out = orphans(events, announcements)
    out.write.mode("overwrite").parquet(path)
    return out.sparkSession.read.parquet(path)


def orphan_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Source events that cannot reach an announcement."""
    return orphans(read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements"))


def reconcile(extract: DataFrame, landed_lines: DataFrame) -> DataFrame:
    src = extract.groupBy("dt").agg(F.count(F.lit(1)).alias("source_rows"))
    landed = landed_lines.groupBy("dt").agg(F.count(F.lit(1)).alias("landed_rows"))
    j = src.join(landed, "dt", "full_outer")
    s = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    l_ = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    return j.select("dt", s.alias("source_rows"), l_.alias("landed_rows"), (l_ - s).alias("difference"))


def extract_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per business day, qualifying source events against landed lines."""
    return reconcile(multi_day_extract(spark, root), read_table(spark, root, "landed_lines"))


def type_day_counts(extract: DataFrame) -> DataFrame:
    return extract.groupBy("dt", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.when(F.col("subject_id") != "", F.col("subject_id"))).alias("subjects"),
        F.countDistinct("unique_id").alias("sources"),
    )


def event_type_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying events per business day and event type."""
    return type_day_counts(multi_day_extract(spark, root))


def land_all_days(extract: DataFrame, landing_root: str, catalog_table: str | None = None) -> list[str]:
    """Land every business day of an extract as U+0001 text under
    ``dt=yyyyMMdd`` folders, replacing only the days present, and register
    the days with ``catalog_table`` when given.  Returns the days landed."""
    from tidings.sources.landed import write_landing_days

    spark = extract.sparkSession
    write_landing_days(extract, landing_root)
    days = sorted(r[0] for r in extract.select("dt").distinct().collect())
    if catalog_table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog_table} (value STRING, dt STRING) USING text "
                  f"PARTITIONED BY (dt) LOCATION '{landing_root}'")
        spark.catalog.recoverPartitions(catalog_table)
    return days
