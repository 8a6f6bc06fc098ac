"""Landed event text: day scans and line validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.calendar import business_day, day_key
from tidings.functions.text import NULL_TEXT
from tidings.sources.landed import LANDING_COLUMNS, line_fields, parse_landed
from tidings.sources.tables import latest_value, read_table, require_day


def select_day(lines: DataFrame, day: str | None = None, check: bool = True) -> tuple[DataFrame, str]:
    """Raw lines of one day (the greatest day when ``day`` is None).

    The day is a literal predicate on ``dt``, so a Parquet scan prunes row
    groups and a folder-partitioned table prunes partitions.  Raises when the
    requested day has no lines.
    """
    if day is not None:
        day = day_key(day)
    if day is None:
        day = latest_value(lines, "dt")
        if day is None:
            raise LookupError("no landed days")
    elif check:
        require_day(lines, day)
    return lines.where(F.col("dt") == F.lit(day)), day


def scan_day(lines: DataFrame, day: str | None = None, keep_line: bool = False) -> DataFrame:
    """Typed landing columns of one day, plus ``dt``."""
    raw, _ = select_day(lines, day)
    return parse_landed(raw, keep=("dt",), keep_line=keep_line)


def landed_day_scan(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Parse one landed day (default: the newest) into typed landing columns."""
    return scan_day(read_table(spark, root, "landed_lines"), dt)


def landed_all_days(spark: SparkSession, root: str, keep_line: bool = False) -> DataFrame:
    """Every landed day parsed into typed landing columns."""
    return parse_landed(read_table(spark, root, "landed_lines"), keep=("dt",), keep_line=keep_line)


def archived_events(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the archived landing parsed into typed landing columns."""
    return parse_landed(read_table(spark, root, "archived_lines"), keep=("dt",))


def _is_long_text(c):
    return c.rlike(r"\A-?[0-9]+\z") & c.try_cast("bigint").isNotNull()


def _is_int_text(c):
    return c.rlike(r"\A-?[0-9]+\z") & c.try_cast("int").isNotNull()


def line_checks(lines: DataFrame) -> DataFrame:
    """Each line with its field count and the first failed check, or NULL."""
    parts = line_fields("line")
    staged = lines.select("dt", "line", parts.alias("_p"))
    n = F.size("_p").cast("int")
    f_id = F.get(F.col("_p"), 0)
    f_nt = F.get(F.col("_p"), 4)
    reason = (F.when(n != len(LANDING_COLUMNS), F.lit("field_count"))
              .when(~_is_long_text(f_id), F.lit("bad_id"))
              .when(~((f_nt == F.lit(NULL_TEXT)) | _is_int_text(f_nt)), F.lit("bad_news_type")))
    return staged.select("dt", "line", n.alias("fields"), reason.alias("reason"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    return line_checks(lines).where(F.col("reason").isNotNull())


def malformed_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that do not hold eleven fields or whose id or news type is not an integer."""
    return malformed_lines(read_table(spark, root, "landed_lines"))


def day_validation(lines: DataFrame) -> DataFrame:
    """Per day: lines, malformed, repeated, and NULL id / subject / event type counts.

    Lines are first counted per distinct ``(dt, line)`` (combined per task, so
    a line repeated a million times costs one row per task); every check then
    runs once per distinct line and is weighted by its count.
    """
    counted = lines.groupBy("dt", "line").agg(F.count(F.lit(1)).alias("_n"))
    parts = line_fields("line")
    staged = counted.select("dt", "line", "_n", parts.alias("_p"))
    n = F.size("_p")
    f_id = F.get(F.col("_p"), 0)
    f_nt = F.get(F.col("_p"), 4)
    bad = ((n != len(LANDING_COLUMNS)) | ~_is_long_text(f_id)
           | ~((f_nt == F.lit(NULL_TEXT)) | _is_int_text(f_nt)))
    parsed = parse_landed(staged.withColumn("_bad", bad), keep=("dt", "_n", "_bad"))
    w = F.col("_n")
    return parsed.groupBy("dt").agg(
        F.sum(w).alias("lines"),
        F.sum(F.when(F.col("_bad"), w).otherwise(0)).alias("malformed"),
        (F.sum(w) - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.when(F.col("id").isNull(), w).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col("subject_id").isNull() | (F.col("subject_id") == ""), w).otherwise(0)).alias("null_subjects"),
        F.sum(F.when(F.col("event_type").isNull(), w).otherwise(0)).alias("null_event_types"),
    ).select("dt", *[F.col(c).cast("bigint") for c in
                     ("lines", "malformed", "repeated", "null_ids", "null_subjects", "null_event_types")])


def landed_day_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day: malformed, repeated and incomplete line counts."""
    return day_validation(read_table(spark, root, "landed_lines"))


def gap_days(landed: DataFrame, announcements: DataFrame) -> DataFrame:
    """Business days within the landed ones that have qualifying announcements but nothing landed, with their number."""
    span = landed.agg(F.min("dt").alias("_first"), F.max("dt").alias("_last"))
    published = (announcements.where(F.col("news_type").isin(5, 6) & F.col("pubdate").isNotNull())
                 .groupBy(business_day("pubdate").alias("dt")).agg(F.countDistinct("announcement_id").alias("announcements")))
    return (published.join(F.broadcast(span), (F.col("dt") > F.col("_first")) & (F.col("dt") < F.col("_last")))
            .join(landed.select("dt").distinct(), "dt", "left_anti").select("dt", "announcements"))


def landing_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Business days whose landing is missing from the archive although the source had announcements."""
    return gap_days(read_table(spark, root, "archived_lines"), read_table(spark, root, "announcements"))
