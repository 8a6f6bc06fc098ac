"""Tables maintained by merging batches in place: current company status,
the event-group registry and the announcement mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.grouping import null_safe_join_cond
from tidings.operators.merge import KeyedTable, keep_greatest
from tidings.plans.announcements import version_order
from tidings.plans.companies import RECORD_COLUMNS, current_status, is_active
from tidings.plans.extract import ANNOUNCEMENT_COLUMNS
from tidings.sources.landed import parse_landed
from tidings.sources.tables import read_table, work_dir

STATUS_SCHEMA = "company_id STRING, status STRING, pub_date STRING, score STRING"
REGISTRY_SCHEMA = "event_type STRING, subject_id STRING, first_dt STRING, last_dt STRING, days INT, events BIGINT"
ANNOUNCEMENT_SCHEMA = ("announcement_id BIGINT, stock_name STRING, stock_code STRING, news_type INT, title STRING, "
                       "url STRING, pubdate TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ")


def status_rank_fields() -> list:
    return [is_active(), F.col("pub_date"), F.col("score"), F.col("status")]


def status_table(spark: SparkSession, root: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, root, ["company_id"], STATUS_SCHEMA, buckets)


def merge_status_batch(table: KeyedTable, records: DataFrame, batch_id: str) -> bool:
    """Merge status records: new companies are inserted, and a company's row
    is replaced when a batch record ranks before it."""
    return table.merge(current_status(records), batch_id,
                       keep_greatest(["company_id"], status_rank_fields, RECORD_COLUMNS))


def company_status_upsert(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Build the current-status table from older records, then merge the newer ones."""
    scores = read_table(spark, root, "company_scores").select(*RECORD_COLUMNS)
    older = F.col("pub_date").isNull() | (F.col("pub_date") < F.lit("2020"))
    table = status_table(spark, table_root or work_dir(spark, "company-status"))
    merge_status_batch(table, scores.where(older), "batch-1")
    merge_status_batch(table, scores.where(~older), "batch-2")
    return table.read()


def registry_table(spark: SparkSession, root: str, buckets: int = 16) -> KeyedTable:
    return KeyedTable(spark, root, ["event_type", "subject_id"], REGISTRY_SCHEMA, buckets)


def combine_registry_day(current: DataFrame, day: DataFrame) -> DataFrame:
    """Fold one day's group counts into the registry.

    A day is applied to a group only when it is later than the group's
    ``last_dt``; days arrive in ascending order, so a day merged twice is
    ignored the second time.
    """
    keys = ["event_type", "subject_id"]
    c = current.alias("c")
    d = day.alias("d")
    j = c.join(d, null_safe_join_cond(c, d, keys), "full_outer")
    apply = F.col("d.first_dt").isNotNull() & (F.col("c.last_dt").isNull() | (F.col("d.first_dt") > F.col("c.last_dt")))
    return j.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"d.{k}")).alias(k) for k in keys],
        F.when(F.col("c.first_dt").isNull(), F.col("d.first_dt")).otherwise(F.col("c.first_dt")).alias("first_dt"),
        F.when(apply, F.col("d.last_dt")).otherwise(F.col("c.last_dt")).alias("last_dt"),
        (F.coalesce(F.col("c.days"), F.lit(0)) + F.when(apply, F.col("d.days")).otherwise(0)).cast("int").alias("days"),
        (F.coalesce(F.col("c.events"), F.lit(0)) + F.when(apply, F.col("d.events")).otherwise(0)).cast("bigint").alias("events"),
    )


def day_groups(day_lines: DataFrame, day: str) -> DataFrame:
    """One day's group counts in registry layout."""
    parsed = parse_landed(day_lines.select(F.lit(day).alias("dt"), "line"), keep=("dt",))
    return parsed.groupBy("event_type", "subject_id").agg(
        F.lit(day).alias("first_dt"), F.lit(day).alias("last_dt"), F.lit(1).alias("days"),
        F.count(F.lit(1)).alias("events"))


def pending_days(table: KeyedTable, rows: DataFrame, day_col: str) -> tuple[DataFrame, list[str]]:
    """The rows of the days not merged yet, and these days in ascending order.

    Several days are written once, partitioned by day, so that each merge
    reads its own; a single one is filtered from ``rows``, and days merged
    before are not read.
    """
    seen = table.merged_batches()
    days = sorted(r[0] for r in rows.select(day_col).distinct().collect() if r[0] is not None and r[0] not in seen)
    fresh = rows.where(F.col(day_col).isin(days))
    if len(days) < 2:
        return fresh, days
    path = work_dir(rows.sparkSession, "days")
    fresh.write.partitionBy(day_col).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), days


def merge_registry_days(table: KeyedTable, lines: DataFrame, catch_up: bool = False) -> list[str]:
    """Merge every landed day not yet merged, in ascending order; returns the
    days merged by this call.  A restart resumes at the first unmerged day.

    With ``catch_up`` all pending days are folded in one merge (one rewrite
    instead of one per day); pending days always follow the merged ones, so
    the result is the same.
    """
    rows, days = pending_days(table, lines.select("line", "dt"), "dt")
    if catch_up and days:
        groups = parse_landed(rows, keep=("dt",)).groupBy("event_type", "subject_id").agg(
            F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
            F.countDistinct("dt").cast("int").alias("days"), F.count(F.lit(1)).alias("events"))
        table.merge(groups, days[0], combine_registry_day, covers=days[1:])
        return days
    table.merge_each(((day, day_groups(rows.where(F.col("dt") == day).select("line"), day)) for day in days), combine_registry_day)
    table.drop_replaced()
    return days


def event_registry_upsert(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """The running registry of event groups after merging every landed day."""
    table = registry_table(spark, table_root or work_dir(spark, "event-registry"))
    merge_registry_days(table, read_table(spark, root, "landed_lines"))
    return table.read()


def mirror_table(spark: SparkSession, root: str, id_range: int = 100_000) -> KeyedTable:
    """The mirror, bucketed by ranges of ``id_range`` announcement ids: ids
    grow with time, so a day's new announcements land in the newest ranges
    and a daily merge rewrites few buckets."""
    return KeyedTable(spark, root, ["announcement_id"], ANNOUNCEMENT_SCHEMA,
                      bucket_by=lambda: F.floor(F.col("announcement_id") / F.lit(id_range)).cast("bigint"), small_buckets=True)


def merge_increments(table: KeyedTable, announcements: DataFrame, catch_up: bool = False) -> list[str]:
    """Merge daily change increments (rows grouped by the calendar date of
    ``created_at``) in ascending date order; the newest version wins.

    With ``catch_up`` all pending increments are merged in one pass: the
    newest-version rule does not depend on merge order, so the result is the
    same.
    """
    dated = announcements.select(*ANNOUNCEMENT_COLUMNS,
                                 F.date_format(F.col("created_at").cast("date"), "yyyyMMdd").alias("inc_day"))
    rows, days = pending_days(table, dated, "inc_day")
    rule = keep_greatest(["announcement_id"], version_order, ANNOUNCEMENT_COLUMNS)
    if catch_up and days:
        table.merge(rows.drop("inc_day"), days[0], rule, covers=days[1:])
        return days
    table.merge_each(((day, rows.where(F.col("inc_day") == day).drop("inc_day")) for day in days), rule)
    table.drop_replaced()
    return days


def announcement_mirror_merge(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """The announcement mirror after merging every daily increment."""
    table = mirror_table(spark, table_root or work_dir(spark, "announcement-mirror"))
    merge_increments(table, read_table(spark, root, "announcements"))
    return table.read()
