"""Digests of all landed days with the listings known on each day, and the
reports delivered for them."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.labels import listing_type_resolve
from tidings.plans.digest import DIGEST_COLUMNS, GROUP_KEYS, collapse_groups, digest_rows, report_rows
from tidings.plans.listings import MARKET_TABLES, tagged_union
from tidings.sources.csvfiles import write_single_csv
from tidings.sources.landed import parse_landed
from tidings.sources.partitions import create_day_table, register_partitions
from tidings.sources.tables import read_table, work_dir

#: Reports that are written at the same time.
WRITERS = 8

LOG_SCHEMA = "path STRING, records BIGINT, written_at TIMESTAMP, run_date STRING"


def store_days(df: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the days of ``df`` in the catalog table ``table``, which is made if need be, and read the table."""
    columns = [c for c in df.columns if c != "dt"]
    (df.select(*columns, "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(location))
    create_day_table(df.sparkSession, table, df.select(*columns).schema.toDDL(), location)
    register_partitions(df.sparkSession, table)
    return df.sparkSession.table(table)


def known_tags(names: DataFrame, listings: DataFrame) -> DataFrame:
    """``dt, company_name, tags`` for ``names`` (``dt, company_name``): the markets that listed a name as of that day.

    Each market counts with its newest snapshot not after the day.
    ``listings`` has ``market, company_name, dt``.
    """
    snapshots = listings.select("market", F.col("dt").alias("at"), F.col("dt").alias("snapshot")).distinct()
    days = names.select("dt").distinct().join(F.broadcast(listings.select("market").distinct()))  # the few markets
    asked = days.select("market", F.col("dt").alias("at"), F.lit(None).cast("string").alias("snapshot"), "dt")
    so_far = Window.partitionBy("market").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valid = (snapshots.withColumn("dt", F.lit(None).cast("string")).unionByName(asked)
             .withColumn("snapshot", F.max("snapshot").over(so_far)).where("dt is not null and snapshot is not null")
             .select("market", "snapshot", F.col("dt").alias("day")))
    listed = listings.select("market", F.col("dt").alias("snapshot"), "company_name")
    return (names.join(valid, names["dt"] == valid["day"]).join(listed, ["market", "snapshot", "company_name"])
            .groupBy("dt", "company_name").agg(F.sort_array(F.collect_list("market")).alias("tags")))


def history(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """``dt`` and the digest columns for every day of ``lines``, each with the listings known on it."""
    groups = collapse_groups(parse_landed(lines, keep=("dt",), keep_line=True), ("dt",))
    names = groups.select("dt", F.col("event_subject").alias("company_name")).distinct()
    tags = known_tags(names, listings).withColumnRenamed("dt", "_dt")
    tagged = groups.join(tags, (groups["dt"] == tags["_dt"]) & (groups["event_subject"] == tags["company_name"]), "left")
    return digest_rows(tagged, listing_type_resolve("tags", "news_type"), extra_keys=("dt",))


def digest_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replay the digest of every landed day into one catalog table.

    Events and listings are taken from catalog tables partitioned by day, and
    each day replaces its own partition.  A newer listing snapshot never
    alters earlier days.
    """
    out = out_root or work_dir(spark, "history")
    name = hashlib.sha256(out.encode()).hexdigest()[:10]
    lines = store_days(read_table(spark, root, "landed_lines"), f"tidings_lines_{name}", f"{out}/lines")
    listings = tagged_union({market: store_days(read_table(spark, root, table), f"tidings_{table}_{name}", f"{out}/{table}")
                             for market, table in MARKET_TABLES.items()})
    return store_days(history(lines, listings), f"tidings_history_{name}", f"{out}/digest").select("dt", *DIGEST_COLUMNS)


def type_drift(digests: DataFrame, days: DataFrame) -> DataFrame:
    """Companies whose distinct listing types differ between a day and the day before it in ``days``."""
    types = (digests.where("subject_id != ''").groupBy("subject_id", "dt")
             .agg(F.array_sort(F.collect_set("subject_type")).alias("types")))
    follows = days.select("dt").distinct().withColumn("previous_dt", F.lag("dt").over(Window.orderBy("dt")))
    before = types.select("subject_id", F.col("dt").alias("previous_dt"), F.col("types").alias("previous_types"))
    return (types.join(follows, "dt").join(before, ["subject_id", "previous_dt"]).where("types != previous_types")
            .select("subject_id", "dt", "previous_dt", "previous_types", "types"))


def listing_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose resolved listing type changed between consecutive landed days."""
    return type_drift(digest_history(spark, root), read_table(spark, root, "landed_lines"))


def day_changes(digests: DataFrame, days: DataFrame) -> DataFrame:
    """Groups whose digest rows differ between a day of ``days`` and the day before it.

    Each digest row stands once for its own day and once as the past of the
    next one, so that a group meets its past in one grouping, NULL keys
    included.  ``id`` names a source line and is not compared.
    """
    by_day = Window.orderBy("dt")
    follows = days.select("dt").distinct().select("dt", F.lag("dt").over(by_day).alias("_previous"),
                                                  F.lead("dt").over(by_day).alias("_next"))
    roles = F.array(F.struct(F.col("dt").alias("day"), F.col("_previous").alias("previous_dt"), F.lit(True).alias("now")),
                    F.struct(F.col("_next").alias("day"), F.col("dt").alias("previous_dt"), F.lit(False).alias("now")))
    compared = sorted(set(DIGEST_COLUMNS) - {"id", *GROUP_KEYS})
    sides = (digests.join(follows, "dt").select(*GROUP_KEYS, F.struct(*compared).alias("row"), F.explode(roles).alias("role"))
             .where("role.day is not null and role.previous_dt is not null"))
    pairs = sides.groupBy(F.col("role.day").alias("dt"), "role.previous_dt", *GROUP_KEYS).agg(
        F.max(F.when(F.col("role.now"), F.col("row"))).alias("now"),
        F.max(F.when(~F.col("role.now"), F.col("row"))).alias("past"))
    both = F.col("now").isNotNull() & F.col("past").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(both & ~F.col(f"now.{c}").eqNullSafe(F.col(f"past.{c}")), F.lit(c)) for c in compared]))
    change = (F.when(F.col("past").isNull(), "appeared").when(F.col("now").isNull(), "vanished")
              .when(F.size("changed_columns") > 0, "changed"))
    none = F.array().cast("array<string>")
    urls = [F.coalesce(f"{side}.related_news_url", none) for side in ("now", "past")]
    return (pairs.withColumn("changed_columns", differing).withColumn("change", change).where("change is not null")
            .select("dt", "previous_dt", *GROUP_KEYS, "change",
                    F.when(F.col("now").isNull(), F.col("past.event_subject")).otherwise(F.col("now.event_subject"))
                    .alias("event_subject"),
                    "changed_columns", F.array_sort(F.array_except(*urls)).alias("new_urls")))


def digest_day_changes(spark: SparkSession, root: str) -> DataFrame:
    """What appeared, vanished or changed in the digest since the landed day before."""
    return day_changes(digest_history(spark, root), read_table(spark, root, "landed_lines"))


def deliver_reports(lines: DataFrame, out: str) -> DataFrame:
    """Write one CSV report for each day of ``lines`` to ``out/reports/<day>`` and log them in ``out/log``.

    The log has one row per run date: path, record count and when the report
    was complete.  A day that is delivered again replaces its report and its
    row; a report is logged only after it is written.  Records are counted as
    rows, so a line break inside a field adds none.
    """
    spark = lines.sparkSession
    groups = collapse_groups(parse_landed(lines, keep=("dt",), keep_line=True), ("dt",))
    rows_at = work_dir(spark, "report-rows")
    report_rows(groups, ("dt",)).write.partitionBy("dt").parquet(rows_at)
    reports = spark.read.parquet(rows_at).groupBy(F.col("dt").cast("string")).count().collect()

    def deliver(day: str, records: int) -> tuple:
        path = f"{out}/reports/{day}"
        write_single_csv(spark.read.parquet(f"{rows_at}/dt={day}"), path, mode="overwrite")
        return path, records, datetime.now(timezone.utc), day

    with ThreadPoolExecutor(WRITERS) as writers:
        written = list(writers.map(lambda report: deliver(*report), reports))
    if written:
        (spark.createDataFrame(written, LOG_SCHEMA).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{out}/log"))
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log")
    except AnalysisException:
        log = spark.createDataFrame([], LOG_SCHEMA)
    return log.select("run_date", "path", "records", "written_at")


def report_delivery_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Deliver the event report of every landed day and return the delivery log."""
    return deliver_reports(read_table(spark, root, "landed_lines"), out_root or work_dir(spark, "reports"))
