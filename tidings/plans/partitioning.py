"""Day-partitioned storage of landed lines: single-day overwrite and
registration of folders landed outside the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.partitions import create_day_table, overwrite_day, read_days, register_partitions
from tidings.sources.tables import read_table, work_dir


def store_by_day(lines: DataFrame, root: str) -> None:
    """Store lines partitioned by ``dt`` under ``root``."""
    lines.select("line", "dt").write.mode("overwrite").partitionBy("dt").parquet(root)


def replace_day(root: str, new_rows: DataFrame, day: str) -> None:
    """Replace day ``day`` with ``new_rows`` (column ``line``); other days stay."""
    overwrite_day(new_rows.select("line"), root, day)


def day_partition_overwrite(spark: SparkSession, root: str, day: str = "20240315",
                            table_root: str | None = None) -> DataFrame:
    """Store landed lines by day, replace one day with its distinct lines and
    read the whole table back."""
    lines = read_table(spark, root, "landed_lines")
    target = table_root or work_dir(spark, "landed-by-day")
    store_by_day(lines, target)
    stored = read_days(spark, target, schema="line STRING, dt STRING")
    new_rows = stored.where(F.col("dt") == F.lit(day)).select("line").distinct()
    staging = f"{target}/_staging_{day}"
    new_rows.write.mode("overwrite").parquet(staging)
    replace_day(target, spark.read.parquet(staging), day)
    return read_days(spark, target, schema="line STRING, dt STRING").select("dt", "line")


def land_and_register(spark: SparkSession, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Create a catalog table partitioned by ``dt`` at ``location``, land the
    lines there as text day folders without telling the catalog, then recover
    the partitions; returns the partitions the catalog lists."""
    create_day_table(spark, table, "value STRING", location, fmt="text")
    lines.select(F.col("line").alias("value"), "dt").write.mode("append").partitionBy("dt").text(location)
    return register_partitions(spark, table)


def partition_registration(spark: SparkSession, root: str) -> DataFrame:
    """Land landed lines as day folders and register them with a catalog table."""
    name = f"tidings_landed_{uuid.uuid4().hex[:10]}"
    return land_and_register(spark, read_table(spark, root, "landed_lines"), name, work_dir(spark, "landed-text"))
