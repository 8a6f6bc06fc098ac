"""Access to the project's tables and to the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "announcements",
    "announcement_events",
    "landed_lines",
    "listed_a",
    "listed_h",
    "company_scores",
    "score_files",
    "article_lines",
    "archived_lines",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (set by the deployment), or,
    when that is unset, the SQL warehouse folder, which a cluster also keeps
    on shared storage.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.sql.warehouse.dir")
    return conf_dir.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/tidings-{name}-{uuid.uuid4().hex[:12]}"


def latest_value(df: DataFrame, column: str = "dt"):
    """Greatest value of ``column`` (one scalar brought to Spark's driver)."""
    return df.agg(F.max(column).alias("v")).first()["v"]


def require_day(df: DataFrame, day: str, column: str = "dt") -> None:
    """Raise when no row of ``df`` has ``column == day``."""
    if not df.where(F.col(column) == F.lit(day)).limit(1).count():
        raise LookupError(f"no rows for {column}={day}")
