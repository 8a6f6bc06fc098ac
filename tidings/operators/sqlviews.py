"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_frames(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` (CTEs included) with each keyword frame available under its
    name, e.g. ``sql_over_frames(spark, "SELECT * FROM {scores}", scores=df)``.

    Frames are bound for this statement only, so no session-wide temporary
    view is left behind; ``args`` binds named parameters (``:name``).
    """
    return spark.sql(sql, args=args, **frames)
