"""Plain text lines in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), blank lines included."""
    return spark.read.text(path)


def write_text_lines(df: DataFrame, path: str, files: int = 5, column: str = "value",
                     mode: str = "errorifexists") -> None:
    """Spread the lines of one string column over ``files`` files; order is not kept."""
    df.select(column).repartition(files).write.mode(mode).text(path)
