"""Landed event text: 11 fields joined by U+0001, ``\\N`` for NULL.

The landing layout is positional and headerless, one record per line, in
day folders ``dt=yyyyMMdd``.  Writing deletes line breaks and the separator
from strings so that a record never spans lines.  Reading cuts each line at
every separator, keeps empty fields, and types ``id`` and ``news_type``
strictly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import NULL_TEXT, null_marker, strict_int, strict_long, strip_delimiters

SEPARATOR = "\x01"

# Field order of a landed line.
LANDING_COLUMNS = (
    "id",
    "stock_name",
    "event_subject",
    "subject_id",
    "news_type",
    "event_object",
    "object_id",
    "event_type",
    "url",
    "unique_id",
    "search_id",
)
LANDING_TYPES = {c: "string" for c in LANDING_COLUMNS} | {"id": "bigint", "news_type": "int"}


def line_fields(line: Column | str) -> Column:
    """Array of a line's fields, empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, SEPARATOR, -1)


def parse_landed(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("dt",),
                 keep_line: bool = False) -> DataFrame:
    """Typed landing columns from raw lines, by position.

    Missing fields are NULL, fields past the eleventh are ignored, ``\\N`` is
    NULL and ``''`` stays ``''``.  ``id`` and ``news_type`` keep only strict
    integers.  Columns in ``keep`` (and the raw line when ``keep_line``) are
    carried through.
    """
    parts = "_fields"
    staged = df.select(*keep, F.col(line_col).alias("_line"), line_fields(line_col).alias(parts))
    cols = []
    for i, name in enumerate(LANDING_COLUMNS):
        raw = null_marker(F.get(F.col(parts), i))
        if name == "id":
            raw = strict_long(raw)
        elif name == "news_type":
            raw = strict_int(raw)
        cols.append(raw.alias(name))
    extra = [F.col("_line").alias(line_col)] if keep_line else []
    return staged.select(*cols, *keep, *extra)


def landing_text(df: DataFrame) -> Column:
    """One landed line from the 11 landing columns: strings cleaned, NULL as ``\\N``."""
    fields = []
    for name in LANDING_COLUMNS:
        c = F.col(name).cast("string")
        if LANDING_TYPES[name] == "string":
            c = strip_delimiters(c)
        fields.append(F.coalesce(c, F.lit(NULL_TEXT)))
    return F.concat_ws(SEPARATOR, *fields)


def write_landing_day(df: DataFrame, root: str, day: str) -> str:
    """Replace folder ``root/dt=<day>`` with the rows of ``df`` as landed text.

    Only that folder is touched; other days stay.  An empty frame leaves an
    empty day folder.
    """
    path = f"{root.rstrip('/')}/dt={day}"
    df.select(landing_text(df).alias("value")).write.mode("overwrite").text(path)
    return path


def write_landing_days(df: DataFrame, root: str, day_col: str = "dt") -> None:
    """Land many days at once, replacing only the day folders present in ``df``.

    Uses dynamic partition overwrite, so days absent from ``df`` are kept.
    Rows are not regrouped by day before the write: every task writes its own
    file per day it holds, so one large day never lands in a single task.
    """
    (df.select(landing_text(df).alias("value"), F.col(day_col).alias("dt"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").text(root))


def read_landing(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Raw landed lines as ``(dt, line)``: one day folder, or every day under ``root``."""
    if day is not None:
        return (spark.read.text(f"{root.rstrip('/')}/dt={day}")
                .select(F.lit(day).alias("dt"), F.col("value").alias("line")))
    return (spark.read.option("basePath", root).text(root)
            .select(F.col("dt").cast("string").alias("dt"), F.col("value").alias("line")))
