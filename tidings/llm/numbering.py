"""Gapless numbering of rows within groups that may be very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: Sequence[str], identity: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group of ``keys``.

    A group is cut into buckets by a hash of the ``identity`` columns, each
    bucket is numbered on its own and shifted by the rows of the buckets
    before it, so a group of any size is numbered by many tasks.  ``keys``
    must hold no nulls; ``identity`` may.  Rows equal in ``identity`` are
    numbered in any order.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = df.withColumn("__bucket", F.pmod(F.xxhash64(*identity), F.lit(buckets)).cast("int"))
    group = [*keys, "__bucket"]
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (split.groupBy(*group).agg(F.count(F.lit(1)).alias("__rows"))
              .withColumn("__shift", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows"))
    numbered = split.withColumn("__row", F.row_number().over(Window.partitionBy(*group).orderBy(*identity)) - 1)
    return (numbered.join(shifts, group)
            .withColumn(name, (F.col("__row") + F.col("__shift")).cast("long"))
            .drop("__bucket", "__row", "__shift"))
