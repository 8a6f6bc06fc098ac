"""Ranking and top-row selection.

Whole-row numbering needs a window per key.  Picking only the first row of
each key does not: it is a ``max`` over a struct whose fields are the sort
keys, which Spark aggregates partially on the map side, so a hot key never
gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_number_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rk") -> DataFrame:
    """Number each key's rows from 1 in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def first_by_struct(df: DataFrame, keys: Sequence[str], rank_fields: Sequence[Column],
                    carry: Sequence[str], mode: str = "max") -> DataFrame:
    """One row per key: the row whose ``rank_fields`` tuple is greatest
    (``mode='max'``; NULL fields rank lowest) or least (``mode='min'``; NULL
    fields rank first).  ``carry`` columns come from that row."""
    fields = [f.alias(f"_k{i}") for i, f in enumerate(rank_fields)]
    packed = F.struct(*fields, *[F.col(c).alias(c) for c in carry])
    agg = F.max(packed) if mode == "max" else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_top")).select(*keys, *[F.col(f"_top.{c}").alias(c) for c in carry])


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank", salt_buckets: int = 32, salt: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Two passes: rows are first spread over ``salt_buckets`` sub-groups and each
    keeps its own first ``k``; the final window then sees at most
    ``salt_buckets * k`` rows per group, so a hot group is ranked by many tasks.
    ``order`` must be a total order for the result to be deterministic.
    """
    salt_col = salt if salt is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    staged = df.withColumn("_salt", F.pmod(salt_col, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    local = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return local.withColumn(name, F.row_number().over(w2).cast("int")).where(F.col(name) <= k)


def row_number_spread(df: DataFrame, key: str, steps: Sequence[Column], order: Sequence[Column], name: str = "rk") -> DataFrame:
    """Number each key's rows from 1 in ``order``, a large key's rows in many tasks.

    ``steps`` are the leading values of ``order``, which sorts them descending
    with NULLs last.  Rows are counted per key and steps; running sums of these
    counts tell how many rows come before each such slice, and rows are
    numbered within their slice only.  Rows tied in ``order`` are numbered in
    any order.
    """
    names = [f"_s{i}" for i in range(len(steps))]
    sliced = df.withColumns(dict(zip(names, steps)))
    before = (Window.partitionBy(key).orderBy(*[F.col(n).desc_nulls_last() for n in names])
              .rowsBetween(Window.unboundedPreceding, -1))
    slices = (sliced.groupBy(key, *names).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select("_before", *[F.col(c).alias(f"_of_{c}") for c in (key, *names)]))
    inside = Window.partitionBy(key, *names).orderBy(*order)
    same = None
    for c in (key, *names):
        equal = F.col(c).eqNullSafe(F.col(f"_of_{c}"))
        same = equal if same is None else same & equal
    return (sliced.withColumn("_row", F.row_number().over(inside)).join(slices, same)
            .select(*df.columns, (F.col("_row") + F.col("_before")).cast("int").alias(name)))
