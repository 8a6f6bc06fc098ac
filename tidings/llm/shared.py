"""Joins of whole texts with tables that concern only some of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes are compared by this many places first, so what is copied to every executor never has more rows.
PLACES = 1 << 20


def split_by(docs: DataFrame, key: Column, table: DataFrame, table_key: Column) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose ``key`` may be a ``table_key``, and rows whose ``key`` is none for sure.

    Both keys are hashes.  Only the first part has to move for a join with
    ``table``.  The larger the table, the more rows of ``docs`` are in it.
    """
    places = F.broadcast(table.select(F.pmod(table_key, F.lit(PLACES)).alias("__place")).distinct())
    placed = docs.withColumn("__place", F.pmod(key, F.lit(PLACES)))
    return tuple(placed.join(places, "__place", how).drop("__place") for how in ("left_semi", "left_anti"))
