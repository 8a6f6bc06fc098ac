"""Grouping helpers: sorted collections and NULL-safe keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_set(col: Column | str) -> Column:
    """Aggregate: sorted distinct non-NULL values, ``[]`` when none."""
    return F.sort_array(F.collect_set(col))


def sorted_list(col: Column | str) -> Column:
    """Aggregate: sorted non-NULL values with repeats, ``[]`` when none."""
    return F.sort_array(F.collect_list(col))


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition treating NULL keys as equal values."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
