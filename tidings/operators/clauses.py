"""Clause splitting of prose."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Clause delimiters: full-width comma, ideographic full stop, full-width colon.
CLAUSE_DELIMITERS = "，。："


def split_clauses(df: DataFrame, column: str, delimiters: str = CLAUSE_DELIMITERS,
                  keep: tuple[str, ...] = (), pos: str = "pos", out: str = "clause") -> DataFrame:
    """One row per fragment between delimiters, empty fragments kept and
    nothing trimmed; ``pos`` is the fragment's 0-based place in its line.
    A line with k delimiters gives k + 1 rows; an empty line gives one ``''``.
    """
    pattern = "[" + "".join(re.escape(ch) for ch in delimiters) + "]"
    parts = F.split(F.col(column), pattern, -1)
    return df.select(*keep, F.posexplode(parts).alias(pos, out)).withColumn(pos, F.col(pos).cast("int"))
