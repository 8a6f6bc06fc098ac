"""Find texts that differ in a few characters, without comparing all pairs.

When two texts are ``n`` edits apart, deleting at most ``n`` characters from
each can make them equal.  So pairs are found by an equal join on what is left
of each text after such deletions, and then verified by their edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(text: Column, most: int) -> Column:
    """Hashes of ``text`` and of all texts that deleting up to ``most`` of its characters gives."""
    def one_less(texts: Column) -> Column:
        shorter = F.flatten(F.transform(texts, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substr(t, i + 1)))))
        return F.array_distinct(F.concat(texts, shorter))
    return F.transform(reduce(lambda texts, _: one_less(texts), range(most), F.array(text)), lambda t: F.xxhash64(t))


def near_texts(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """``text, other, distance``: texts of ``left`` and of ``right`` (both one column ``text``) up to ``most`` edits apart.

    An edit inserts, deletes or replaces one character.  Nulls match nothing.
    """
    keyed = [texts.where("text is not null").distinct().withColumn("key", F.explode(deletions(F.col("text"), most))) for texts in (left, right)]
    pairs = keyed[0].join(keyed[1].withColumnRenamed("text", "other"), "key").select("text", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("text", "other", most)).where("distance >= 0")
