"""How filters that run one after another interact.

A document is removed by the first filter that it fails, so what a filter
removes depends on its place in the order.  For every coalition of filters
the documents that fail at least one of them are counted.  A filter that
runs after others removes the difference of two coalitions, so these counts
settle every order without a further look at the documents.

A filter's fair share of all removals, its Shapley value, is the mean over
all orders.  It comes from the potential of Hart and Mas-Colell: that of no
filters is 0, and that of a coalition is its removals plus the potentials of
all coalitions with one filter less, divided by its size.  The share is the
potential of all filters minus the potential of all but that one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.tables import read_table

#: White space is 0x20 and 0x09-0x0D; everything else belongs to words.
WORD = r"[^\x20\x09-\x0D]+"
#: A null doc_id counts as later than all others.
LAST_ID = (1 << 63) - 1


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a document's own text, by letter; true where it fails."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    count = F.size(words)
    return {
        "A": count < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * count,
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, docs, good, toxic``: how many documents of a source fail exactly the filters in ``mask``.

    Bit 0 of ``mask`` is filter A.  Filter E, the last, fails a document whose
    text a smaller ``doc_id`` has too.  ``good`` and ``toxic`` count those that
    ``labels`` marks so in any row; a null source is ``''``, a null text is
    empty, and a null ``doc_id`` comes last and has no labels.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    # Two hashes of 64 bits stand for a text.
    marked = docs.select(F.coalesce("source", F.lit("")).alias("part"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "part", "doc_id", own.alias("own"), F.xxhash64("text").alias("first_hash"), F.xxhash64(F.lit(1), "text").alias("second_hash"))
    # Rows without an id are spread by their text, so that they do not meet in one task.
    spread = F.when(F.col("doc_id").isNull(), F.col("first_hash")).otherwise(F.lit(0)).alias("spread")
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).cast("int").alias("good"), F.max(F.col("toxic") == 1).cast("int").alias("toxic")).withColumn("spread", F.lit(0).cast("long"))
    rows = marked.select("*", spread).join(known, ["doc_id", "spread"], "left").na.fill(0, ["good", "toxic"]).na.fill(LAST_ID, ["doc_id"])

    # All copies of a text fail the same other filters; all but those with the smallest id fail E as well.
    same = ["first_hash", "second_hash"]
    kind = [*same, "own", "part", "good", "toxic"]
    by_id = rows.groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    kinds = by_id.groupBy(*kind).agg(F.sum("rows").alias("rows"), F.min(F.struct("doc_id", "rows")).alias("first"))
    least = kinds.groupBy(*same).agg(F.min("first.doc_id").alias("least"))
    originals = F.when(F.col("first.doc_id") == F.col("least"), F.col("first.rows")).otherwise(F.lit(0))
    split = kinds.join(least, same).select("own", "part", "good", "toxic", F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), originals.alias("rows")),
        F.struct(F.lit(1).alias("copy"), (F.col("rows") - originals).alias("rows")))).alias("share"))
    mask = F.col("own") + F.col("share.copy") * F.lit(1 << 4)
    count = F.col("share.rows")
    return split.groupBy("part", mask.alias("mask")).agg(
        F.sum(count).alias("docs"), F.sum(count * F.col("good")).alias("good"), F.sum(count * F.col("toxic")).alias("toxic"))


def coalition_counts(counts: DataFrame, filters: int) -> DataFrame:
    """One row for each ``part`` of ``counts``, with arrays over all coalitions of ``filters``: the documents, good and toxic ones removed."""
    def removed(column: str) -> Column:
        return F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(coalition) != 0, F.col(column)).otherwise(0)) for coalition in range(1 << filters)))
    return counts.groupBy("part").agg(F.sum("docs").alias("docs"), removed("docs").alias("removed"),
                                      removed("good").alias("good"), removed("toxic").alias("toxic"))


def potentials(removed: Column, filters: int) -> Column:
    """The potential of each coalition, times the number of orders, which makes all of them whole numbers."""
    def next_(known: Column, coalition: Column) -> Column:
        size = F.bit_count(coalition)
        smaller = sum((F.when(coalition.bitwiseAND(1 << f) != 0, F.get(known, coalition - (1 << f))).otherwise(0) for f in range(filters)), F.lit(0))
        total = F.lit(factorial(filters)) * F.get(removed, coalition) + smaller
        return F.array_append(known, F.floor(total / size))
    # A coalition with one filter less has a smaller number, so it is known already.
    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), next_)


def order_steps(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter does at each step of each order, for every ``part`` of ``counts`` (see :func:`failures`).

    ``kept`` documents remain after the step and ``removed`` ones go in it,
    ``good_lost`` and ``toxic_lost`` among them.  ``redundant`` ones fail the
    filter but went before, ``unique_fails`` fail no other.  ``shapley`` is
    what the filter removes, summed over all orders.
    """
    everything = (1 << len(filters)) - 1
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(filters))))
    whole = coalition_counts(counts, len(filters)).withColumn("potential", potentials(F.col("removed"), len(filters)))
    steps = whole.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))

    def coalition(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(name)), 1 << bit).otherwise(0) for bit, name in enumerate(filters)), F.lit(0))

    steps = (steps.withColumn("own", coalition(F.substring(F.col("filter_order"), F.col("step"), F.lit(1))))
             .withColumn("before", coalition(F.substring(F.col("filter_order"), F.lit(1), F.col("step") - 1))))
    after = F.col("before") + F.col("own")

    def gained(column: str, more: Column, less: Column) -> Column:
        return F.get(F.col(column), more) - F.get(F.col(column), less)

    return steps.select(
        "part", "filter_order", "step", (F.col("docs") - F.get(F.col("removed"), after)).alias("kept"),
        gained("removed", after, F.col("before")).alias("removed"),
        (F.get(F.col("removed"), F.col("own")) - gained("removed", after, F.col("before"))).alias("redundant"),
        gained("removed", F.lit(everything), everything - F.col("own")).alias("unique_fails"),
        gained("good", after, F.col("before")).alias("good_lost"), gained("toxic", after, F.col("before")).alias("toxic_lost"),
        gained("potential", F.lit(everything), everything - F.col("own")).alias("shapley"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five filters over all documents in all 120 orders, for each source."""
    return order_steps(failures(read_table(spark, root, "documents"), read_table(spark, root, "labels")), "ABCDE")
