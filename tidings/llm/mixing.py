"""Mix document sources to target weights.

Each source's words are laid end to end and cut into blocks of fixed length.
The mix is a row of slots, cut into output shards.  A pseudorandom
permutation deals the sources' shares out to the slots, so a shard's counts
follow a multinomial draw whose totals are exactly the targets.  A source
fills its slots with its blocks in the order of a second pseudorandom
permutation of their indexes, a new one for each pass through the source,
and blocks join slots by index.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.stored import stored
from tidings.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Source weights, repeating in the order of the source names.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own words.
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: Slots are matched with the sources' slot ranges by pieces of this length.
RANGE_PIECE = 1024
PERMUTATION_ROUNDS = 24


def permuted(index: Column, count: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``count`` - 1, chosen by ``key``, puts ``index``.

    In each round an index may trade places with its mirror image around a
    keyed point; a hash of the pair decides, so both take the same decision.
    """
    def round_(at: Column, number: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, number), count) - at, count)
        swap = F.pmod(F.xxhash64(key, number, F.greatest(at, mirror)), F.lit(2)) == 1
        return F.when(swap, mirror).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index.cast("long"), round_)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size, target``.

    ``sizes`` has one row per document with ``source`` and ``size``.  Sources
    in the order of their names, nulls last, weigh ``weights`` in turn and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size; what is over goes to the other sources by weight.  The result is the
    one water level at which ``least(cap, level * weight)`` adds up to the sum.
    """
    everything = Window.partitionBy(F.lit(0))
    repeated = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("__weight", F.element_at(repeated, (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("__cap", F.col("source_size") * float(most)))
    upward = everything.orderBy(F.col("__cap") / F.col("__weight"), "source_no")
    earlier = upward.rowsBetween(Window.unboundedPreceding, -1)
    later = upward.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0)))
             / F.sum("__weight").over(later))
    return (sources.withColumn("__level", level)
            .withColumn("__level", F.max(F.when(F.col("__level") * F.col("__weight") <= F.col("__cap"), F.col("__level")))
                        .over(everything))
            .withColumn("target", F.least(F.col("__cap"), F.coalesce("__level", F.lit(0.0)) * F.col("__weight")))
            .select("source", "source_no", "source_size", "target"))


def _slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard, slot, source_no, pass, block, words``.

    ``words`` is how many of the block's words the slot takes: all of them,
    but for a source's last slot, which stops at the target.
    """
    whole = F.round("target").cast("long")
    ranges = (targets.where("source_size > 0")
              .withColumn("__blocks", F.ceil(F.col("source_size") / block_words))
              .withColumn("__full", F.floor(F.col("source_size") / block_words))
              .withColumn("__passes", F.floor(whole / F.col("source_size")))
              .withColumn("__rest", whole - F.col("__passes") * F.col("source_size"))
              .withColumn("__count", F.col("__passes") * F.col("__blocks") + F.ceil(F.col("__rest") / block_words))
              .withColumn("__end", F.sum("__count").over(Window.partitionBy(F.lit(0)).orderBy("source_no")))
              .withColumn("__from", F.col("__end") - F.col("__count")).where("__count > 0"))
    total = ranges.agg(F.max("__end")).first()[0] or 0
    pieces = ranges.withColumn("__piece", F.explode(F.sequence(
        F.floor(F.col("__from") / RANGE_PIECE), F.floor((F.col("__end") - 1) / RANGE_PIECE))))
    dealt = (targets.sparkSession.range(total).withColumnRenamed("id", "slot")
             .withColumn("__at", permuted(F.col("slot"), F.lit(total), F.lit(seed)))
             .withColumn("__piece", F.floor(F.col("__at") / RANGE_PIECE)))
    mine = (dealt.join(pieces, "__piece").where("__at >= __from and __at < __end")
            .withColumn("__nth", F.col("__at") - F.col("__from"))
            .withColumn("pass", F.least(F.floor(F.col("__nth") / F.col("__blocks")), F.col("__passes")))
            .withColumn("__nth", F.col("__nth") - F.col("pass") * F.col("__blocks")))
    last_pass = F.col("pass") == F.col("__passes")
    choices = F.when(last_pass, F.col("__full")).otherwise(F.col("__blocks"))
    left = F.col("__rest") - F.col("__nth") * block_words
    return mine.select(
        F.floor(F.col("slot") / SHARD_SLOTS).alias("shard"), (F.col("slot") % SHARD_SLOTS).alias("slot"), "source_no", "pass",
        F.when(F.col("__nth") < choices, permuted(F.col("__nth"), F.greatest(choices, F.lit(1)),
                                                 F.xxhash64(F.lit(seed), "source_no", "pass")))
        .otherwise(F.col("__full")).alias("block"),
        F.when(last_pass, F.least(left, F.lit(block_words))).otherwise(F.lit(block_words)).alias("words"))


def mix_documents(docs: DataFrame, identity: Sequence[str], weights: Sequence[float] = WEIGHTS,
                  most: float = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                  seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(documents, taken)`` for a mix of ``docs`` by ``source``.

    ``docs`` has ``source``, ``size`` (its words) and the ``identity`` columns
    that tell documents apart.  ``documents`` adds the source's size and
    target and the document's first word in its source, ``start``;
    ``(source_no, start)`` names a document that has words.  ``taken`` has one
    row for each piece of a document that a slot takes: the document's name,
    ``shard, slot, pass, first, words``, with ``first`` counted from the
    document's own first word.  A document without words is in no slot.
    Equal input gives an equal mix.
    """
    targets = source_targets(docs, weights, most)
    # A source is cut into buckets by document, so a large one is laid out by many tasks.
    buckets = 1 << 10
    same_source = F.col("source").eqNullSafe(F.col("__source"))
    placed = (docs.join(targets.withColumnRenamed("source", "__source"), same_source).drop("__source")
              .withColumn("__bucket", F.pmod(F.xxhash64(*identity), F.lit(buckets))))
    group = ["source_no", "__bucket"]
    before = (Window.partitionBy("source_no").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))
    shifts = (placed.groupBy(*group).agg(F.sum("size").alias("__words"))
              .withColumn("__shift", F.coalesce(F.sum("__words").over(before), F.lit(0))).drop("__words"))
    inside = Window.partitionBy(*group).orderBy(*identity).rowsBetween(Window.unboundedPreceding, -1)
    documents = (placed.withColumn("__inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
                 .join(shifts, group).withColumn("start", F.col("__inside") + F.col("__shift"))
                 .drop("__inside", "__shift", "__bucket"))
    pieces = (documents.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words),
        F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block")))
    block_start = F.col("block") * block_words
    low = F.greatest(F.col("start"), block_start)
    high = F.least(F.col("start") + F.col("size"), block_start + F.col("words"))
    taken = (_slots(targets, block_words, seed).join(pieces, ["source_no", "block"]).where(high > low)
             .select("source_no", "start", "shard", "slot", "pass", (low - F.col("start")).alias("first"),
                     (high - low).alias("words")))
    return documents, taken


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` and a hash of the text; a null text has no words."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("text").alias("text_hash"))


def mix_texts(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` as documents: a row for each pass in which it takes words of a document.

    A document that is taken whole keeps its text.  Of others, the taken words
    stay, in their order, with one space between them.  All columns are kept;
    ``n_chars``, if there, is counted anew.
    """
    documents, taken = mix_documents(stored(document_sizes(docs), "sizes"), ["doc_id", "text_hash"])
    names = documents.where("size > 0").select("source_no", "start", "size", F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    parts = (taken.join(names, ["source_no", "start"]).groupBy("source_no", "start", "pass", "size", "__id", "__hash")
             .agg(F.array_sort(F.collect_list(F.struct("first", "words"))).alias("__parts"), F.sum("words").alias("__words"))
             .select("__id", "__hash", "__parts", (F.col("__words") == F.col("size")).alias("__whole")))
    # Repeated rows take words each for itself, so their text is needed once.
    texts = docs.dropDuplicates(["doc_id", "text"])
    # As the only item of an array, the words are found once for each text, not for each part.
    words = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    taken_words = F.transform(words, lambda w: F.array_join(F.flatten(F.transform(
        "__parts", lambda p: F.slice(w, (p["first"] + 1).cast("int"), p["words"].cast("int")))), " "))
    chosen = F.element_at(taken_words, 1)
    mixed = texts.join(parts, texts["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(texts["text"]) == F.col("__hash"))).withColumn(
        "text", F.when(F.col("__whole"), F.col("text")).otherwise(chosen))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    sizes = stored(document_sizes(read_table(spark, root, "documents")), "sizes")
    documents, taken = mix_documents(sizes, ["doc_id", "text_hash"])
    sums = taken.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    worded = documents.where("size > 0").join(sums, ["source_no", "start"], "left")
    empty = documents.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return worded.unionByName(empty).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
