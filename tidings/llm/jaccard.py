"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

Each n-gram of a document flips one bit of the document's sketch, so two
sketches differ in no more bits than the two sets differ in n-grams.  Sets as
similar as asked for differ in at most ``d`` n-grams, where ``d`` follows from
their sizes.  The join is exact and has four steps:

1. In each band of similar sizes, n-grams are dealt to segments, so many that
   more than ``d`` have any.  At least one of these is equal in both documents
   of a similar pair, so pairs are found by joining on the digests of
   segments.  Within a segment's
   documents, each is paired with the first one only; documents with the same
   first partner form a family.  As many segments as a document has beyond
   those needed are left out, from the largest families first: these hold what
   many texts quote.
2. Sketches of a family are compared with that of its first document; only
   those that are not near it are compared with the whole family.  The near
   pairs kept are those needed to join what near sketches join.
3. Each document is compared by its n-grams with the first one that it is near
   to, which gives true links.  Only where that leaves near documents apart,
   they are compared with all documents around them.
4. Documents reached by links share a component.

Equal sets are joined beforehand and take part once.  So a family of near
copies takes work in proportion to its size.  Comparisons within a group are
made in blocks of bounded size, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.shared import split_by
from tidings.llm.stored import discard, stored
from tidings.llm.wordhash import hashed_words, mixed, run_hashes, slices
from tidings.operators.graph import connected_components
from tidings.sources.tables import read_table

#: Sizes in one band differ by less than this factor; similarities below its inverse are not supported.
BAND_GROWTH = 1.25
#: Sets are compared in blocks of two parts; each has at most so many sets, and bytes unless a single set has more.
PART_SETS = 500
PART_BYTES = 4 << 20
#: Sketch bits or n-grams that a block works on at a time.
COLUMNS = 4096
#: Pairs with one first set that are compared in a row.
PARENT_PAIRS = 4096
#: Sketch bits for each n-gram that two similar sets may differ in.
BITS_PER_DIFFERENCE = 8
#: The last bits of a segment's digest are the number of its band.
BAND_BITS = 7
#: Sets that a task remembers, to give the segments of a repeated one only once.
MOST_SEEN = 100_000

SKETCHES = ("doc_id long, text_hash long, size long, set_id long, own boolean, band int, bits array<long>, "
            "segments array<long>, spare int")


def shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number and the sorted distinct hashes of its n-grams of ``words`` lower-case words.

    A shorter text is one n-gram; a text without words has none.
    """
    for first, hashes, bounds in hashed_words(texts, lower=True):
        for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = hashes[start:end]
            at = np.arange(max(min(len(own), 1), len(own) - words + 1))
            yield first + i, np.unique(run_hashes(own, at, np.minimum(at + words, len(own))))


def _bands(percent: int) -> Iterator[tuple[int, int, int]]:
    """For each band its first size, the next band's, and how many n-grams a similar pair may differ in."""
    first = 1
    while True:
        after = max(first + 1, int(np.ceil(first * BAND_GROWTH)))
        yield first, after, 2 * (after - 1) * (100 - percent) // (100 + percent)
        first = after


def _segments(grams: np.ndarray, band: int, differences: int) -> tuple[np.ndarray, int]:
    """Digests of the filled segments, of which one at least is equal in any similar set of the band.

    The number returned with them says how many more than one are equal.

    That holds when one set of the pair fills more segments than its n-grams
    may differ in.  A set that does not deals its n-grams again by another
    hash, and keeps all attempts: the two sets meet in the last attempt of the
    one that needs fewer.
    """
    found, segments = [], differences + differences // 5 + 2
    for attempt in count():
        dealt = np.sort(mixed(grams + np.uint64(attempt))) if attempt else grams
        ends = np.searchsorted(dealt, np.arange(1, segments, dtype=np.uint64) * np.uint64((1 << 64) // segments))
        edges = np.concatenate([[0], ends, [len(dealt)]])
        filled = np.flatnonzero(np.diff(edges))
        parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mixed(dealt))])
        place = mixed(np.uint64((band << 40) + (attempt << 32)) + filled.astype(np.uint64))
        digests = mixed((parity[edges[filled + 1]] ^ parity[edges[filled]]) + place)
        found.append(digests >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band))
        if len(filled) > differences:
            # Of several attempts, a similar set may have made only the first.
            return np.concatenate(found), 0 if attempt else len(filled) - differences - 1


def _set_id(grams: np.ndarray) -> int:
    """One number for a set, whatever the order of its n-grams."""
    both = mixed(np.array([np.sum(grams), np.bitwise_xor.reduce(mixed(grams))], np.uint64))
    return int(mixed(both[:1] * np.uint64(3) + both[1:]).astype(np.int64)[0])


def sketched(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row for each document and each band that it is compared in, with its sketch and segments.

    ``own`` marks the band of the document's size; a larger partner may be in
    the next band.  A document without n-grams has size 0 and band -1.  Sets
    that repeat within a batch carry their segments once.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, drawn, seen = [], _bands(percent), set()
        for batch in slices(batches):
            ids, hashes = batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()
            rows = []
            for i, grams in shingles(batch["text"], words):
                size = len(grams)
                if not size:
                    rows.append((ids[i], hashes[i], 0, 0, True, -1, [], [], 0))
                    continue
                while not bands or bands[-1][0] * percent <= size * 100:
                    bands.append(next(drawn))
                set_id = _set_id(grams)
                for band, (first, after, differences) in enumerate(bands):
                    if size < after and size * 100 >= first * percent:
                        width = 1 << max(6, (BITS_PER_DIFFERENCE * differences).bit_length())
                        flipped = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                        # Where no n-gram may differ, only equal sets are similar.
                        segments, spare = _segments(grams, band, differences) if differences and set_id not in seen else ([], 0)
                        rows.append((ids[i], hashes[i], size, set_id, size >= first, band,
                                     np.packbits(flipped.astype(np.uint8)).view(np.int64), np.asarray(segments, np.uint64).astype(np.int64), spare))
                seen.add(set_id)
            if len(seen) > MOST_SEEN:
                seen.clear()
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)],
                                             names=[field.split()[0] for field in SKETCHES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string")).mapInArrow(sketch, SKETCHES)


def _first_partners(sketches: DataFrame) -> DataFrame:
    """``band, first, set_id``: sets with an equal segment, each with the smallest of them.

    Similar sets have one equal segment more than either can spare.  So if all
    sets leave out segments in one order, and none more than it can spare, an
    equal one is left in both.  Segments of the largest families go first.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = first = None  # of the last row so far
        for batch in batches:
            if batch.num_rows:
                segments, ids = (batch[c].to_numpy() for c in ("segment", "set_id"))
                new = np.concatenate([segments[:1] != segment, segments[1:] != segments[:-1]])
                at = np.cumsum(new)
                firsts = np.concatenate([[first or 0], ids[new]])[at]
                segment, first = segments[-1], firsts[-1]
                other = (firsts != ids) & np.concatenate([[True], new[1:] | (ids[1:] != ids[:-1])])
                _, begins = np.unique(at[other], return_index=True)  # the first set counts its segment too
                pairs = np.stack([segments & (1 << BAND_BITS) - 1, firsts, ids], axis=1)[other]
                pairs, shared = np.unique(np.concatenate([pairs, pairs[begins][:, [0, 1, 1]]]), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].astype(np.int32)), pa.array(pairs[:, 1]), pa.array(pairs[:, 2]), pa.array(shared)],
                                                 names=["band", "first", "set_id", "shared"])

    keys = sketches.select("set_id", F.explode("segments").alias("segment"))
    links = stored(keys.repartition("segment").sortWithinPartitions("segment", "set_id")
                   .mapInArrow(pair, "band int, first long, set_id long, shared long")
                   .groupBy("band", "first", "set_id").agg(F.sum("shared").alias("shared")), "segment-links")
    families = links.groupBy("band", "first").agg(F.count(F.lit(1)).alias("sets"))
    spare = sketches.where("spare > 0").groupBy("band", "set_id").agg(F.max("spare").alias("spare"))
    largest_first = Window.partitionBy("band", "set_id").orderBy(F.desc("sets"), "first").rowsBetween(Window.unboundedPreceding, 0)
    return (links.join(families, ["band", "first"]).withColumn("left_out", F.sum("shared").over(largest_first))
            .join(spare, ["band", "set_id"], "left").where("first != set_id and left_out > coalesce(spare, 0)")
            .select("band", "first", "set_id"))


def _differences(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """In how many bits each sketch of ``left`` differs from each of ``right``."""
    left, right = (np.stack(bits).view(np.uint8) for bits in (left, right))
    apart = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], COLUMNS // 8):
        ours, theirs = (np.unpackbits(bits[:, start:start + COLUMNS // 8], axis=1).astype(np.float32) for bits in (left, right))
        apart += ours.sum(axis=1)[:, None] + theirs.sum(axis=1)[None, :] - 2 * (ours @ theirs.T)
    return apart


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``left`` has in common with each of ``right``."""
    sets = [*left, *right]
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner, order = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    both = np.zeros((len(left), len(right)))
    for start in range(0, len(values), COLUMNS):
        low, high = np.searchsorted(code, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[low:high], code[low:high] - start] = 1
        both += has[:len(left)] @ has[len(left):].T
    return both


def _joining(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and of ``right`` (labels) that are near, as few as join all labels that near rows join."""
    i, j = np.nonzero(near & (left[:, None] != right[None, :]))
    if not len(i):
        return i, j
    labels, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    pair = np.full((len(labels), len(labels)), -1)  # one pair of rows for each pair of labels
    pair[at[i], at[len(left) + j]] = pair[at[len(left) + j], at[i]] = i * len(right) + j
    found, open_ = [], np.ones(len(labels), bool)
    for root in np.unique(at[i]):
        frontier = np.array([root]) if open_[root] else ()
        open_[root] = False
        while len(frontier):
            rest = np.flatnonzero(open_)
            joins = pair[np.ix_(frontier, rest)]
            reached = (joins >= 0).any(axis=0)
            found.append(joins[(joins[:, reached] >= 0).argmax(axis=0), np.flatnonzero(reached)])
            frontier = rest[reached]
            open_[frontier] = False
    return np.divmod(np.concatenate(found), len(right))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of each ``block``, which follow one another but may begin in one batch and end in another."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
            block = rows["block"].to_numpy()
            bounds = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(block)]
            *whole, held = (rows.slice(start, end - start) for start, end in zip(bounds[:-1], bounds[1:]))
            yield whole
    if held:
        yield [held]


def _joined_in_blocks(blocks: DataFrame, group: list[str], values: str,
                      near: Callable[[list[np.ndarray], list[np.ndarray], np.ndarray], np.ndarray]) -> DataFrame:
    """``a, b`` (``a < b``): pairs of sets that join what ``near`` joins in any of ``blocks``.

    ``near`` gets the ``values`` of the sets on the left and on the right,
    and the sums of their sizes.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _whole_blocks(batches):
            found = [np.zeros((2, 0), np.int64)]
            for rows in whole:
                on_left = rows["left"].to_numpy(zero_copy_only=False)
                ids, labels, sizes = (rows[c].to_numpy() for c in ("set_id", "label", "size"))
                flat, bounds = rows[values].values.to_numpy(), rows[values].offsets.to_numpy()
                sets = [flat[start:end] for start, end in zip(bounds[:-1], bounds[1:])]
                left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
                if not len(left) or not len(right):
                    continue
                i, j = _joining(labels[left], labels[right], near(
                    [sets[k] for k in left], [sets[k] for k in right], sizes[left][:, None] + sizes[right][None, :]))
                found.append(np.sort([ids[left][i], ids[right][j]], axis=0))
            pairs = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return (blocks.select(F.xxhash64(*group, "part", "other").alias("block"), "left", "set_id", "label", "size", values)
            .repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long"))


def _blocks(members: DataFrame, group: list[str], size: Column) -> DataFrame:
    """``members`` (``group, set_id, label, open``) dealt to blocks where each open one meets all of its group.

    A block has the open sets of one part, marked ``left``, and all sets of
    another.  A hash deals sets to so many parts that these have about
    ``PART_SETS`` sets and ``PART_BYTES`` at most, by ``size``, the bytes of each.
    """
    step = F.greatest(size, F.lit(PART_BYTES // PART_SETS)).cast("long")
    parts = members.groupBy(*group).agg(
        F.ceil(F.sum(step) / PART_BYTES).alias("__all"), F.ceil(F.sum(F.when(F.col("open"), step)) / PART_BYTES).alias("__open"),
        F.count(F.lit(1)).alias("__sets")).where("__open > 0 and __sets > 1")
    draw, first = F.xxhash64("set_id"), F.lit(0).cast("long")
    own, among = F.pmod(draw, "__open"), F.pmod(draw, "__all")

    def place(left: bool, part: Column, other: Column) -> Column:
        return F.struct(F.lit(left).alias("left"), part.alias("part"), other.alias("other"))

    on_left = F.transform(F.sequence(first, F.col("__all") - 1), lambda other: place(True, own, other))
    on_right = F.transform(F.sequence(first, F.col("__open") - 1), lambda part: place(False, part, among))
    places = F.when(F.col("open"), F.concat(on_left, on_right)).otherwise(on_right)
    return members.join(parts, group).withColumn("__place", F.explode(places)).select(*members.columns, "__place.*").drop("open")


def _near_pairs(sketches: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs of sets with near sketches that join all sets which similar pairs can join.

    A family's sets are first compared with the one that they all met.  Those
    not near it are then compared with the whole family.
    """
    family = ["band", "first"]
    partners = stored(_first_partners(sketches), "partners")
    bits = stored(sketches.where("size > 0").select("band", "set_id", "size", "bits").dropDuplicates(["set_id", "band"]), "bits")
    firsts = bits.select("band", F.col("set_id").alias("first"), F.col("size").alias("__size"), F.col("bits").alias("__bits"))
    flipped = F.aggregate(F.zip_with("bits", "__bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    stars = stored(partners.join(bits, ["set_id", "band"]).join(firsts, family).select(
        *family, "set_id", "size", "bits", (flipped * (100 + percent) > (F.col("size") + F.col("__size")) * (100 - percent)).alias("open")), "stars")

    members = stars.withColumn("label", F.when(F.col("open"), F.col("set_id")).otherwise(F.col("first")))
    blocks = _blocks(members, family, F.col("size") * (BITS_PER_DIFFERENCE / 8))
    others = _joined_in_blocks(blocks, family, "bits", lambda left, right, total: (
        _differences(left, right) * (100 + percent) <= total * (100 - percent)))
    near = stored(stars.where("not open").select(F.col("first").alias("a"), F.col("set_id").alias("b")).unionByName(others).distinct(), "near")
    discard(partners, bits, stars)
    return near


def _with_grams(docs: DataFrame, texts: DataFrame, words: int, uses: DataFrame) -> DataFrame:
    """``uses`` (``set_id`` and more) with ``grams``, the n-grams of each set.

    ``texts`` has one ``text_hash`` for each ``set_id``.  Only these texts are read again.
    """
    columns = [c for c in uses.columns if c != "set_id"]
    wanted = stored(uses.groupBy("set_id").agg(F.collect_list(F.struct(*columns)).alias("uses")).join(texts, "set_id"), "uses")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s.view(np.int64) for _, s in shingles(batch["text"], words)]
            bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["set_id"], batch["uses"], pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int64), *found]))],
                                             names=["set_id", "uses", "grams"])

    keyed = docs.select(F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    chosen, _ = split_by(keyed, F.col("text_hash"), wanted, F.col("text_hash"))
    kinds = wanted.select("set_id", "uses", F.array(F.lit(0).cast("long")).alias("grams")).schema
    return (chosen.dropDuplicates(["text_hash"]).join(wanted, "text_hash").select("set_id", "uses", "text").mapInArrow(grams, kinds)
            .select("set_id", "grams", F.explode("uses").alias("use")).select("set_id", "grams", "use.*"))


def _similar_pairs(pairs: DataFrame, docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar."""
    many = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PARENT_PAIRS).alias("__parts")).where("__parts > 1")
    keyed = pairs.join(many, "a", "left").withColumn("part", F.pmod(F.xxhash64("b"), F.coalesce("__parts", F.lit(1))))
    uses = (keyed.select(F.col("b").alias("set_id"), "a", "part", F.lit(1).alias("second"))
            .unionByName(keyed.select(F.col("a").alias("set_id"), "a", "part", F.lit(0).alias("second")).distinct()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None  # the n-grams of the last ``a``
        for batch in slices(batches):
            ids, ours, second = (batch[c].to_numpy() for c in ("set_id", "a", "second"))
            bounds, values, found = batch["grams"].offsets.to_numpy(), batch["grams"].values.to_numpy(), []
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = values[start:end].view(np.uint64)
                if second[i]:
                    both = np.count_nonzero(first[np.minimum(np.searchsorted(first, own), len(first) - 1)] == own)
                    if 100 * both >= percent * (len(first) + len(own) - both):
                        found.append(i)
                else:
                    first = own.copy()
            yield pa.RecordBatch.from_arrays([pa.array(ours[found]), pa.array(ids[found])], names=["a", "b"])

    return (_with_grams(docs, texts, words, uses).repartition("a", "part").sortWithinPartitions("a", "part", "second")
            .select("set_id", "a", "second", "grams").mapInArrow(compare, "a long, b long"))


def _components(edges: DataFrame, name: str) -> DataFrame:
    """``set_id`` and ``name``, the smallest set that it is joined to, for all sets in ``edges``."""
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    return connected_components(nodes, edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))).select(
        F.col("node").alias("set_id"), F.col("component").alias(name))


def _groups(near: DataFrame, docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id, group``: the sets that similar pairs join; ``near`` has pairs that join all of them, and others.

    Each set is compared with the smallest that it is near to.  That joins
    most groups.  Where near sets are still apart, those outside the largest
    group are compared with all sets around.
    """
    links = stored(_similar_pairs(near.groupBy("b").agg(F.min("a").alias("a")), docs, texts, words, percent), "links")
    groups = stored(_components(links, "group"), "groups")
    labels = stored(near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct().join(groups, "set_id", "left").select(
        "set_id", F.coalesce("group", "set_id").alias("label")), "labels")
    apart = near
    for end in ("a", "b"):
        apart = apart.join(labels.withColumnRenamed("set_id", end), end).withColumn(end, F.col("label")).drop("label")
    apart = stored(apart.where("a != b").distinct(), "apart")
    if apart.isEmpty():
        return groups

    around = stored(labels.join(_components(apart, "cluster").withColumnRenamed("set_id", "label"), "label")
                    .join(texts, "set_id"), "around")
    largest = (around.groupBy("cluster", "label").count().groupBy("cluster")
               .agg(F.max_by("label", F.struct("count", "label")).alias("__largest")))
    members = around.join(largest, "cluster").withColumn("open", F.col("label") != F.col("__largest")).drop("__largest", "text_hash")

    def similar(left: list[np.ndarray], right: list[np.ndarray], total: np.ndarray) -> np.ndarray:
        both = _intersections(left, right)
        return 100 * both >= percent * (total - both)

    blocks = _with_grams(docs, texts, words, _blocks(members, ["cluster"], F.col("size") * 8))
    more = _joined_in_blocks(blocks, ["cluster"], "grams", similar)
    return stored(_components(stored(links.unionByName(more), "all-links"), "group"), "all-groups")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of each row of ``docs`` (``doc_id, text``): ``doc_id, text_hash, n_shingles, set_id, group, component_id``.

    Two documents are linked when their sets of n-grams of ``words`` words
    have a Jaccard similarity of at least ``percent`` %.  ``component_id`` is
    the smallest ``doc_id`` that links reach, the document's own included, and
    ``group`` names the component.  A document without words has no n-grams,
    no links and no group.  A null ``doc_id`` is never the smallest.
    """
    if percent * BAND_GROWTH < 100:
        raise ValueError(f"similarities below {100 / BAND_GROWTH:g} % are not supported")
    sketches = stored(sketched(docs, words, percent), "sketches")
    documents = stored(sketches.where("own").select("doc_id", "text_hash", "size", "set_id"), "sets")
    near = _near_pairs(sketches, percent)
    discard(sketches)
    # One text for each set that is near another.
    sets = near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct()
    texts = stored(documents.join(sets, "set_id").groupBy("set_id").agg(F.min("text_hash").alias("text_hash"), F.min("size").alias("size")), "texts")
    groups = _groups(near, docs, texts, words, percent)

    firsts = documents.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = firsts.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    several = named.join(groups.select("set_id"), "set_id", "left_semi").groupBy("group").agg(F.min("first_id").alias("least_id"))
    labels = named.join(several, "group", "left").select("set_id", "group", F.coalesce("least_id", "first_id").alias("component_id"))
    return documents.join(labels, "set_id", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), "set_id", "group",
        F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each component of similar documents: that with the smallest ``doc_id``.

    A null ``doc_id`` counts as the largest.  Documents without words all stay.
    """
    last = F.lit((1 << 63) - 1)
    found = similar_documents(docs.select("doc_id", "text"), words, percent).where("group is not null")
    keyed = found.select("group", F.coalesce("doc_id", last).alias("__id"), F.col("text_hash").alias("__hash"))
    first = keyed.groupBy("group").agg(F.min(F.struct("__id", "__hash")).alias("first"), F.count(F.lit(1)).alias("rows"))
    extra = stored(keyed.join(first.where("rows > 1"), "group").groupBy("__id", "__hash", "first").count().select(
        "__id", "__hash", (F.struct("__id", "__hash") != F.col("first")).alias("__other"), F.col("count").alias("__copies")), "similar")
    marked, alone = split_by(docs, F.xxhash64("text"), extra, F.col("__hash"))
    key = (F.coalesce(marked["doc_id"].cast("long"), last) == F.col("__id")) & (F.xxhash64(marked["text"]) == F.col("__hash"))
    kept = marked.join(extra, key, "left").drop("__id", "__hash").where("not coalesce(__other, false)")
    single = kept.where("coalesce(__copies, 1) = 1").drop("__other", "__copies")
    repeated = kept.where("__copies > 1").drop("__other", "__copies").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(single).unionByName(repeated)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's component of links at 85 % similarity of its 4-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")
