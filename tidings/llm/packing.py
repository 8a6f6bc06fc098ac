"""Pack documents into training sequences of bounded length.

Only the number of pieces of each length matters for the plan, and there are
no more lengths than tokens in a sequence, so the plan is made once from
these counts and then applied to all pieces by joins:

1. Large pieces, sorted by length, are cut into groups of equal count and
   each group's lengths are rounded up to its largest.
2. For these few sizes, a linear program finds how often to use which
   configuration of sizes; it is solved by column generation.
3. Actual pieces take the places of their group's size.
4. What is left, small pieces above all, goes where it fits best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.numbering import number_rows
from tidings.llm.stored import stored
from tidings.llm.tokens import token_ids, vocabulary
from tidings.sources.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Groups of equal count that the large lengths are rounded in.
GROUPS = 256
#: Pieces of up to this share of a sequence are small.
SMALL_SHARE = 1 / 3


class Run(NamedTuple):
    """Places for ``count`` pieces of one length, from the ``first``-th piece of that length.

    ``each`` of them follow one another in a sequence from ``offset``, the
    next ones in the sequence after it, and so on.
    """

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (how many pieces of each size) and how often to use each in full.

    The linear program "fewest sequences that hold the demand" starts from
    configurations of one size and takes in the one with the best price until
    none lowers the cost.  Fractions are cut off, so a few pieces stay over.
    """
    n = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    wanted = np.array(demand, float)
    for _ in range(20 * n):
        prices = np.linalg.solve(basis.T, np.ones(n))
        value, chosen = np.zeros(capacity + 1), np.zeros((capacity + 1, n), np.int16)
        for _ in range(capacity // min(sizes)):
            better, picks = value.copy(), chosen.copy()
            for i, size in enumerate(sizes):
                candidate = value[:capacity + 1 - size] + prices[i]
                at = np.flatnonzero(candidate > better[size:] + 1e-12) + size
                better[at] = candidate[at - size]
                picks[at] = chosen[at - size]
                picks[at, i] += 1
            value, chosen = better, picks
        if value[capacity] <= 1 + 1e-7:
            break
        entering = chosen[capacity].astype(float)
        use, direction = np.linalg.solve(basis, wanted), np.linalg.solve(basis, entering)
        ratios = np.full(n, np.inf)
        np.divide(np.maximum(use, 0), direction, out=ratios, where=direction > 1e-9)
        basis[:, int(np.argmin(ratios))] = entering
    use = np.floor(np.linalg.solve(basis, wanted) + 1e-6).astype(int)
    return [(basis[:, p].astype(int), int(use[p])) for p in range(n) if use[p] > 0]


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, in sequences numbered from 0."""
    runs: list[Run] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: ranges of sequences as (first, count)
    left: dict[int, list[tuple[int, int]]] = defaultdict(list)  # length: pieces without a place as (first, count)
    sequences = 0

    # Groups of equal count among the large lengths, each rounded up to its largest.
    large = sorted((n for n in counts if counts[n] and n > capacity * SMALL_SHARE), reverse=True)
    group_size = -(-sum(counts[n] for n in large) // groups)
    queues: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # size: pieces as (length, first, count)
    taken, size = group_size, 0
    for length in large:
        first = 0
        while first < counts[length]:
            if taken == group_size:
                taken, size = 0, length
            count = min(counts[length] - first, group_size - taken)
            queues[size].append((length, first, count))
            first, taken = first + count, taken + count
    for length, count in counts.items():
        if count and length not in large:
            left[length].append((0, count))

    # Actual pieces in the places of the configurations.
    sizes = list(queues)
    demand = [sum(count for *_, count in queues[s]) for s in sizes]
    for configuration, times in configurations(sizes, demand, capacity) if sizes else ():
        parts = [(sequences, times, 0)]  # sequences with the same filling as (first, count, filled)
        sequences += times
        for size, places in zip(sizes, configuration):
            for _ in range(places):
                filled = []
                for start, many, used in parts:
                    while many:
                        if not queues[size]:
                            filled.append((start, many, used))
                            break
                        length, first, count = queues[size].pop(0)
                        now = min(many, count)
                        if count > now:
                            queues[size].insert(0, (length, first + now, count - now))
                        runs.append(Run(length, first, now, 1, start, used))
                        filled.append((start, now, used + length))
                        start, many = start + now, many - now
                parts = filled
        for start, many, used in parts:
            room[capacity - used].append((start, many))
    for queue in queues.values():
        for length, first, count in queue:
            left[length].append((first, count))

    # The rest where it fits best, longest first.
    for length in sorted(left, reverse=True):
        for first, count in left[length]:
            while count:
                free = next((r for r in range(length, capacity + 1) if room[r]), None)
                if free is None:
                    free, many = capacity, -(-count // (capacity // length))
                    room[capacity].append((sequences, many))
                    sequences += many
                start, many = room[free].pop()
                each = free // length
                used = min(many, -(-count // each))
                now = min(count, used * each)
                runs.append(Run(length, first, now, each, start, capacity - free))
                last = now - (used - 1) * each
                if many > used:
                    room[free].append((start + used, many - used))
                if used > 1:
                    room[free - each * length].append((start, used - 1))
                room[free - last * length].append((start + used - 1, 1))
                first, count = first + now, count - now
    return runs


def token_pieces(docs: DataFrame, vocabulary_text: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of all documents, in pieces of at most ``capacity`` tokens.

    A document's ids end with the end-of-document id; a null text is empty and
    gives that id alone.  Only longer documents are cut, so that all pieces
    but the first are full.  ``ids`` holds little-endian unsigned 32-bit ids.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.append(token_ids(text, vocabulary_text), np.array([END_OF_DOCUMENT], "<u4"))
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = end - capacity if piece else 0
                        rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, identity: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece.

    ``length`` is between 1 and ``capacity``.  Pieces equal in ``identity``
    take each other's places.  ``pieces`` is read twice; store it if it is
    costly to make.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # As an Arrow table the plan reaches Spark without passing through Python workers.
    columns = ("__length", "__first", "__count", "__each", "__sequence", "__place")
    runs = pieces.sparkSession.createDataFrame(pa.table(
        {c: pa.array(v, pa.int64()) for c, v in zip(columns, list(zip(*plan(counts, capacity))) or [[]] * len(columns))}))
    numbered = number_rows(pieces, ["length"], identity, "__nth")
    nth = F.col("__nth") - F.col("__first")
    # The plan has a few rows for each possible length.
    placed = numbered.join(F.broadcast(runs), (F.col("length") == F.col("__length")) & (nth >= 0) & (nth < F.col("__count")))
    return (placed.withColumn("sequence_id", F.col("__sequence") + F.floor(nth / F.col("__each")))
            .withColumn("offset", F.col("__place") + nth % F.col("__each") * F.col("length"))
            .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset"))


def packed_documents(spark: SparkSession, root: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, root, "documents"), vocabulary(), capacity)
    slim = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(slim, ["doc_id", "piece", "start", "ids_crc32"], capacity)
