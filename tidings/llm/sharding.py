"""Placement of rows on weighted shards through a tree of regions and racks.

Every row descends from the root to a region, a rack and a shard.  On each
level all children draw a number from a hash of the row's key and their own
name, scaled by their weight, and the smallest draw wins.  A child's draw
depends on nothing but its name and weight, so changing the weights of one
subtree moves rows only into or out of that subtree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.numbering import number_rows
from tidings.sources.tables import read_table


class Shard(NamedTuple):
    """One shard, the rack and region that hold it, and its weight."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards in full racks; regions hold ``racks`` racks each."""
    return [Shard(n // (racks * per_rack), n // per_rack, n) for n in range(shards)]


def grow(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard in a region of its own.

    Only the new region's weight changes, and it holds nothing but the new
    shard, so every row that moves goes to the new shard.
    """
    top = Shard(*(max(column, default=-1) + 1 for column in ([s[i] for s in tree] for i in range(3))), weight)
    return [*tree, top]


def _pick(key: Column, children: Column) -> Column:
    """The child (a struct of name, id, weight) with the smallest weighted draw."""
    def draw(child: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(key, child["name"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["id"].alias("id"))
    return F.array_min(F.transform(children, draw))["id"]


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number of each ``key``; a null key is a key like any other.

    Shards of weight 0 take no rows.
    """
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")
    children: list[dict[int, dict[int, float]]] = [defaultdict(lambda: defaultdict(float)) for _ in range(3)]
    for s in live:
        for level, (parent, child) in enumerate(((0, s.region), (s.region, s.rack), (s.rack, s.shard))):
            children[level][parent][child] += s.weight
    node = F.lit(0)
    for level, parents in zip(("region", "rack", "shard"), children):
        options = F.create_map(*[x for parent, weights in parents.items() for x in (
            F.lit(parent), F.array(*[F.struct(F.lit(f"{level} {n}").alias("name"), F.lit(n).alias("id"),
                                              F.lit(w).alias("weight")) for n, w in weights.items()]))])
        node = _pick(key, F.element_at(options, node))
    return node.cast("int")


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard by ``doc_id``, its place there, and its shard after adding one more.

    ``size`` is the text's UTF-8 length plus 8 (a null text counts as empty).
    ``slot`` numbers a shard's documents from 0.  Rows that share a ``doc_id``
    share its shard; each has a slot of its own.
    """
    tree = even_tree(shards)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), place(F.col("doc_id"), tree).alias("shard"),
        place(F.col("doc_id"), grow(tree)).alias("grown_shard"))
    return number_rows(docs, ["shard"], ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
