"""A hash tree over a table, so that any row can be proved unchanged.

Each row has a digest, the leaf.  Within a part of the table, such as a
source, leaves stand in order; every 16 nodes that follow each other become
one node of the next level, up to the part's root.  The roots of the parts
lead to the table's root in the same way.

The upper levels take a butterfly exchange.  A block of leaves is hashed by
one task.  In round ``r`` a block then swaps its ancestor with blocks whose
numbers differ in the ``r``-th digit to the base 16, and each of them hashes
the common parent for itself.  After the last round every block knows the
root and the digests beside its path, so nothing has to be sent down again.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.stored import stored

FANOUT = 16
#: Levels that one task hashes: a block has ``FANOUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 3
#: Length of a digest.
DIGITS = 64

PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256, as hexadecimal text, of the values of a row.

    A value counts as its length in bytes, a colon and its text; null as ``-``.
    So no two different rows give the same input to the hash.
    """
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*(part(F.col(c) if isinstance(c, str) else c) for c in columns)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the digests of ``proof``; equal to the table's root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in ``proof``, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _parent(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _placed(leaves: DataFrame, order: Sequence[str], levels: int) -> DataFrame:
    """``leaves`` (``part, leaf`` and more) with ``block, place`` in it and ``count``, the leaves of the part.

    Rows are sorted over the whole cluster and numbered task by task, so a
    part of any size is numbered by many tasks.
    """
    by = ["part", *order]
    rows = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("row", 33).alias("task")
    pieces = rows.groupBy("part", task).agg(F.min("row").alias("low"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("part")
    pieces = pieces.select("part", "task", F.sum("rows").over(whole).alias("count"), (
        F.sum("rows").over(whole.orderBy("task")) - F.col("rows") - F.col("low")).alias("shift"))
    place = F.col("row") + F.col("shift")
    size = FANOUT ** levels
    return (rows.withColumn("task", task).join(pieces, ["part", "task"])
            .withColumn("block", F.floor(place / size)).withColumn("place", (place % size).cast("int"))
            .drop("row", "task", "shift"))


def _climb(leaves: list[str], count: int, levels: int) -> list[list[str]]:
    """The nodes of a block, level by level, up to the block's own node; ``count`` is the number of leaves in the part."""
    found = [leaves]
    while count > 1 and len(found) <= levels:
        found.append([_parent(found[-1][i:i + FANOUT]) for i in range(0, len(found[-1]), FANOUT)])
        count = -(-count // FANOUT)
    return found


def _exchanged(placed: DataFrame, levels: int) -> DataFrame:
    """``part, block, node, proof`` for each block: the part's root, and the digests beside the path from the block to it."""
    def top(rows: pa.Table) -> pa.Table:
        leaves = rows.sort_by("place")["leaf"].to_pylist()
        return rows.select(["part", "block", "count"])[:1].append_column("node", pa.array(_climb(leaves, rows["count"][0].as_py(), levels)[-1]))

    blocks = stored(placed.select("part", "block", "place", "count", "leaf").groupBy("part", "block").applyInArrow(
        top, "part string, block long, count long, node string"), "blocks")
    blocks = blocks.withColumn("blocks", F.ceil(F.col("count") / FANOUT ** levels)).withColumn("proof", F.array().cast(PROOF))
    most, stride = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while stride < most:
        blocks = stored(_round(blocks, stride), "exchanged")
        stride *= FANOUT
    return blocks.select("part", "block", "node", "proof")


def _round(blocks: DataFrame, stride: int) -> DataFrame:
    """``blocks`` after one exchange, in which a node has up to ``stride`` blocks.

    Each block hears of every node in its run of 16 from one of that node's
    blocks.  The last node may have fewer blocks, which then speak to several.
    """
    own = F.floor(F.col("block") / stride)
    first = own - own % FANOUT
    last = F.least(first + FANOUT - 1, F.floor((F.col("blocks") - 1) / stride))
    speakers = F.least(F.lit(stride), F.col("blocks") - F.col("other") * stride)
    heard = (blocks.where(F.col("blocks") > stride).select("part", "block", "blocks", own.alias("own"), F.explode(F.sequence(first, last)).alias("other"))
             .withColumn("speaker", F.col("other") * stride + F.col("block") % stride % speakers))
    said = blocks.select("part", F.col("block").alias("speaker"), F.col("node").alias("said"))
    run = (heard.join(said, ["part", "speaker"]).groupBy("part", "block", "own")
           .agg(F.array_sort(F.collect_list(F.struct("other", "said"))).alias("run")))

    def joined(keep: Column | None = None) -> Column:
        nodes = F.col("run") if keep is None else F.filter("run", lambda n: keep(n["other"]))
        return F.array_join(F.transform(nodes, lambda n: n["said"]), "")

    level = F.struct(joined(lambda other: other < F.col("own")).alias("left"), joined(lambda other: other > F.col("own")).alias("right"))
    parents = run.select("part", "block", F.sha2(joined(), 256).alias("parent"), level.alias("level"))
    return blocks.join(parents, ["part", "block"], "left").select(
        "part", "block", "blocks", F.coalesce("parent", "node").alias("node"),
        F.when(F.col("parent").isNull(), F.col("proof")).otherwise(F.concat("proof", F.array("level"))).alias("proof"))


def _proved(placed: DataFrame, above: DataFrame, keep: Sequence[str], levels: int) -> DataFrame:
    """The columns ``keep`` of each leaf, those of its block in ``above``, and its whole ``proof``."""
    names = [c for c in above.columns if c not in ("part", "block", "proof")]
    fields = [placed.schema[c] for c in keep] + [above.schema[c] for c in names]
    proofs_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def prove(leaves: pa.Table, uppers: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        upper = uppers.to_pylist()[0]
        rest = [(level["left"], level["right"]) for level in upper["proof"]]
        proofs: list[list[tuple[str, str]]] = [[] for _ in range(len(leaves))]
        step = 1
        for nodes in _climb(leaves["leaf"].to_pylist(), leaves["count"][0].as_py(), levels)[:-1]:
            runs = ["".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
            for i, proof in enumerate(proofs):
                run, at = divmod(i // step, FANOUT)
                proof.append((runs[run][:at * DIGITS], runs[run][(at + 1) * DIGITS:]))
            step *= FANOUT
        found = leaves.select(list(keep))
        for name in names:
            found = found.append_column(name, pa.array([upper[name]] * len(leaves)))
        return found.append_column("proof", pa.array([proof + rest for proof in proofs], proofs_type))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    key = ["part", "block"]
    return placed.groupBy(*key).cogroup(above.groupBy(*key)).applyInArrow(prove, f"{schema}, proof {PROOF}")


def manifest(docs: DataFrame, leaf: Column, part: str = "source", key: str = "doc_id", also: Sequence[str] = (),
             levels: int = BLOCK_LEVELS) -> DataFrame:
    """``key, leaf, subroot, root, proof`` and the columns ``also`` for each row of ``docs``.

    ``leaf`` is a digest of the row.  Leaves are ordered by ``key`` within each
    value of ``part``; null comes first in both, and rows with equal keys are
    ordered by their leaves.  ``subroot`` is the part's root.  ``proof`` has a
    struct for each level up to ``root``, with the digests before (``left``)
    and after (``right``) the own one in its run of 16.
    """
    # A letter before the name keeps '' apart from null and leaves the order as it is.
    part_key = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("part")
    leaves = stored(docs.select(part_key, F.col(key), leaf.alias("leaf"), *also), "digests")
    placed = _placed(leaves, [key, "leaf"], levels)
    blocks = _exchanged(placed, levels).withColumnRenamed("node", "subroot")
    tops = _placed(blocks.where("block = 0").select(F.lit("").alias("part"), F.col("part").alias("name"), F.col("subroot").alias("leaf")), ["name"], levels)
    parts = _proved(tops, _exchanged(tops, levels).withColumnRenamed("node", "root"), ["name"], levels).select(
        F.col("name").alias("part"), "root", F.col("proof").alias("above"))
    joined = blocks.join(parts, "part").withColumn("proof", F.concat("proof", "above")).drop("above")
    return _proved(placed, joined, [key, "leaf", *also], levels)
