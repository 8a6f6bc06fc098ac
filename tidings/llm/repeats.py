"""Remove long passages that repeat from earlier documents.

A passage of 50 words contains several whole blocks of any row of blocks that
is laid over its document from the start.  So that not every block has to be
looked up, only the one with the smallest hash of each such run of blocks is
an anchor.  The same choice among a document's rolling windows, at every
position, finds the anchor again wherever the passage begins.

Documents that share an anchor are read again.  Around the anchors, every
window of 50 words is compared by its hash, and the windows that an earlier
document has too join up to the longest repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.shared import split_by
from tidings.llm.stored import discard, stored
from tidings.llm.wordhash import hashed_words, run_hashes, slices
from tidings.sources.tables import read_table

WINDOW_WORDS = 50
BLOCK_WORDS = 8
#: A null doc_id counts as later than all others.
LAST_ID = (1 << 63) - 1
#: Keys counted as frequent, found from one row in ``DRAWN``.
FREQUENT_KEYS = 1000
DRAWN = 64


def _each_text(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The number and the word hashes of each text of ``batch``."""
    for first, hashes, bounds in hashed_words(batch["text"]):
        for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield first + i, hashes[start:end]


def _batch(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """One batch of the pieces of each column."""
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=names)


def anchors(docs: DataFrame, window: int = WINDOW_WORDS, block: int = BLOCK_WORDS) -> DataFrame:
    """``anchor, id, part, first, last, reference`` of ``docs`` (``id, part, text``); texts shorter than ``window`` have none.

    ``first`` and ``last`` are word positions.  They differ where an anchor
    comes again within ``window`` words, so that text which says the same over
    and over has few rows.  ``reference`` marks blocks counted from the start.
    ``window`` is at least twice ``block`` less one.
    """
    run = (window - block + 1) // block  # whole blocks in any window
    if run < 1:
        raise ValueError("a window must be long enough to hold a whole block wherever it begins")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, parts = batch["id"].to_numpy(), batch["part"].to_numpy()
            found: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in (np.int64, np.int64, np.int64, np.int32, np.int32, bool)]
            for i, words in _each_text(batch):
                if len(words) < window:
                    continue
                at = np.arange(len(words) - block + 1)
                hashes = run_hashes(words, at, at + block)
                runs = len(hashes) - (run - 1) * block
                steps = [slice(k * block, k * block + runs) for k in range(run)]
                least = np.minimum.reduce([hashes[s] for s in steps])
                chosen = np.zeros(len(hashes), bool)
                for s in steps:
                    chosen[s] |= hashes[s] == least
                positions = np.flatnonzero(chosen)
                positions = positions[np.argsort(hashes[positions], kind="stable")]
                own = hashes[positions]
                new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (np.diff(positions) > window)]))
                last = np.concatenate([new[1:], [len(positions)]]) - 1
                for column, values in zip(found, (
                        own[new].astype(np.int64), np.full(len(new), ids[i]), np.full(len(new), parts[i]), positions[new].astype(np.int32),
                        positions[last].astype(np.int32), np.logical_or.reduceat(positions % block == 0, new))):
                    column.append(values)
            yield _batch(found, ["anchor", "id", "part", "first", "last", "reference"])

    return docs.mapInArrow(find, "anchor long, id long, part long, first int, last int, reference boolean")


def _windows(docs: DataFrame, window: int, block: int) -> DataFrame:
    """``passage, id, hash, start``: the windows of ``docs`` (``id, hash, text, firsts, lasts``) that hold a block from a first to its last position."""
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, text_hashes = batch["id"].to_numpy(), batch["hash"].to_numpy()
            found: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in (np.int64, np.int64, np.int64, np.int32)]
            for i, words in _each_text(batch):
                firsts, lasts = (np.array(batch[c][i].as_py()) for c in ("firsts", "lasts"))
                near = np.zeros(max(0, len(words) - window + 1) + 1, int)
                np.add.at(near, np.clip(firsts + block - window, 0, len(near) - 1), 1)
                np.add.at(near, np.clip(lasts + 1, 0, len(near) - 1), -1)
                starts = np.flatnonzero(np.cumsum(near)[:-1])
                for column, values in zip(found, (run_hashes(words, starts, starts + window).astype(np.int64), np.full(len(starts), ids[i]),
                                                  np.full(len(starts), text_hashes[i]), starts.astype(np.int32))):
                    column.append(values)
            yield _batch(found, ["passage", "id", "hash", "start"])

    return docs.mapInArrow(hash_windows, "passage long, id long, hash long, start int")


def _shared(rows: DataFrame, key: str, wanted: Column) -> DataFrame:
    """``rows`` (``key, id``) whose ``key`` several ids have and ``wanted`` holds for one row at least.

    Rows of the most frequent keys stay where they are: their ids are summed
    up in each task, and the few sums come back to them.  ``rows`` is read
    several times; store it.
    """
    drawn = rows.where(F.pmod(F.xxhash64(key, "id"), F.lit(DRAWN)) == 0).groupBy(key).count()
    frequent = F.broadcast(stored(drawn.orderBy(F.desc("count"), key).limit(FREQUENT_KEYS).select(key), "frequent"))
    sums = [F.min("id").alias("least"), F.max("id").alias("most"), F.max(wanted).alias("wanted")]
    often = rows.join(frequent, key, "left_semi")
    often = often.join(F.broadcast(often.groupBy(key).agg(*sums)), key)
    same = Window.partitionBy(key)
    others = rows.join(frequent, key, "left_anti").select(
        "*", F.min("id").over(same).alias("least"), F.max("id").over(same).alias("most"), F.max(wanted).over(same).alias("wanted"))
    return often.unionByName(others).where("least < most and wanted").drop("least", "most", "wanted")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, block: int = BLOCK_WORDS) -> DataFrame:
    """``id, hash, starts``: where each document has a window of words that a smaller ``doc_id`` has too.

    ``id`` is the ``doc_id``, or the largest number for null; with ``hash``,
    that of the text, it names a document.  Documents without repeats have no
    row, and rows with one ``doc_id`` do not repeat each other.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    # Rows without a doc_id would all be one document, but for ``part``.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), text_hash.alias("hash"),
                        F.when(F.col("doc_id").isNull(), text_hash).otherwise(0).alias("part"), F.col("text").cast("string").alias("text"))
    found = stored(anchors(texts.select("id", "part", "text"), window, block), "anchors")
    hits = stored(_shared(found, "anchor", F.col("reference")).groupBy("id", "part").agg(
        F.collect_set(F.struct("first", "last")).alias("anchors")), "hits")
    discard(found)
    key = F.xxhash64("id", "part")
    near = stored(_windows(split_by(texts, key, hits, key)[0].join(hits, ["id", "part"]).select(
        "id", "hash", "text", F.col("anchors.first").alias("firsts"), F.col("anchors.last").alias("lasts")), window, block), "windows")
    repeats = stored(near.withColumn("least", F.min("id").over(Window.partitionBy("passage"))).where("least < id")
                     .groupBy("id", "hash").agg(F.collect_set("start").alias("starts")), "repeats")
    discard(hits, near)
    return repeats


def without_windows(text: Column, starts: Column, window: int = WINDOW_WORDS) -> Column:
    """``(n_words, n_removed, kept)`` of each text without the words of the windows at ``starts``.

    ``kept`` has the other words with one space between them.
    """
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, all_starts: pd.Series) -> pd.DataFrame:
        rows = []
        for words, own in zip(((t or "").encode().split() for t in texts), all_starts):
            removed = np.zeros(len(words) + 1, int)
            if own is not None:
                np.add.at(removed, np.asarray(own), 1)
                np.add.at(removed, np.asarray(own) + window, -1)
            keep = np.cumsum(removed)[:-1] == 0
            rows.append((len(words), len(words) - int(keep.sum()), b" ".join(w for w, k in zip(words, keep) if k).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
    return cut(text, starts)


def _with_repeats(docs: DataFrame, window: int, block: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts, both with ``__starts``: rows that may have repeated windows, and rows that have none."""
    repeats = repeated_windows(docs, window, block).select(F.col("id").alias("__id"), F.col("hash").alias("__hash"), F.col("starts").alias("__starts"))
    keyed = docs.withColumns({"__own": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), "__text": F.xxhash64(F.col("text").cast("string"))})
    some, none = split_by(keyed, F.xxhash64("__own", "__text"), repeats, F.xxhash64("__id", "__hash"))
    same = (F.col("__own") == F.col("__id")) & (F.col("__text") == F.col("__hash"))
    columns = [*docs.columns, "__starts"]
    return some.join(repeats, same, "left").select(*columns), none.withColumn("__starts", F.lit(None).cast("array<int>")).select(*columns)


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, block: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a struct ``unrepeated`` of ``n_words, n_removed, kept``: its words but those in repeated windows."""
    some, none = _with_repeats(docs, window, block)
    return some.unionByName(none).withColumn("unrepeated", without_windows(F.col("text"), F.col("__starts"), window)).drop("__starts")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of repeated windows.

    Texts without repeats stay as they are; of others the kept words remain,
    with one space between them, and rows that lose all words go.  ``n_chars``,
    if there, is counted anew.
    """
    some, none = _with_repeats(docs, WINDOW_WORDS, BLOCK_WORDS)
    found = some.withColumn("__found", without_windows(F.col("text"), F.col("__starts"), WINDOW_WORDS))
    changed = F.col("__found.n_removed") > 0
    cut = found.where(~changed | (F.col("__found.kept") != "")).withColumn(
        "text", F.when(changed, F.col("__found.kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns).unionByName(none.select(*docs.columns))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses as repeats, and a digest of those that stay."""
    found = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "unrepeated.n_words", "unrepeated.n_removed", F.sha2("unrepeated.kept", 256).alias("kept_sha256"))
