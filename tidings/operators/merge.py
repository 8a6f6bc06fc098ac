"""Keyed tables updated by merging batches.

A keyed table is a Parquet folder whose rows lie in buckets of their key: hash
buckets by default, or any bucket expression with locality for the expected
batches (the business day for day-keyed results, id ranges for tables whose
new rows carry growing ids).  Merging a batch combines it with the buckets it
touches and writes these to a folder of the merge's own; nothing is
overwritten.  One log entry, written last, names the merged batch ids and the
buckets' new folder.  A merge that stops anywhere before that entry has
changed nothing, and one that has it is complete, so a batch counts exactly
once however often it is merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
VERSION = "version"
LOG_SCHEMA = f"merge BIGINT, {VERSION} STRING, batches ARRAY<STRING>, buckets ARRAY<STRING>"
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A table at ``root`` keyed by ``keys`` with row layout ``schema`` (DDL).

    ``buckets`` sets how many hash buckets a new table gets; take about one
    for each gigabyte that it will hold.  With ``small_buckets`` one task
    merges and writes a whole bucket, so rows are shuffled once, not twice; the
    combine rule then gets the bucket as a column and keeps it.  One merge may
    run at a time.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str, buckets: int = 16,
                 bucket_by: Callable[[], F.Column] | None = None, small_buckets: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets
        self.bucket_by = bucket_by
        self.small_buckets = small_buckets
        self._written: list[str] = []

    def _bucket(self) -> F.Column:
        if self.bucket_by is not None:
            return F.coalesce(self.bucket_by().cast("string"), F.lit("none"))
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("string")

    def _merges(self) -> list:
        """The log, oldest merge first."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_merges").orderBy("merge").collect()
        except AnalysisException:
            return []

    def _rows(self, merges: list, buckets: Sequence[str] | None = None) -> DataFrame:
        """The current rows of ``buckets`` (default: all), read from the folders that hold their newest version."""
        newest = {bucket: m[VERSION] for m in merges for bucket in m["buckets"]}
        held = [b for b in (newest if buckets is None else buckets) if b in newest]
        if not held:
            return self.spark.createDataFrame([], self.schema)
        # Only folders with current buckets are listed, however many older ones there are.
        rows = (self.spark.read.schema(f"{self.schema}, {VERSION} STRING, {BUCKET} STRING").option("basePath", self.root)
                .parquet(*[f"{self.root}/{VERSION}={v}" for v in sorted({newest[b] for b in held})]))
        return rows.where(F.concat_ws("/", VERSION, BUCKET).isin([f"{newest[b]}/{b}" for b in held])).drop(VERSION, BUCKET)

    def read(self) -> DataFrame:
        """The current rows (empty when nothing has been merged yet)."""
        return self._rows(self._merges())

    def read_buckets(self, buckets: Sequence[str]) -> DataFrame:
        """Rows of the given buckets only (a partition-pruned read)."""
        return self._rows(self._merges(), buckets)

    def merged_batches(self) -> set[str]:
        return {batch for m in self._merges() for batch in m["batches"]}

    def merge(self, batch: DataFrame, batch_id: str, combine: Combine, covers: Sequence[str] = ()) -> bool:
        """Merge ``batch`` under ``combine(current_rows, batch_rows)``, which
        returns one row per key in the table layout.  Returns False when the
        batch was merged before.  ``covers`` lists further batch ids this
        merge stands for; they are logged with it."""
        return bool(self.merge_each([(batch_id, batch)], combine, covers))

    def merge_each(self, batches: Iterable[tuple[str, DataFrame]], combine: Combine, covers: Sequence[str] = ()) -> list[str]:
        """Merge ``(batch_id, batch)`` pairs one after the other; returns the ids not merged before.

        The log is read once for all of them.  Replaced folders stay until
        :meth:`drop_replaced`, so rows read earlier remain readable.
        """
        merges = self._merges()
        merged = []
        for batch_id, batch in batches:
            if any(batch_id in m["batches"] for m in merges):
                continue
            merges.append(self._merge_one(merges, batch, [batch_id, *covers], combine))
            merged.append(batch_id)
        return merged

    def _merge_one(self, merges: list, batch: DataFrame, batch_ids: list[str], combine: Combine) -> Row:
        """Write the buckets that ``batch`` touches, log the merge and return its log entry."""
        number = merges[-1]["merge"] + 1 if merges else 0
        version = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        staged = batch.withColumn(BUCKET, self._bucket()).persist(StorageLevel.MEMORY_AND_DISK)
        touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
        if touched:
            current = self._rows(merges, touched)
            if self.small_buckets:
                merged = combine(current.withColumn(BUCKET, self._bucket()), staged)
            else:
                # Adaptive execution splits large buckets over several tasks and files.
                merged = combine(current, staged.drop(BUCKET)).withColumn(BUCKET, self._bucket()).hint("rebalance", F.col(BUCKET))
            merged.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/{VERSION}={version}")
        staged.unpersist()
        entry = Row(merge=number, version=version, batches=batch_ids, buckets=touched)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_merges")
        self._written.append(version)
        return entry

    def drop_replaced(self) -> None:
        """Delete the folders that this object wrote and that later merges have
        replaced in full.  Rows read before those merges can't be read after."""
        newest = {bucket: m[VERSION] for m in self._merges() for bucket in m["buckets"]}
        for version in [v for v in self._written if v not in newest.values()]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{VERSION}={version}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(version)


def keep_greatest(keys: Sequence[str], rank_fields: Callable[[], list], columns: Sequence[str]) -> Combine:
    """Combine rule: per key, keep the row whose ``rank_fields`` tuple is
    greatest (NULL lowest).  Idempotent and order-independent.

    Rows that come with their bucket are dealt to tasks by it."""
    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        dealt = [BUCKET] if BUCKET in current.columns else []
        rows = current.select(*columns, *dealt).unionByName(batch.select(*columns, *dealt))
        if dealt:
            rows = rows.repartition(BUCKET)
        fields = [f.alias(f"_r{i}") for i, f in enumerate(rank_fields())]
        carry = [c for c in columns if c not in keys]
        top = F.max(F.struct(*fields, *[F.col(c).alias(c) for c in carry]))
        return rows.groupBy(*keys, *dealt).agg(top.alias("_t")).select(*keys, *[F.col(f"_t.{c}").alias(c) for c in carry], *dealt)
    return combine
