"""Count the tokens of documents in flat files of token ids.

Such a file holds nothing but ids of fixed width; each document ends with an
end-of-document id, and there is no index.  Files are read in blocks, each
from its own place in the file, so the blocks of one file are spread over all
tasks.  Every block finds its own ends in one vectorised search; running sums
and maxima over a file's blocks then tell how many documents came before a
block and where the document began that the block finds open.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
#: Blocks that one task reads, if there are enough for every core.
TASK_BLOCKS = 64


def _opened(path: str) -> pa.NativeFile:
    """The file that Spark names ``path``, for reads from any place in it."""
    scheme, _, rest = path.partition(":")
    system, name = FileSystem.from_uri(f"{scheme}:{'' if rest.startswith('//') else '//'}{quote(rest, safe='/:@')}")
    return system.open_input_file(name)


def _opens(path: str, length: int) -> bool:
    """Whether Python can open the file too; some stores are open to Spark only."""
    try:
        with _opened(path) as file:
            return file.size() == length
    except (OSError, pa.ArrowException):
        return False


def token_counts(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, document, start, n_tokens, ended`` for each document of ``files`` (``path, content``).

    ``files`` is what Spark's ``binaryFile`` source gives.  With its column
    ``length``, files of any size are read block by block, and ``content`` is
    left alone.  Without it, or in a store that only Spark can open, each file
    comes whole from ``content``, which holds up to 2 GB.
    Ids are little-endian and unsigned, of ``width`` bytes.  ``document``
    counts a file's documents from 0, and ``start`` is the token at which one
    begins.  ``n_tokens`` leaves the end id out and may be 0.  Tokens after a
    file's last end id are a document with ``ended`` false; an empty or null
    file has none.  Bytes that do not fill an id at a file's end are left out.
    """
    step = block_bytes // width
    largest = files.agg(F.max(F.struct("length", "path"))).first()[0] if "length" in files.columns else None
    ranged = largest is not None and _opens(largest["path"], largest["length"])
    size = F.col("length") if ranged else F.octet_length("content")
    blocks = (files.withColumn("tokens", F.floor(size / width)).where("tokens > 0")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / step)))))
    if ranged:
        blocks = blocks.select("path", "block", "tokens")
        tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-blocks.count() // TASK_BLOCKS))
        blocks = blocks.repartition(tasks)
    else:
        blocks = blocks.select("path", "block", "tokens", F.substring(
            F.col("content"), (F.col("block") * step * width + 1).cast("int"), F.lit(step * width)).alias("bytes"))

    def content(row: pa.RecordBatch) -> pa.Buffer:
        if not ranged:
            return row["bytes"][0].as_buffer()
        first = row["block"][0].as_py() * step
        wanted = min(step, row["tokens"][0].as_py() - first) * width
        with _opened(row["path"][0].as_py()) as file:
            file.seek(first * width)
            data = file.read_buffer(wanted)
        if data.size < wanted:
            raise EOFError(f"{row['path'][0]} became shorter while it was read")
        return data

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            data = content(row)
            ids = np.frombuffer(data, f"<u{width}", count=data.size // width)
            ends = np.flatnonzero(ids == end_id) + row["block"][0].as_py() * step
            yield pa.RecordBatch.from_arrays([row["path"], row["block"], row["tokens"], pa.array([ends], pa.list_(pa.int64()))],
                                             names=["path", "block", "tokens", "ends"])

    found = blocks.mapInArrow(search, "path string, block long, tokens long, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("block") == F.floor((F.col("tokens") - 1) / step)
    open_tail = last & (F.coalesce(F.array_max("ends"), F.col("open") - 1) < F.col("tokens") - 1)
    stitched = (found.withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
                .withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)))
                .withColumn("ended", F.size("ends"))
                .withColumn("ends", F.when(open_tail, F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends"))))
    starts = F.concat(F.array("open"), F.transform("ends", lambda end: end + 1))
    return (stitched.withColumn("starts", starts).select("path", "before", "ended", "starts", F.posexplode("ends").alias("nth", "end"))
            .select("path", (F.col("before") + F.col("nth")).alias("document"), F.get("starts", F.col("nth")).alias("start"),
                    (F.col("end") - F.get("starts", F.col("nth"))).alias("n_tokens"), (F.col("nth") < F.col("ended")).alias("ended")))
