"""Sessions of announcements: filings of one stock that follow each other closely, found while they stream in.

Rows arrive by ``created_at`` and count up to a day after their ``pubdate``.
Spark's state store keeps the open sessions of each stock; a watermark on the
arrival time tells when no row that counts can change a session any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidings.streaming.jobs import _run

SESSION_SCHEMA = "stock_code STRING, started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ, announcements BIGINT"
GAP_MINUTES = 120
#: Rows that arrive later than this after their publication are dropped.
LATEST_MINUTES = 24 * 60


def merged_sessions(sessions: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """``(first time, last time, rows)`` of ``sessions``, those less than ``gap`` apart joined."""
    found: list[tuple[int, int, int]] = []
    for start, end, rows in sorted(sessions):
        if found and start - found[-1][1] < gap:
            first, last, before = found.pop()
            start, end, rows = first, max(last, end), before + rows
        found.append((start, end, rows))
    return found


def session_stream(announcements: DataFrame, out: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, once: bool = True) -> None:
    """Append each session of the stream ``announcements`` to ``out`` once it is final.

    A later run with the same ``checkpoint`` goes on where the last one ended.
    Any row moves the watermark, so one that arrives ``gap_minutes`` and more
    than a day after all others closes what is open.
    """
    gap, latest = gap_minutes * 60_000_000, LATEST_MINUTES * 60_000_000
    # One condition that needs the arrival time: parts that do not could be
    # tested before the watermark, which would then miss the rows they drop.
    counts = F.when(F.col("created_at") <= F.col("pubdate") + F.expr(f"INTERVAL {LATEST_MINUTES} MINUTES"),
                    F.col("news_type").isin(5, 6) & F.col("stock_code").isNotNull()).otherwise(False)
    # Equal arrival times may lie in two batches, so the watermark stays a little behind.
    rows = (announcements.withColumn("created_at", F.col("created_at").cast("timestamp")).withWatermark("created_at", "1 minute")
            .where(counts).select("stock_code", "created_at", F.unix_micros(F.col("pubdate").cast("timestamp")).alias("at")))

    def update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sessions = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            sessions += [(at, at, 1) for at in batch["at"].tolist()]
        arrived = state.getCurrentWatermarkMs() * 1000
        sessions = merged_sessions(sessions, gap)
        final = [s for s in sessions if s[1] + gap + latest <= arrived]
        still_open = [s for s in sessions if s[1] + gap + latest > arrived]
        if still_open:
            state.update(tuple(map(list, zip(*still_open))))
            state.setTimeoutTimestamp((still_open[0][1] + gap + latest) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(key[0], *s) for s in final], columns=["stock_code", "first", "last", "announcements"])

    sessions = rows.groupBy("stock_code").applyInPandasWithState(
        update, "stock_code string, first long, last long, announcements long", "firsts array<long>, lasts array<long>, rows array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)
    final = sessions.select("stock_code", F.timestamp_micros("first").cast("timestamp_ntz").alias("started"),
                            F.timestamp_micros("last").cast("timestamp_ntz").alias("ended"), "announcements")
    _run(final.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, once)


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions that the stream has appended to ``out``."""
    return spark.read.schema(SESSION_SCHEMA).parquet(out)
