"""Ingest jobs: bring the tick table up to date from landed frames.

The tables are catalog tables (``TickTable``, ``RejectsTable``); sources are
the stored frames, sessions and subscriptions, or a landing folder of frame
files for the streaming jobs.  Sessions and subscriptions may be given as
functions returning DataFrames, re-read for every micro-batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.feed import frame_stream
from tidemark.sources.tables import RejectsTable, TickTable
from tidemark.streaming.ingest import TickIngest, stream_ingest


def run_batch_ingest(spark: SparkSession, frames: DataFrame, sessions: DataFrame, subscriptions: DataFrame,
                     table: TickTable, rejects: RejectsTable, on_duplicate: str = "skip",
                     strict: bool = False) -> DataFrame:
    """Ingest all frames in one run; returns the table's rows afterwards."""
    TickIngest(spark, sessions, subscriptions, table, rejects, on_duplicate, strict).process(frames)
    return table.rows()


def run_stream_ingest(spark: SparkSession, landing: str, sessions: DataFrame, subscriptions: DataFrame,
                      table: TickTable, rejects: RejectsTable, checkpoint: str,
                      files_per_batch: int = 1, interval: str = "1 second") -> DataFrame:
    """Run the continuous ingest until every landed file is processed, then stop it."""
    ingest = TickIngest(spark, sessions, subscriptions, table, rejects)
    query = stream_ingest(ingest, frame_stream(spark, landing, files_per_batch), checkpoint, interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.rows()


def run_until_committed(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Wait until the query has committed ``batches`` micro-batches that read input, then stop it."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches:
            query.stop()
            return
        if query.exception() is not None:
            raise query.exception()
        time.sleep(0.2)
    query.stop()
    raise TimeoutError(f"fewer than {batches} micro-batches were committed in {timeout_s} s")
