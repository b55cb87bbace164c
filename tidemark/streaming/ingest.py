"""Ingest landed frames into the keyed tick table, in batch or continuously.

One micro-batch step serves every mode:

1. classify each frame (``operators.frames``): accepted, dropped or rejected;
2. append rejected frames to the rejects table, skipping frame_ids already
   recorded;
3. choose one accepted frame per key and skip keys the table already holds
   (``operators.keys``), unless the stored row came from a later-ranked frame, which
   the better one then replaces; or, in error mode, refuse the whole batch on any
   repeated key;
4. append the new ticks, and take out those that they replace, in one step.

Structured Streaming calls the step from ``foreachBatch`` and keeps source
offsets in the checkpoint.  ``foreachBatch`` may replay a batch after a failure;
steps 2 and 3 make a replay add nothing, so the table ends the same whatever
the micro-batch size and however often the job stops and resumes.  The check
against stored keys reads each product's own trade-number range (partition pruning
and Parquet row-group statistics), not the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.frames import (
    ACCEPTED, DROPPED, REJECTED, accepted_ticks, classify_frames, rejected_frames, require_complete,
)
from tidemark.operators.keys import choose_per_key, duplicate_key_check, raise_on_duplicates, rank
from tidemark.operators.subscription import subscription_pairs
from tidemark.schema import KEY, TICK_FIELDS
from tidemark.sources.tables import RejectsTable, TickTable

SKIP = "skip"
ERROR = "error"


class TickIngest:
    """The micro-batch step of ingest, bound to its tables and subscription data.

    ``sessions`` and ``subscriptions`` are DataFrames, or functions returning
    them; functions are called again for every micro-batch, so connections
    opened while a stream runs are seen (a DataFrame read from files keeps the
    file listing it was created with).  ``on_duplicate``: ``"skip"`` keeps the
    stored row, or among new frames the lowest sequence then the lowest
    frame_id; ``"error"`` raises ``DuplicateKeyError`` and writes nothing.
    ``strict`` requires all fifteen fields in every ticker frame.
    """

    def __init__(self, spark: SparkSession, sessions: DataFrame | Callable[[], DataFrame],
                 subscriptions: DataFrame | Callable[[], DataFrame],
                 table: TickTable, rejects: RejectsTable, on_duplicate: str = SKIP, strict: bool = False):
        if on_duplicate not in (SKIP, ERROR):
            raise ValueError("on_duplicate must be 'skip' or 'error'")
        self.spark = spark
        self._sessions = sessions if callable(sessions) else (lambda: sessions)
        self._subscriptions = subscriptions if callable(subscriptions) else (lambda: subscriptions)
        self.table = table
        self.rejects = rejects
        self.on_duplicate = on_duplicate
        self.strict = strict

    @staticmethod
    def batch_stats(classified: DataFrame) -> dict:
        """One small job over a classified batch: the bounds its checks need.

        ``lo``/``hi`` span the rejected frame_ids (for the rejects check); ``ranges`` gives
        each product's lowest and highest accepted trade number (for the key check).  There
        is one row per subscribed product.
        """
        accepted, rejected = (F.col("status") == s for s in (ACCEPTED, REJECTED))
        rows = classified.groupBy(F.when(accepted, F.col("product_id")).alias("product")).agg(
            F.min(F.when(rejected, F.col("frame_id"))).alias("lo"), F.max(F.when(rejected, F.col("frame_id"))).alias("hi"),
            F.min("trade_id").alias("first"), F.max("trade_id").alias("last")).collect()
        refused = next((r for r in rows if r["product"] is None and r["lo"] is not None), None)
        return {"lo": refused and refused["lo"], "hi": refused and refused["hi"],
                "ranges": {r["product"]: (r["first"], r["last"]) for r in rows if r["product"] is not None}}

    @property
    def sessions(self) -> DataFrame:
        return self._sessions().select("session_id", "request_id")

    @property
    def pairs(self) -> DataFrame:
        return subscription_pairs(self._subscriptions())

    def classify(self, frames: DataFrame) -> DataFrame:
        return classify_frames(frames, self.sessions, self.pairs)

    def classify_kept(self, frames: DataFrame) -> DataFrame:
        """Classified frames worth keeping for the step, cached while it runs.

        Dropped frames (order book, heartbeats, unsubscribed products) are left
        out and the raw text is kept only for rejected frames, so large
        snapshots never sit in the cache.
        """
        classified = self.classify(frames).where(F.col("status") != DROPPED)
        return classified.withColumn("value", F.when(F.col("status") == REJECTED, F.col("value"))).persist()

    def process(self, frames: DataFrame, epoch_id: int | None = None) -> None:
        """Ingest one batch of frames (``frame_id, session_id, value``)."""
        if self.strict:
            require_complete(frames)
        classified = self.classify_kept(frames)
        try:
            accepted = accepted_ticks(classified, distinct=self.on_duplicate == ERROR)
            stats = self.batch_stats(classified)
            stored = self.table.keys_near(stats["ranges"])
            if self.on_duplicate == ERROR:
                # Checked before anything is written: a repeat leaves both tables as they were.
                raise_on_duplicates(duplicate_key_check(accepted, stored))
            if stats["lo"] is not None:
                self.rejects.append_new(rejected_frames(classified), stats["lo"], stats["hi"])
            if not stats["ranges"]:
                return
            if self.on_duplicate == ERROR:
                new = accepted.select(*TICK_FIELDS, "frame_id")
                self.table.append(new, None, self.beside(new, None))
                return
            held = stored.select(*KEY, F.struct("sequence", "frame_id", "time").alias("_held"))
            # Written out, not cached: the append changes the folder that stored keys are read from, so Spark would compute a cached choice again.
            with self.table.aside("chosen", choose_per_key(accepted).join(held, list(KEY), "left")) as chosen:
                better = F.col("_held.frame_id").isNotNull() & (rank(F.col("sequence"), F.col("frame_id")) < rank(F.col("_held.sequence"), F.col("_held.frame_id")))
                new = chosen.where(F.col("_held").isNull() | better).select(*TICK_FIELDS, "frame_id")
                replaced = chosen.where(better).select("product_id", "_held.frame_id", "_held.time")
                replaced = None if replaced.isEmpty() else replaced
                self.table.append(new, replaced, self.beside(new, replaced))
        finally:
            classified.unpersist()

    def beside(self, new: DataFrame, replaced: DataFrame | None) -> dict[str, DataFrame]:
        """Rows of side tables to commit together with ``new`` ticks; ``replaced`` has the product, frame and time of those that leave."""
        return {}

    def __call__(self, frames: DataFrame, epoch_id: int) -> None:
        self.process(frames, epoch_id)


def batch_ingest(ingest: TickIngest, frames: DataFrame) -> None:
    """Ingest all landed frames in one batch run."""
    ingest.process(frames)


def stream_ingest(ingest: TickIngest, frames: DataFrame, checkpoint: str, interval: str = "1 second",
                  available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start the continuous ingest of a frame stream; commits by processing time.

    ``frames`` is a streaming DataFrame of frames (``sources.feed.frame_stream``).
    Offsets live in ``checkpoint``; restarting with the same checkpoint resumes
    after the last committed micro-batch.  ``available_now`` processes what has
    landed and stops, for scheduled runs.
    """
    writer = frames.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
