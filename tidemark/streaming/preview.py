"""Show ticks as they arrive: the first rows of every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.frames import ACCEPTED, classify_frames
from tidemark.operators.subscription import subscription_pairs
from tidemark.schema import TICK_FIELDS


def preview_ticks(frames: DataFrame, sessions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accepted ticks of a frame stream (or batch), without deduplication or key checks."""
    classified = classify_frames(frames, sessions.select("session_id", "request_id"), subscription_pairs(subscriptions))
    return classified.where(F.col("status") == ACCEPTED).select("frame_id", *TICK_FIELDS)


def stream_preview(ticks: DataFrame, n: int = 10, checkpoint: str | None = None,
                   interval: str = "1 second") -> StreamingQuery:
    """Print the first ``n`` ticks of each micro-batch on the console."""
    writer = ticks.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=interval).start()


def collect_preview(ticks: DataFrame, table: str, checkpoint: str, n: int = 10,
                    available_now: bool = True, echo: bool = True) -> StreamingQuery:
    """Keep the first ``n`` ticks (by frame_id) of each micro-batch in a table.

    The same view as ``stream_preview``, for dashboards and checks that read a
    table rather than a console; with ``echo`` the rows are also printed.
    """
    def keep_first(batch: DataFrame, epoch_id: int) -> None:
        first = batch.orderBy("frame_id").limit(n).withColumn("batch_id", F.lit(epoch_id).cast("bigint")).persist()
        try:
            if echo:
                first.show(n, truncate=False)
            first.write.mode("append").saveAsTable(table)
        finally:
            first.unpersist()

    writer = ticks.writeStream.foreachBatch(keep_first).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
