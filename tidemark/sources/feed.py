"""Landed feed files: one frame per line, read in batch or as a stream.

The exchange feed arrives over a websocket; at scale it is landed to storage
first (one JSON text per line, or a Parquet table of frames with their ids),
and ingest reads the landing folder.  Any DataFrame or stream with a ``value``
column (Kafka, a socket, a table) can take the place of these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.schema import FRAME_SCHEMA


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def feed_source(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each line of the landed JSON-lines files as one ``value`` row.

    Text is read as UTF-8 and kept as it is, except that a line ending in CR LF
    loses its CR; a CR inside a line stays.  Empty lines give empty values.  With ``streaming`` the folder
    is read as a file stream, files in arrival order.
    """
    if streaming:
        reader = spark.readStream.format("text").option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.load(path)
    else:
        lines = spark.read.format("text").option("lineSep", "\n").load(path)
    return _strip_carriage_return(lines)


def frame_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed frames with their ids (``frame_id, session_id, received_at, value``).

    The landing folder holds Parquet files of frames; ``maxFilesPerTrigger``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def frame_batch(spark: SparkSession, path: str) -> DataFrame:
    """All landed frames with their ids, read in one batch."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path)
