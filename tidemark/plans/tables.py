"""Reading a folder of stored tables by name (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_ticks
from tidemark.schema import FRAME_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stored_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tick table in table types (measures as 32-bit float)."""
    return read_ticks(spark, table_path(folder, "ticks"))


def landed_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).parquet(table_path(folder, "feed_frames"))


def feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "feed_sessions"))


def subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "subscriptions"))
