"""Sources and sinks: landed feed files, the Parquet tick table, JDBC tables."""

from tidemark.sources.feed import feed_source, frame_batch, frame_stream
from tidemark.sources.tables import RejectsTable, TickTable, conform_types, read_ticks, ticker_scan

__all__ = ["feed_source", "frame_batch", "frame_stream", "RejectsTable", "TickTable",
           "conform_types", "read_ticks", "ticker_scan"]
