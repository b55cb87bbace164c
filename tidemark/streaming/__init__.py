"""Structured Streaming jobs: continuous ingest, console preview."""

from tidemark.streaming.ingest import TickIngest, batch_ingest, stream_ingest
from tidemark.streaming.preview import collect_preview, preview_ticks, stream_preview

__all__ = ["TickIngest", "batch_ingest", "stream_ingest",
           "collect_preview", "preview_ticks", "stream_preview"]
