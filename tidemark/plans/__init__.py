"""Named jobs over stored tables: analysis of the tick table, feed checks, ingest runs.

Each analysis and feed job takes a SparkSession and the folder holding the
stored tables (``ticks.parquet``, ``feed_frames.parquet``, ``feed_sessions.parquet``,
``subscriptions.parquet``) and returns a lazy DataFrame.
"""
