"""tidemark: market tick ingest and time-series analysis on Apache Spark.

The package turns a landed exchange feed (one JSON text per frame) into a keyed
tick table and analyses the stored ticks: per-second mean prices, prices
rebased to each product's first trade, nearest-time as-of alignment and
cross-product correlation matrices.  Every step is a DataFrame-to-DataFrame
function, so the same code runs in batch, inside Structured Streaming
micro-batches, on a laptop or on a cluster.

Layout:

* ``tidemark.schema``      - the tick record and the table's column rules
* ``tidemark.functions``   - column expressions (JSON fields, time parsing, rounding)
* ``tidemark.sources``     - feed files, the Parquet tick table, JDBC tables
* ``tidemark.operators``   - subscription, decode, key, series, as-of, correlation
* ``tidemark.streaming``   - continuous ingest, console preview
* ``tidemark.plans``       - named end-to-end jobs over stored tables
"""

__version__ = "0.1.0"
