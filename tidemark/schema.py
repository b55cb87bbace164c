"""The tick record: field names, table types and analysis types.

A ticker message carries fifteen fields.  The stored table keeps measures as
32-bit floats, ``product_id`` and ``side`` as text of at most ten characters and
``(product_id, trade_id)`` as its key.  Analysis widens measures to double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen ticker fields, in the declared order of the stored table.
TICK_FIELDS = (
    "type", "sequence", "product_id", "price", "open_24h", "volume_24h",
    "low_24h", "high_24h", "volume_30d", "best_bid", "best_ask", "side",
    "time", "trade_id", "last_size",
)

# Measures: decimal numbers in the feed, 32-bit floats in the table.
MEASURES = (
    "price", "open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d",
    "best_bid", "best_ask", "last_size",
)

KEY = ("product_id", "trade_id")

# Longest product_id and side the table accepts (varchar(10)).
MAX_TEXT_LENGTH = 10


def _field_type(name: str, measure_type: T.DataType) -> T.DataType:
    if name in MEASURES:
        return measure_type
    if name == "sequence":
        return T.LongType()
    if name == "trade_id":
        return T.IntegerType()
    if name == "time":
        return T.TimestampNTZType()
    return T.StringType()


def tick_schema(measure_type: T.DataType | None = None) -> T.StructType:
    """The fifteen tick columns; measures as ``measure_type`` (float by default)."""
    mt = measure_type or T.FloatType()
    return T.StructType([T.StructField(n, _field_type(n, mt), True) for n in TICK_FIELDS])


TABLE_SCHEMA = tick_schema(T.FloatType())
ANALYSIS_SCHEMA = tick_schema(T.DoubleType())

# Column types of a relational copy of the table (MySQL-compatible DDL types).
JDBC_COLUMN_TYPES = {
    "type": "TEXT",
    "sequence": "BIGINT",
    "product_id": "VARCHAR(10)",
    "price": "FLOAT",
    "open_24h": "FLOAT",
    "volume_24h": "FLOAT",
    "low_24h": "FLOAT",
    "high_24h": "FLOAT",
    "volume_30d": "FLOAT",
    "best_bid": "FLOAT",
    "best_ask": "FLOAT",
    "side": "VARCHAR(10)",
    "time": "DATETIME(6)",
    "trade_id": "INT",
    "last_size": "FLOAT",
}

FRAME_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType(), True),
    T.StructField("session_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("value", T.StringType(), True),
])
