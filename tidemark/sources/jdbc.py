"""A relational copy of the tick table, over JDBC.

The stored table keeps the exchange's types: ``VARCHAR(10)`` product and side,
``INT`` trade number, ``FLOAT`` measures, ``DATETIME(6)`` time and a primary key
``(product_id, trade_id)``.  Writes create the table with those types and
append in batches; reads split the table into parallel slices on ``trade_id``
so each executor fetches its own range.  Connection details come from the
caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.schema import JDBC_COLUMN_TYPES, TICK_FIELDS
from tidemark.sources.tables import conform_types, ticker_scan


def create_table_ddl(table: str) -> str:
    cols = ", ".join(
        f"{name} {JDBC_COLUMN_TYPES[name]}{' NOT NULL' if name in ('product_id', 'trade_id') else ''}"
        for name in TICK_FIELDS
    )
    return f"CREATE TABLE {table} ({cols}, PRIMARY KEY (product_id, trade_id))"


def jdbc_execute(spark: SparkSession, url: str, statement: str, properties: Mapping[str, str] | None = None) -> None:
    """Run one DDL statement over JDBC from the Spark driver (DataFrame writes cannot declare keys)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in dict(properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(statement)
        finally:
            stmt.close()
    finally:
        conn.close()


def create_keyed_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Create the table with the exchange's column types and primary key ``(product_id, trade_id)``."""
    jdbc_execute(spark, url, create_table_ddl(table), properties)


def jdbc_append(rows: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_rows: int = 1000) -> None:
    """Append ticks to an existing keyed table; a stored key makes the insert fail."""
    (conform_types(rows).write.format("jdbc")
     .option("url", url).option("dbtable", table).option("batchsize", batch_rows)
     .options(**dict(properties or {})).mode("append").save())


def jdbc_create(rows: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Create the table with the exchange's column types from an empty write."""
    types = ", ".join(f"{n} {JDBC_COLUMN_TYPES[n]}" for n in TICK_FIELDS if n != "type")
    (conform_types(rows).limit(0).write.format("jdbc")
     .option("url", url).option("dbtable", table).option("createTableColumnTypes", types)
     .options(**dict(properties or {})).mode("overwrite").save())


def jdbc_ticker_scan(spark: SparkSession, url: str, table: str, lower: int, upper: int, slices: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the table in ``slices`` parallel ranges of ``trade_id`` for analysis.

    Spark's partitioned JDBC read covers every row exactly once (the first and
    last slices are open-ended).  Time is read without a zone, measures widened
    to double.
    """
    rows = (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", "trade_id").option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", slices)
            .option("preferTimestampNTZ", "true")
            .options(**dict(properties or {})).load())
    typed = rows.select(*[F.col(c) for c in TICK_FIELDS])
    return ticker_scan(conform_types(typed))
