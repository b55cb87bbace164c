"""The stored tick table and its rejects side table.

The tick table is a Parquet table laid out by product and trade date
(``product_part``, ``trade_date``; a null time lands in its own partition) and, below these,
by the write that added the rows (``batch``).
``product_id`` and ``time`` are also kept inside the files, so they read back
exactly, whatever characters an id holds.

Which folders belong to the table is stated by its latest version (``sources.versions``).
An append adds folders, the names of rows that better frames replace, and rows of side tables
kept beside the ticks, all in one step.  Read the table with ``rows`` or ``scan``: a plain query
of the catalog table also sees rows that were replaced, compacted or never committed.
Reads for analysis widen the 32-bit measures to double, which holds each stored value exactly.

Tables are addressed by catalog name, so that dropping and recreating one is a
plain ``DROP TABLE`` / ``CREATE TABLE`` and the catalog owns the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.schema import MEASURES, TABLE_SCHEMA, TICK_FIELDS
from tidemark.sources.versions import Versions

PARTITION_COLUMNS = ("product_part", "trade_date")
ROWS, REPLACED = "rows", "replaced"
#: How folder names write null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: How many tasks list folders; Spark's default is one for each folder.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

REJECTS_COLUMNS = "frame_id bigint, session_id bigint, value string, reason string"


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)


def ticker_scan(ticks: DataFrame) -> DataFrame:
    """The fifteen columns for analysis: measures widened to double, nothing dropped."""
    cols = [F.col(c).cast("double").alias(c) if c in MEASURES else F.col(c) for c in TICK_FIELDS]
    return ticks.select(*cols)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet tick file or folder in table types (the fifteen columns)."""
    return spark.read.parquet(path).select(*TICK_FIELDS)


def conform_types(rows: DataFrame) -> DataFrame:
    """The fifteen columns cast to table types, in declared order."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA.fields])


def with_layout(rows: DataFrame) -> DataFrame:
    """Table rows, the feed frame each came from (null if none), and the partition columns."""
    extra = [F.col("frame_id")] if "frame_id" in rows.columns else []
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA.fields], *extra)
    return typed.withColumns({
        "frame_id": F.col("frame_id") if "frame_id" in rows.columns else F.lit(None).cast("bigint"),
        "product_part": F.col("product_id"),
        "trade_date": F.to_date(F.col("time")),
    })


def _within(ranges: list[tuple[str, tuple[int, int]]]) -> Column:
    """Whether a row's trade number is in its product's range; halves the sorted products, so a row is compared with few of them."""
    if len(ranges) == 1:
        product, bounds = ranges[0]
        return (F.col("product_id") == product) & F.col("trade_id").between(*bounds)
    lower, upper = ranges[:len(ranges) // 2], ranges[len(ranges) // 2:]
    return ((F.col("product_id") < upper[0][0]) & _within(lower)) | ((F.col("product_id") >= upper[0][0]) & _within(upper))


def match_frames(rows: DataFrame, frames: DataFrame, how: str) -> DataFrame:
    """Join table rows with ``frames`` by ``frame_id``, which is called ``matched`` on their side.

    Rows that came from no frame match nothing.  A join by the id alone would sort all of them in one task; the second condition spreads them.
    """
    spread = F.coalesce(F.col("frame_id"), F.xxhash64("product_id", "trade_id"))
    return rows.join(frames.select(F.col("frame_id").alias("matched")), (F.col("frame_id") == F.col("matched")) & (spread == F.col("matched")), how)


class TickTable:
    """A keyed tick table in the catalog, partitioned by product and trade date."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.location = location
        self._written: set[str] = set()

    def _location_clause(self) -> str:
        return f" LOCATION '{self.location}'" if self.location else ""

    def create(self) -> "TickTable":
        """Create the table empty unless it exists."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl_columns()}, frame_id bigint, product_part string, trade_date date, batch string) "
            f"USING parquet PARTITIONED BY (product_part, trade_date, batch){self._location_clause()}"
        )
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()
        self.folder = found["data_type"].rstrip("/")
        self.versions = Versions(self.spark, f"{self.folder}/_versions")
        return self

    def reset(self) -> "TickTable":
        """Drop the table and recreate it empty.

        Pair a reset with a new streaming checkpoint, or an ingest resuming from
        an old checkpoint will not read old files again.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.create()
        # A folder that the caller named outlives the drop; its rows leave the table here.
        held = {f for folders in self.versions.latest()[1].values() for f in folders}
        if held:
            self.versions.commit({}, drop=held)
        return self

    def append(self, rows: DataFrame, replaced: DataFrame | None = None, beside: dict[str, DataFrame] | None = None) -> None:
        """Append rows (fifteen columns, any measure type) without rewriting files.

        Rows are rebalanced on the partition columns first, so each product-day
        folder gets few files; adaptive execution splits a hot product-day over
        several tasks instead of one.  In the same step, stored rows whose ``frame_id``
        is in ``replaced`` leave the table, and ``beside`` adds rows to side tables.
        """
        folders = {ROWS: self.write(with_layout(rows).hint("rebalance", *PARTITION_COLUMNS))}
        aside = {**(beside or {}), **({REPLACED: replaced.select("frame_id")} if replaced is not None else {})}
        self.versions.commit({**folders, **{kind: [self.write_beside(kind, part)] for kind, part in aside.items()}})

    def write(self, laid: DataFrame) -> list[str]:
        """Write rows that have the partition columns; returns their folders, which no version names yet."""
        batch = uuid.uuid4().hex
        laid.withColumn("batch", F.lit(batch)).write.mode("append").insertInto(self.name)
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/batch={batch}")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = ["/".join(f.getPath().toString().rsplit("/", 3)[1:]) for f in fs.globStatus(pattern) or []]
        self._written.update(folders)
        return folders

    def write_beside(self, kind: str, rows: DataFrame) -> str:
        """Write rows of a side table; returns their folder, which no version names yet."""
        folder = f"_{kind}/batch={uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{folder}")
        self._written.add(folder)
        return folder

    @contextmanager
    def aside(self, kind: str, rows: DataFrame) -> Iterator[DataFrame]:
        """Rows written out for a step of work and read back; deleted after it, never part of a version."""
        folder = self.write_beside(kind, rows)
        try:
            yield self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{folder}")
        finally:
            self.remove({folder})

    @staticmethod
    def day_of(folder: str) -> tuple[str | None, dt.date | None]:
        """The product and trade date whose rows a folder holds."""
        product, date = (unquote(part.partition("=")[2]) for part in folder.split("/")[:2])
        return (None if product == NO_VALUE else product), (None if date == NO_VALUE else dt.date.fromisoformat(date))

    def remove(self, folders: set[str]) -> None:
        """Delete folders that this object wrote itself; others stay, unread."""
        for folder in sorted(folders & self._written):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{folder}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written -= folders

    def beside(self, kind: str, schema: str, version: dict[str, list[str]] | None = None) -> DataFrame:
        """All rows of a side table, as of the latest or the given version."""
        folders = (version or self.versions.latest()[1]).get(kind, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.folder}/{f}" for f in folders))

    def stored(self, version: dict[str, list[str]], products: set[str] | None = None) -> DataFrame:
        """A version's rows with their partition columns, replaced ones included; of the folders of ``products`` if given."""
        folders = [f for f in version.get(ROWS, []) if products is None or self.day_of(f)[0] in products]
        table = self.spark.table(self.name)
        if not folders:
            return table.where(F.col("batch") == "")
        before = self.spark.conf.get(LISTING_TASKS)
        self.spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * self.spark.sparkContext.defaultParallelism)))
        try:
            return self.spark.read.schema(table.schema).option("basePath", self.folder).parquet(*(f"{self.folder}/{f}" for f in folders))
        finally:
            self.spark.conf.set(LISTING_TASKS, before)

    def rows_of(self, products: set[str] | None = None, version: dict[str, list[str]] | None = None) -> DataFrame:
        """The table's rows with their frame and partition columns, of all or some products, as of the latest or the given version."""
        version = version or self.versions.latest()[1]
        rows = self.stored(version, products)
        return match_frames(rows, self.beside(REPLACED, "frame_id bigint", version), "left_anti") if version.get(REPLACED) else rows

    def rows(self) -> DataFrame:
        """The table's rows in table types (measures as 32-bit float)."""
        return self.rows_of().select(*TICK_FIELDS)

    def scan(self) -> DataFrame:
        """The table's rows for analysis (measures as double)."""
        return ticker_scan(self.rows())

    def keys_near(self, ranges: dict[str, tuple[int, int]]) -> DataFrame:
        """Stored keys of these products with their time, sequence and frame, each product within its own range of trade numbers.

        The products prune partitions; a product and its range together prune files and
        row groups by their statistics.  Used to check a micro-batch against the table
        without scanning all of it.
        """
        table = self.rows_of(set(ranges)).where(F.col("product_part").isin(sorted(ranges)))
        near = _within(sorted(ranges.items())) if ranges else F.lit(False)
        return table.where(near).select("product_id", "trade_id", "time", "sequence", "frame_id")


class RejectsTable:
    """Frames refused by ingest, one row per frame_id, with the reason."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self.location = location

    def create(self) -> "RejectsTable":
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({REJECTS_COLUMNS}) USING parquet{loc}")
        return self

    def reset(self) -> "RejectsTable":
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        return self.create()

    def append_new(self, rejected: DataFrame, lo: int | None = None, hi: int | None = None) -> None:
        """Append rejects whose frame_id is not yet recorded (a replay adds nothing).

        ``lo``/``hi`` bound the frame_ids of the batch so only that slice of the
        table is read back for the check.
        """
        self.spark.catalog.refreshTable(self.name)
        known = self.spark.table(self.name).select("frame_id")
        if lo is not None and hi is not None:
            known = known.where(F.col("frame_id").between(lo, hi))
        new = rejected.select("frame_id", "session_id", "value", "reason").join(known, "frame_id", "left_anti")
        new.write.mode("append").insertInto(self.name)

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)
