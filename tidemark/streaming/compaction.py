"""Compaction: the many small files that ingest leaves, merged per product and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.schema import TABLE_SCHEMA
from tidemark.sources.tables import PARTITION_COLUMNS, REPLACED, ROWS, TickTable, match_frames


def _same_day(left: str, right: str):
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in PARTITION_COLUMNS]


def days_to_compact(table: TickTable, version: dict[str, list[str]], rows_per_file: int) -> DataFrame:
    """(product_part, trade_date, files): the days with more files than their rows need, or with replaced rows."""
    stored = table.stored(version).select(*PARTITION_COLUMNS, "product_id", "trade_id", "frame_id", F.col("_metadata.file_path").alias("file"))
    gone = table.beside(REPLACED, "frame_id bigint", version).distinct()
    days = (match_frames(stored, gone, "left").groupBy(*PARTITION_COLUMNS)
            .agg(F.countDistinct("file").alias("held"), F.count("matched").alias("gone"), (F.count("*") - F.count("matched")).alias("rows")))
    needed = F.greatest(F.lit(1), F.ceil(F.col("rows") / rows_per_file)).cast("int")
    return days.where((F.col("held") > needed) | (F.col("gone") > 0)).select(*PARTITION_COLUMNS, needed.alias("files"))


def compact_ticks(table: TickTable, rows_per_file: int = 5_000_000) -> int:
    """Merge each product's and date's files into one, or more if it has over ``rows_per_file`` rows; returns the days merged.

    Values don't change, and replaced rows are dropped for good.  Days that are compact already
    are not read again beyond their ids, and only merged days are written.  The merged files take the
    place of the old ones in one step: a reader sees the old or the new ones, and a run that fails
    before leaves the table as it was.  Ingest may go on meanwhile.  Old files that ``table`` wrote itself are
    deleted, which ends queries still reading them; those of earlier processes stay on disk, unread.
    """
    _, version = table.versions.latest()
    days = days_to_compact(table, version, rows_per_file).persist()
    try:
        merged = {(r["product_part"], r["trade_date"]) for r in days.collect()}
        if not merged:
            return 0
        kept = match_frames(table.stored(version), table.beside(REPLACED, "frame_id bigint", version), "left_anti")
        rows = kept.alias("r").join(days.alias("d"), _same_day("r", "d")).select(
            "r.*", F.pmod(F.xxhash64("r.trade_id"), F.col("d.files")).alias("_file"))
        dealt = rows.repartition(*PARTITION_COLUMNS, "_file").sortWithinPartitions(*PARTITION_COLUMNS, "trade_id")
        new = table.write(dealt.select(*TABLE_SCHEMA.fieldNames(), "frame_id", *PARTITION_COLUMNS))
        old = {f for f in version[ROWS] if table.day_of(f) in merged} | set(version.get(REPLACED, []))
        table.versions.commit({ROWS: new}, drop=old)
        table.remove(old)
        return len(merged)
    finally:
        days.unpersist()
