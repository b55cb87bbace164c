"""A table of one-minute candles kept current while ticks are ingested.

Candles lie beside the tick table and are committed with the ticks they come from, so neither
is ever ahead of the other, also after a stop or a replayed micro-batch.  Each commit works out
anew only the minutes that its ticks touch: those of new ticks, late ones included, and those
of ticks that better frames replace.  The latest revision of a minute counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.times import floor_minute
from tidemark.operators.candles import CANDLE, minute_candles
from tidemark.sources.tables import TickTable, match_frames
from tidemark.streaming.ingest import TickIngest

CANDLES = "candles"
REVISED = f"{CANDLE}, revision bigint"


class CandleIngest(TickIngest):
    """Ingest that also keeps the candles of its tick table.  Fill an empty table with ``load``, so that they cover all of it."""

    def load(self, ticks: DataFrame) -> None:
        """Append ticks to an empty table, with their candles."""
        self.table.append(ticks, None, {CANDLES: minute_candles(ticks).withColumn("revision", F.lit(0).cast("bigint"))})

    def beside(self, new: DataFrame, replaced: DataFrame | None) -> dict[str, DataFrame]:
        minute = floor_minute("time").alias("minute")
        touched = new.select("product_id", minute)
        if replaced is not None:
            touched = touched.union(replaced.select("product_id", minute))
        touched = touched.where("minute IS NOT NULL").distinct()
        number, version = self.table.versions.latest()
        products = {r["product_id"] for r in touched.select("product_id").distinct().collect()}
        days = touched.select(F.col("product_id").alias("product_part"), F.to_date("minute").alias("trade_date"), "minute")
        stored = self.table.rows_of(products, version).withColumn("minute", minute)
        stored = stored.join(days, ["product_part", "trade_date", "minute"], "left_semi")
        if replaced is not None:
            stored = match_frames(stored, replaced, "left_anti")
        columns = ("product_id", "time", "trade_id", "price", "last_size")
        candles = minute_candles(stored.select(*columns).unionByName(new.select(*columns)))
        # A minute that has lost all its trades is stored with none, which hides its earlier candle.
        revised = touched.join(candles, ["product_id", "minute"], "left").withColumns(
            {"trades": F.coalesce("trades", F.lit(0)), "revision": F.lit(number + 1).cast("bigint")})
        return {CANDLES: revised.select(*(c.split()[0] for c in REVISED.split(", ")))}


def candle_table(table: TickTable) -> DataFrame:
    """The candles as of the table's latest version, one row per product and minute with trades."""
    values = [c.split()[0] for c in CANDLE.split(", ")][2:]
    latest = table.beside(CANDLES, REVISED).groupBy("product_id", "minute").agg(F.max_by(F.struct(*values), "revision").alias("c"))
    return latest.select("product_id", "minute", "c.*").where("trades > 0")


def compact_candles(table: TickTable) -> None:
    """Keep only the latest revision of each candle, in few files, in one step."""
    number, version = table.versions.latest()
    old = set(version.get(CANDLES, []))
    if len(old) > 1:
        rows = candle_table(table).withColumn("revision", F.lit(number).cast("bigint")).hint("rebalance")
        new = table.write_beside(CANDLES, rows)
        table.versions.commit({CANDLES: [new]}, drop=old)
        table.remove(old)
