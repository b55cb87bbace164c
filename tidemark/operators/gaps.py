"""Trades that a tick table lacks, as ranges of trade numbers.

Trade numbers are cut into stretches of fixed length.  A gap lies either inside a stretch or
between the ends of two neighbouring ones, so no task sees all trades of a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from tidemark.functions.frames import frame_fields
from tidemark.functions.numbers import to_integer

HEARTBEAT = "heartbeat"
HEARTBEAT_FIELDS = T.StructType([T.StructField(n, T.StringType()) for n in ("type", "product_id", "last_trade_id")])
#: Trade numbers in a stretch.
STRETCH = 100_000


def heartbeats(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, product_id and trade_id: the trade that each heartbeat names as its product's last.

    Heartbeats without a text product_id or a 32-bit whole number, quoted or bare, are left out.
    """
    # Only texts that may say so are parsed; with a backslash, the word can be written in escapes.
    may = F.col("value").contains(HEARTBEAT) | F.col("value").contains("\\")
    parsed = frames.where(may).select(*keep, "value", frame_fields("value", HEARTBEAT_FIELDS).alias("_j"))
    # Conditions on what ``inline`` returns stay above it; further down they would parse each text again.
    parsed = parsed.select(*keep, "value", F.inline(F.array("_j")).alias("_ok", "_f"))
    named = parsed.where(F.col("_ok") & (F.col("_f.type") == HEARTBEAT) & F.col("value").rlike(r'"product_id"\s*:\s*"'))
    return (named.select(*keep, F.col("_f.product_id").alias("product_id"), to_integer(F.col("_f.last_trade_id"), T.IntegerType()).alias("trade_id"))
            .where("product_id IS NOT NULL AND trade_id IS NOT NULL"))


def missing_trades(ticks: DataFrame, named: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per unbroken range of trade numbers that ``ticks`` lacks.

    Columns: product_id, first_trade_id, last_trade_id, trades (how many) and the times of the stored trades
    next to the range, time_before and time_after.  A product's numbers are expected from its lowest stored
    one to its highest stored one, or the highest that ``named`` (product_id, trade_id) has if that is
    greater.  Products that have no stored trade, or lack none, give no row.
    """
    rows = ticks.select("product_id", F.col("trade_id").cast("bigint").alias("n"), "time").withColumn("stretch", F.floor(F.col("n") / stretch))
    inside = Window.partitionBy("product_id", "stretch").orderBy("n")
    near = rows.select("product_id", F.col("n").alias("below"), F.col("time").alias("time_before"),
                       F.lead("n").over(inside).alias("above"), F.lead("time").over(inside).alias("time_after"))
    ends = rows.groupBy("product_id", "stretch").agg(
        F.min("n").alias("low"), F.min_by("time", "n").alias("low_time"), F.max("n").alias("high"), F.max_by("time", "n").alias("high_time"))
    across = Window.partitionBy("product_id").orderBy("stretch")
    last = named.groupBy("product_id").agg((F.max("trade_id").cast("bigint") + 1).alias("end"))
    between = ends.select("product_id", F.col("high").alias("below"), F.col("high_time").alias("time_before"),
                          F.lead("low").over(across).alias("above"), F.lead("low_time").over(across).alias("time_after"))
    between = between.join(last, "product_id", "left").select(
        "product_id", "below", "time_before", F.coalesce("above", "end").alias("above"), "time_after")
    trades = F.col("above") - F.col("below") - 1
    return near.union(between).where(trades > 0).select(
        "product_id", (F.col("below") + 1).cast("int").alias("first_trade_id"), (F.col("above") - 1).cast("int").alias("last_trade_id"),
        trades.alias("trades"), "time_before", "time_after")
