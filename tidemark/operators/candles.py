"""One-minute price candles of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.numbers import finite
from tidemark.functions.times import floor_minute

CANDLE = "product_id string, minute timestamp_ntz, open double, high double, low double, close double, volume double, trades bigint"


def minute_candles(ticks: DataFrame) -> DataFrame:
    """One row per product and minute with trades: first, highest, lowest and last price, traded volume and number of trades.

    Trades go by (time, trade_id).  Those without a time or a finite price are left out; sizes that
    are null or not finite add nothing to the volume, which is null if there is no other.
    """
    rows = ticks.select("product_id", floor_minute("time").alias("minute"), F.struct("time", "trade_id").alias("at"),
                        finite(F.col("price")).alias("price"), finite(F.col("last_size")).alias("size"))
    return rows.where("minute IS NOT NULL AND price IS NOT NULL").groupBy("product_id", "minute").agg(
        F.min_by("price", "at").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "at").alias("close"), F.sum("size").alias("volume"), F.count("*").alias("trades"))
