"""Price bars of equal traded volume: many in busy hours, few in quiet ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.numbers import finite
from tidemark.operators.running import ORDER, with_sum_before

#: Sizes are exact to 8 decimals, and so are their sums up to 10**20; a greater one stops the job.
SIZE = "decimal(28,8)"


def volume_bars(ticks: DataFrame, per_day: int = 50, seconds: int | None = None) -> DataFrame:
    """One row per product and bar: its first and last time, open, high, low and close, volume and trades.

    A product's volume is cut into ``per_day`` equal parts for each date on which it traded.  A
    trade belongs whole to the part in which it begins, so a large one can skip the numbers of
    the next parts.  Ticks without a time, a finite price or a size above 0 are left out.
    """
    rows = (ticks.select("product_id", "trade_id", "time", finite(F.col("price")).alias("price"), finite(F.col("last_size")).cast(SIZE).alias("size"))
            .where("time IS NOT NULL AND price IS NOT NULL AND size > 0"))
    days = rows.groupBy("product_id", F.to_date("time").alias("day")).agg(F.sum("size").alias("size"))
    totals = days.groupBy("product_id").agg(F.sum("size").cast(SIZE).alias("total"), (F.count("*") * per_day).cast("decimal(9,0)").alias("parts"))
    before = with_sum_before(rows, F.col("size"), "before", seconds).withColumn("before", F.col("before").cast(SIZE))
    # Whole-number division of exact decimals: a trade at the very edge of a part lands in the right one.
    placed = before.join(totals, "product_id").withColumn("bar", F.expr("(before * parts) div total"))
    at = F.struct(*ORDER)
    return placed.groupBy("product_id", "bar").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.min_by("price", at).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", at).alias("close"), F.sum("size").cast("double").alias("volume"), F.count("*").alias("trades"))
