"""Price distributions of any period, read from small stored summaries instead of the trades.

A summary holds a quantile sketch per product and hour.  Sketches merge, so a day, a month or any
other run of hours costs a few summaries, however many trades it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.numbers import finite

#: Size of a sketch: ranks are off by about 0.3 per cent at most, a third of the 1 per cent that is promised.
SKETCH = 1000
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
PERIODS = ("hour", "day", "month")


def period_start(time: Column, period: str) -> Column:
    """The start of the clock hour, calendar day or month that contains a time, free of time zones."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    day = F.lit(1) if period == "month" else F.dayofmonth(time)
    hour = F.hour(time) if period == "hour" else F.lit(0)
    return F.make_timestamp_ntz(F.year(time), F.month(time), day, hour, F.lit(0), F.lit(0))


def summarize_prices(ticks: DataFrame) -> DataFrame:
    """product_id, hour, trades, lowest, highest and sketch: to be stored.  Ticks without a time or a finite price are left out.

    Summaries of later ticks can be appended to earlier ones, also for the same hours.
    """
    rows = ticks.select("product_id", "time", finite(F.col("price")).alias("price")).where("time IS NOT NULL AND price IS NOT NULL")
    return rows.groupBy("product_id", period_start(F.col("time"), "hour").alias("hour")).agg(
        F.count("*").alias("trades"), F.min("price").alias("lowest"), F.max("price").alias("highest"),
        F.kll_sketch_agg_double("price", SKETCH).alias("sketch"))


def price_distribution(summaries: DataFrame, period: str) -> DataFrame:
    """product_id, period, start, trades, lowest, p05 to p95 and highest of each ``period``, from stored summaries.

    Each quantile is the price of a trade; the share of trades below it is off by at most 0.01.
    """
    merged = summaries.groupBy("product_id", period_start(F.col("hour"), period).alias("start")).agg(
        F.sum("trades").alias("trades"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.kll_merge_agg_double("sketch", SKETCH).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("product_id", F.lit(period).alias("period"), "start", "trades", "lowest", *quantiles, "highest")
