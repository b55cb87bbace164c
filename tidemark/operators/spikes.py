"""Trades priced far from the trades around them, such as wrong entries and trades on an empty book."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.functions.numbers import finite
from tidemark.operators.running import with_sum_before

#: Trades in a block; each block also sees the neighbours of its first and last trades.
BLOCK = 100_000


def _median_and_spike(prices: np.ndarray, side: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Median of the ``side`` prices before and after each price that has so many, and whether the price is a spike."""
    around = np.lib.stride_tricks.sliding_window_view(prices, 2 * side + 1)
    price = around[:, side]
    near = np.sort(np.delete(around, side, axis=1), axis=1)
    low, high = near[:, side - 1], near[:, side]
    # Distances from the median add up to the upper half less the lower half, so the median cancels out.
    # Both sides of the comparison are multiplied by 4 * side, which leaves whole multiples of the prices.
    apart = 2 * side * np.abs(2 * price - low - high)
    spread = 2 * times * (near[:, side:].sum(axis=1) - near[:, :side].sum(axis=1))
    spike = apart > spread
    # Prices of 24 bits add up exactly in 53 bits unless they lie far apart; those few are compared as fractions.
    size = np.abs(around)
    least = np.where(size > 0, size, np.inf).min(axis=1)
    for i in np.flatnonzero(size.max(axis=1) * (8 * side * (side + times)) >= least * 2.0**29):
        x = [Fraction(v) for v in near[i]]
        spike[i] = 2 * side * abs(2 * Fraction(price[i]) - x[side - 1] - x[side]) > 2 * times * (sum(x[side:]) - sum(x[:side]))
    return (low + high) / 2, spike


def price_spikes(ticks: DataFrame, side: int = 25, times: int = 10, block: int = BLOCK, seconds: int | None = None) -> DataFrame:
    """product_id, trade_id, time, price, median and spike of every tick with a time and a finite price.

    ``median`` is that of the ``side`` trades before and the ``side`` after, by (time, trade_id).  A
    trade is a spike if its price is further from it than ``times`` the mean distance of those
    neighbours.  The first and last trades of a product lack neighbours: null and false.
    Prices are 32-bit values, as the tick table stores them.
    """
    rows = ticks.select("product_id", "trade_id", "time", finite(F.col("price")).alias("price")).where("time IS NOT NULL AND price IS NOT NULL")
    numbered = with_sum_before(rows, F.lit(1).cast("bigint"), "at", seconds)
    blocks = F.sequence(F.floor((F.col("at") - side) / block), F.floor((F.col("at") + side) / block))
    near = numbered.withColumn("block", F.explode(blocks))

    def marked(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        at, prices = table["at"].to_numpy(), table["price"].to_numpy()
        median, spike = np.full(len(at), np.nan), np.zeros(len(at), dtype=bool)
        if len(at) > 2 * side:
            median[side:-side], spike[side:-side] = _median_and_spike(prices, side, times)
        known = np.zeros(len(at), dtype=bool)
        known[side : max(len(at) - side, side)] = True
        out = table.select(["product_id", "trade_id", "time", "price"]).append_column("median", pa.array(median, mask=~known)).append_column("spike", pa.array(spike))
        return out.filter(pa.array(at // block == table["block"][0].as_py()))

    return near.groupBy("product_id", "block").applyInArrow(
        marked, "product_id string, trade_id int, time timestamp_ntz, price double, median double, spike boolean")
