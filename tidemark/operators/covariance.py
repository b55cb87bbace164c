"""How strongly the prices of two products move together, from every trade and without aligning times.

The estimate (Hayashi and Yoshida) adds up the products of all returns whose intervals overlap.
The returns of one product that overlap an interval add up to a difference of two of its
log prices: at its first trade from the interval's end on, less that at its last trade up to the
interval's start.  So each trade needs two look-ups per other product, and no intervals are joined.
Trades are worked through in blocks of time that know each product's nearest trade on either side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.numbers import finite
from tidemark.functions.times import epoch_ntz, seconds_since_epoch
from tidemark.operators.asof import bucket_width
from tidemark.operators.series import collapse_timestamps, product_list
from tidemark.sources.staging import staged

BEFORE, INSIDE, AFTER = -1, 0, 1


def _block_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Each pair's part of the sum (a above b), and each product's squared returns and their number (a = b)."""
    rows = rows.sort_values(["place", "side", "micros"])
    place, side, micros, x = (rows[c].to_numpy() for c in ("place", "side", "micros", "x"))
    same = place[1:] == place[:-1]
    step = np.where(same, np.diff(x), 0.0)
    into, out_of = np.append(0.0, step), np.append(step, 0.0)
    own = side == INSIDE
    returned = np.append(False, same) & own
    n = int(place.max()) + 1
    counts, squares = np.bincount(place[returned], minlength=n), np.bincount(place[returned], into[returned] ** 2, minlength=n)
    present = np.unique(place[own])
    parts = [pd.DataFrame({"a": present, "b": present, "total": squares[present], "returns": counts[present]})]
    starts = np.searchsorted(place, np.arange(n + 1))
    for b in np.unique(place):
        others = present[present > b]
        if not len(others):
            continue
        here = slice(starts[b], starts[b + 1])
        inner = own[here]
        first, times, prices = int(side[here][0] == BEFORE), micros[here][inner], x[here]
        # Trades of the products above b lie behind it in the sorted rows.
        above = np.flatnonzero(own[starts[b + 1]:]) + starts[b + 1]
        last = len(prices) - 1
        until = prices[np.clip(np.searchsorted(times, micros[above], "left") + first, 0, last)]
        since = prices[np.clip(np.searchsorted(times, micros[above], "right") + first - 1, 0, last)]
        sums = np.bincount(place[above], into[above] * until - out_of[above] * since, minlength=n)
        parts.append(pd.DataFrame({"a": others, "b": b, "total": sums[others], "returns": 0}))
    return pd.concat(parts)


def trade_covariance(ticks: DataFrame, seconds: int | None = None) -> DataFrame:
    """product_a, product_b, covariance and correlation of every two products that have a return each.

    A return is the logarithm of a price over the one before it; trades at the same time count
    as one, at their mean price.  ``product_a`` is the greater name in byte order.  The correlation is null
    where a product's price never changes, and can lie outside -1 to 1.  Ticks without a time or a finite price above 0
    are left out.  ``seconds`` is the length of a block, by default one of about a hundred thousand trades.
    """
    spark = ticks.sparkSession
    prices = staged(collapse_timestamps(ticks.where(finite(F.col("price")) > 0)))
    products = product_list(prices)
    if not products:
        return spark.createDataFrame([], "product_a string, product_b string, covariance double, correlation double")
    seconds = seconds or bucket_width(prices, prices.where("false"))
    stretch = F.floor(seconds_since_epoch("time") / seconds)
    # Blocks are numbered without gaps, so that a stray time far from the others adds one block and not thousands.
    blocks = prices.select(stretch.alias("stretch")).distinct().select("stretch", F.row_number().over(Window.orderBy("stretch")).alias("block"))
    first = prices.groupBy("product_id").agg(F.min_by("price", "time").alias("first"))
    names = spark.createDataFrame(list(enumerate(products)), "place int, product_id string")
    micros = ((F.col("time") - epoch_ntz()).cast("decimal(20,6)") * 1_000_000).cast("bigint")
    rows = staged(prices.withColumn("stretch", stretch).join(blocks, "stretch").join(first.join(names, "product_id"), "product_id")
                  .select("block", "place", micros.alias("micros"), F.log(F.col("price") / F.col("first")).alias("x")))
    last_block = rows.agg(F.max("block")).first()[0]
    ends = rows.groupBy("place", "block").agg(F.min_by("x", "micros").alias("opening"), F.max_by("x", "micros").alias("closing"))
    order = Window.partitionBy("place").orderBy("block")
    ends = ends.select("*", F.lag("block", 1, 0).over(order).alias("previous"), F.lead("block", 1, last_block).over(order).alias("following"))

    def edges(side: int, x: str, low, high) -> DataFrame:
        reached = ends.where(low <= high).select("place", F.col(x).alias("x"), F.explode(F.sequence(low, high)).alias("block"))
        return reached.select("block", "place", F.lit(0).cast("bigint").alias("micros"), "x", F.lit(side).alias("side"))

    near = (rows.withColumn("side", F.lit(INSIDE))
            .union(edges(BEFORE, "closing", F.col("block") + 1, F.col("following")))
            .union(edges(AFTER, "opening", F.greatest(F.col("previous"), F.lit(1)), F.col("block") - 1)))
    sums = (near.groupBy("block").applyInPandas(_block_sums, "a int, b int, total double, returns bigint")
            .groupBy("a", "b").agg(F.sum("total").alias("total"), F.sum("returns").alias("returns")))
    sums = staged(sums)
    own = sums.where("a = b AND returns > 0").join(names, F.col("a") == F.col("place"))
    one, two = (own.select(F.col("a").alias(k), F.col("product_id").alias(f"product_{k}"), F.sqrt("total").alias(f"scale_{k}")) for k in "ab")
    scale = F.col("scale_a") * F.col("scale_b")
    return sums.where("a > b").join(one, "a").join(two, "b").select(
        "product_a", "product_b", F.col("total").alias("covariance"), F.when(scale > 0, F.col("total") / scale).alias("correlation"))
