"""Which products' price moves precede those of others: correlations of one-minute returns at several lags.

A row for each pair, lag and minute would be the data times the number of products, so the
minutes are cut into blocks instead.  Each block becomes a matrix of returns, with the minutes after
it that the lags reach into, and gives one matrix product of sums per lag.  Adding them up is all
that is left to do.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.numbers import finite
from tidemark.functions.times import minutes_since_epoch
from tidemark.operators.series import product_list
from tidemark.sources.staging import staged

#: Minutes in a block.
BLOCK = 10_080
SUMS = ("n", "x", "y", "xx", "yy", "xy", "moves_x", "moves_y")


def minute_closes(ticks: DataFrame) -> DataFrame:
    """(product_id, minute, close): the price of the last trade, by (time, trade_id), of each minute that has one.

    Minutes count from 1970.  Trades without a time or a finite price above 0 are left out.
    """
    price = finite(F.col("price"))
    rows = ticks.where(F.col("time").isNotNull() & (price > 0))
    return rows.groupBy("product_id", minutes_since_epoch("time").alias("minute")).agg(F.max_by(price, F.struct("time", "trade_id")).alias("close"))


def closes_by_block(closes: DataFrame, block: int, last: int, back: int, ahead: int) -> DataFrame:
    """The closes of every block of minutes up to the one of ``last``, also those ``back`` minutes before and ``ahead`` minutes after it.

    In addition each product has its last close before all of these, so that a stretch without trades has a price.
    """
    own = closes.withColumn("block", F.floor(F.col("minute") / block))
    reach = F.filter(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1),
                     lambda b: (F.col("minute") >= b * block - back) & (F.col("minute") < (b + 1) * block + ahead))
    near = own.select("product_id", "minute", "close", F.explode(reach).alias("block"))
    early = F.floor((F.col("minute") + back) / block) + 1
    ends = closes.groupBy("product_id", early.alias("block")).agg(F.max("minute").alias("minute"), F.max_by("close", "minute").alias("close"))
    following = F.lead("block").over(Window.partitionBy("product_id").orderBy("block"))
    until = F.least(F.coalesce(following - 1, F.lit(last // block)), F.lit(last // block))
    carried = ends.withColumn("until", until).where("block <= until").select("product_id", "minute", "close", F.explode(F.sequence("block", "until")).alias("block"))
    return near.where(F.col("block") <= last // block).union(carried)


def held_forward(closes: np.ndarray) -> np.ndarray:
    """Along the last axis, each missing close (NaN) replaced by the one before it."""
    at = np.maximum.accumulate(np.where(np.isnan(closes), -1, np.arange(closes.shape[-1])), axis=-1)
    return np.where(at < 0, np.nan, np.take_along_axis(closes, np.maximum(at, 0), axis=-1))


def _block_sums(products: Sequence[str], lags: int, block: int, last: int):
    """A function of one block's closes that gives its sums for each pair of products and lag."""
    place = {p: i for i, p in enumerate(products)}

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        # Columns from two minutes before the block, so that the first return and the one before it are known.
        start = int(rows["block"].iloc[0]) * block - 2
        width = min(block + lags, last - start - 1) + 2
        closes = np.full((len(products), width), np.nan)
        rows = rows.sort_values("minute")
        at = np.maximum(rows["minute"].to_numpy() - start, 0)
        closes[rows["product_id"].map(place).to_numpy(), at] = rows["close"].to_numpy()
        closes = held_forward(closes)
        returns = np.log(closes[:, 1:] / closes[:, :-1])
        known = ~np.isnan(returns)
        r, v = np.where(known, returns, 0.0), known.astype(float)
        before = np.zeros_like(v)
        before[:, 1:] = v[:, 1:] * v[:, :-1]
        moved = before.copy()
        moved[:, 1:] *= returns[:, 1:] != returns[:, :-1]
        out = []
        for lag in range(lags + 1):
            end = min(1 + block, r.shape[1] - lag)
            if end <= 1:
                break
            x, y = slice(1, end), slice(1 + lag, end + lag)
            parts = [v[:, x] @ v[:, y].T, r[:, x] @ v[:, y].T, v[:, x] @ r[:, y].T, r[:, x] ** 2 @ v[:, y].T, v[:, x] @ (r[:, y] ** 2).T,
                     r[:, x] @ r[:, y].T, moved[:, x] @ before[:, y].T, before[:, x] @ moved[:, y].T]
            i, j = np.nonzero((parts[0] > 0) & ~np.eye(len(products), dtype=bool))
            out.append(pd.DataFrame({"leader": i, "follower": j, "lag": lag, **{name: p[i, j] for name, p in zip(SUMS, parts)}}))
        return pd.concat(out) if out else pd.DataFrame(columns=["leader", "follower", "lag", *SUMS])

    return sums


def lead_lag(ticks: DataFrame, lags: int = 10, block: int = BLOCK) -> DataFrame:
    """leader, follower, lag, minutes and corr of every ordered pair of products at lags of 0 to ``lags`` minutes.

    A return is the logarithm of a minute's close over the close a minute earlier; a minute without
    trades has the close before it.  Returns run from the minute after a product's first trade to the
    minute of the last trade of any.  ``corr`` relates the leader's returns to the follower's ``lag``
    minutes later; ``minutes`` counts them.  It is null for fewer than two minutes or where one side never changes.
    """
    if lags >= block:
        raise ValueError("a block must be longer than the greatest lag")
    spark = ticks.sparkSession
    closes = staged(minute_closes(ticks))
    products = product_list(closes)
    last = closes.agg(F.max("minute")).first()[0]
    if last is None:
        return spark.createDataFrame([], "leader string, follower string, lag int, minutes bigint, corr double")
    near = closes_by_block(closes, block, last, back=1, ahead=lags)
    sums = near.groupBy("block").applyInPandas(
        _block_sums(products, lags, block, last), "leader int, follower int, lag int, " + ", ".join(f"{s} double" for s in SUMS))
    total = sums.groupBy("leader", "follower", "lag").agg(*(F.sum(s).alias(s) for s in SUMS))

    def spread(one: str, two: str, both: str):
        return F.col("n") * F.col(both) - F.col(one) * F.col(two)

    varies = (F.col("n") >= 2) & (F.col("moves_x") > 0) & (F.col("moves_y") > 0)
    scale = F.sqrt(spread("x", "x", "xx")) * F.sqrt(spread("y", "y", "yy"))
    corr = F.when(varies & (scale > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), spread("x", "y", "xy") / scale)))
    # Pairs without a common minute are listed as well.
    n, names = len(products), F.array(*map(F.lit, products))
    pairs = spark.range(n * n * (lags + 1)).select(*((F.floor(F.col("id") / below) % size).cast("int").alias(name) for name, below, size in
                                                     (("leader", n * (lags + 1), n), ("follower", lags + 1, n), ("lag", 1, lags + 1))))
    return pairs.where("leader != follower").join(total, ["leader", "follower", "lag"], "left").select(
        F.get(names, F.col("leader")).alias("leader"), F.get(names, F.col("follower")).alias("follower"), "lag",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("minutes"), corr.alias("corr"))
