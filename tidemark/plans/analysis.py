"""Analysis jobs over the stored tick table.

Each job takes a SparkSession and the folder holding the stored tables and
returns a lazy DataFrame.  Together they reproduce the price study: one
product's per-second chart, the rebased comparison of all products, and the
correlation heatmap of aligned price levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.sources.staging import staged
from tidemark.operators import asof, backtest, bars, correlation, covariance, distribution, leadlag, ordering, series, spikes
from tidemark.plans.tables import stored_ticks
from tidemark.sources.tables import ticker_scan as widen

# The busiest product and the one it is compared with in the single-pair as-of job.
HOT_PRODUCT = "KAV-USD"
PAIR_PRODUCT = "ORL-USD"


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks for analysis: fifteen columns, measures as double."""
    return widen(stored_ticks(spark, folder))


def ticker_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ticks(spark, folder)


def price_projection(spark: SparkSession, folder: str) -> DataFrame:
    return series.price_projection(ticks(spark, folder))


def product_series(spark: SparkSession, folder: str, product: str = HOT_PRODUCT) -> DataFrame:
    return series.product_series(ticks(spark, folder), product)


def distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return series.distinct_products(ticks(spark, folder))


def round_time(spark: SparkSession, folder: str) -> DataFrame:
    return series.round_time(ticks(spark, folder)).select("product_id", "trade_id", "time", "time_s")


def second_mean(spark: SparkSession, folder: str, product: str = HOT_PRODUCT) -> DataFrame:
    return series.second_mean(ticks(spark, folder), product)


def second_mean_all_products(spark: SparkSession, folder: str) -> DataFrame:
    return series.second_mean_all_products(ticks(spark, folder))


def first_tick(spark: SparkSession, folder: str) -> DataFrame:
    return series.first_tick(ticks(spark, folder), "trade_id")


def first_tick_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return series.first_tick(ticks(spark, folder), "time")


def attach_baseline(spark: SparkSession, folder: str) -> DataFrame:
    t = ticks(spark, folder)
    return series.attach_baseline(t, staged(series.first_tick(t, "trade_id")))


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    return series.rebased_ticks(ticks(spark, folder), "trade_id")


def rebased_comparison(t: DataFrame, baseline_order: str = "trade_id") -> DataFrame:
    """Rebased prices averaged per product and rounded second (the comparison chart)."""
    return series.product_second_mean(t, staged(series.first_tick(t, baseline_order)))


def product_second_mean(spark: SparkSession, folder: str) -> DataFrame:
    return rebased_comparison(ticks(spark, folder), "trade_id")


def product_second_mean_time_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return rebased_comparison(ticks(spark, folder), "time")


def collapse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return series.collapse_timestamps(ticks(spark, folder))


def price_series(t: DataFrame) -> DataFrame:
    """One non-null price per product and exact time: the input of alignment."""
    return series.collapse_timestamps(t).where(F.col("price").isNotNull())


def reusable(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint dir, when one is set.

    Alignment reads the price series several times (product list, anchor
    times, the as-of join); a checkpoint computes it once and cuts the lineage,
    and it survives the loss of executors.  Without a checkpoint dir the series
    is recomputed instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


def pivot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The wide price table: one row per exact time, one column per product."""
    return series.pivot_prices(series.collapse_timestamps(ticks(spark, folder)))


def observed_prices(spark: SparkSession, folder: str, product: str = HOT_PRODUCT) -> DataFrame:
    """One product's observed times and prices: its column of the wide table without gaps.

    That column holds exactly the product's collapsed prices that are not null,
    so the product is filtered first - the filter reaches the Parquet scan - and
    the wide table of every product is never built (``series.observed_prices``
    takes a wide table when one is at hand).
    """
    t = ticks(spark, folder).where(F.col("product_id") == F.lit(product))
    return series.collapse_timestamps(t).where(F.col("price").isNotNull()).select("time", "price")


def asof_nearest(spark: SparkSession, folder: str, left: str = HOT_PRODUCT, right: str = PAIR_PRODUCT) -> DataFrame:
    s = reusable(price_series(ticks(spark, folder).where(F.col("product_id").isin(left, right))))
    lhs = s.where(F.col("product_id") == left).select("time", "price")
    rhs = s.where(F.col("product_id") == right).select("time", "price")
    return asof.asof_nearest(lhs, rhs, on="time", values=["price"])


def align_products(spark: SparkSession, folder: str, anchor: str | None = None) -> DataFrame:
    return asof.align_products(reusable(price_series(ticks(spark, folder))), anchor)


def correlation_matrix(t: DataFrame, anchor: str | None = None) -> DataFrame:
    """Correlation of aligned price levels for every ordered pair of products."""
    s = reusable(price_series(t))
    typical = correlation.typical_prices(s)
    aligned = asof.align_products(s, anchor, products=list(typical))
    return correlation.price_correlation(aligned, typical)


def price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(ticks(spark, folder))


def price_correlation_with_anchor(spark: SparkSession, folder: str, anchor: str = HOT_PRODUCT) -> DataFrame:
    return correlation_matrix(ticks(spark, folder), anchor)


def correlation_triangle(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.correlation_triangle(correlation_matrix(ticks(spark, folder)))


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    t = ticks(spark, folder).select("product_id", "trade_id", "time", "price")
    return ordering.sort_by_time(t)


def head_ticks(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return ordering.head_ticks(ticks(spark, folder), n)


def tail_ticks(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return ordering.tail_ticks(ticks(spark, folder), n)


def rebased_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    t = ticks(spark, folder)
    last = ordering.latest(t.select("product_id", "trade_id", "time", "price"), n)
    return ordering.latest(series.normalize_prices(series.attach_baseline(last, staged(series.first_tick(t, "trade_id")))), n)


def lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Which products' moves precede those of others, at lags of 0 to 10 minutes."""
    return leadlag.lead_lag(ticks(spark, folder))


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Price bars of equal traded volume, about 50 a day, in which busy and quiet hours weigh alike."""
    return bars.volume_bars(ticks(spark, folder))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade with the median price of those around it, and whether it lies far off."""
    return spikes.price_spikes(ticks(spark, folder))


def price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Price quantiles per hour, day and month; days and months come from the hours' stored summaries alone."""
    summaries = staged(distribution.summarize_prices(ticks(spark, folder)))
    hours, days, months = (distribution.price_distribution(summaries, p) for p in distribution.PERIODS)
    return hours.union(days).union(months)


def trade_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly every two products move together, from each single trade."""
    return covariance.trade_covariance(ticks(spark, folder))


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What a moving-average rule would have earned on every product, for 21 pairs of windows, beside simply holding it."""
    return backtest.crossover_backtest(ticks(spark, folder))
