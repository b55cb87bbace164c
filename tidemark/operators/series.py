"""Price series over stored ticks: projections, baselines, rebasing, per-second means.

Inputs are tick DataFrames with measures as double (see ``sources.tables.ticker_scan``).
Aggregates are hash aggregates keyed by product and time, so they combine on
the map side before any shuffle; per-product lookups (baselines) have one row
per product and are joined without shuffling the ticks when small enough
(the planner checks their size at run time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.times import round_time as round_to, round_to_second
from tidemark.sources.staging import staged


def _clean(c: Column) -> Column:
    """A measure with NaN treated as missing, as the feed's ``NaN`` means no value."""
    return F.when(~F.isnan(c), c)


def price_projection(ticks: DataFrame) -> DataFrame:
    """``product_id, time, price`` of every tick; nulls and repeats stay."""
    return ticks.select("product_id", "time", F.col("price").cast("double").alias("price"))


def product_series(ticks: DataFrame, product: str) -> DataFrame:
    """``time, price`` of one product's ticks (exact, case-sensitive match)."""
    return ticks.where(F.col("product_id") == F.lit(product)).select(
        "time", F.col("price").cast("double").alias("price")
    )


def distinct_products(ticks: DataFrame) -> DataFrame:
    """The products present, compared exactly."""
    return ticks.select("product_id").distinct()


def round_time(ticks: DataFrame, time_col: str = "time", out: str = "time_s", seconds: int = 1) -> DataFrame:
    """Add ``time_s``: the time rounded to the nearest ``seconds``, halves to even."""
    return ticks.withColumn(out, round_to(F.col(time_col), seconds))


def first_tick(ticks: DataFrame, order: str = "trade_id") -> DataFrame:
    """Each product's baseline tick: ``product_id, trade_id, time, price``.

    ``order="trade_id"`` takes the lowest trade number, the table's key order,
    whatever its time.  ``order="time"`` takes the earliest non-null time, ties by
    lowest trade number; a product with no time at all falls back to its lowest
    trade number.  Null prices are eligible.
    """
    price = F.col("price").cast("double")
    if order == "trade_id":
        # trade_id is unique within a product, so each scalar min_by picks the
        # same row; scalar buffers keep this a hash aggregate.
        first = ticks.groupBy("product_id").agg(
            F.min("trade_id").alias("trade_id"),
            F.min_by("time", "trade_id").alias("time"),
            F.min_by(price, "trade_id").alias("price"),
        )
        return first.select("product_id", "trade_id", "time", "price")
    if order != "time":
        raise ValueError(f"order must be 'trade_id' or 'time', not {order!r}")
    rank = F.struct(F.col("time").isNull(), F.col("time"), F.col("trade_id"))
    row = F.struct("trade_id", "time", price.alias("price"))
    first = ticks.groupBy("product_id").agg(F.min_by(row, rank).alias("_b"))
    return first.select("product_id", "_b.trade_id", "_b.time", "_b.price")


def attach_baseline(ticks: DataFrame, first: DataFrame) -> DataFrame:
    """Every tick with its product's baseline as ``time_earliest, price_earliest``.

    Many-to-one inner join on ``product_id``; every tick row is kept.  Give ``first`` as a
    stored table (``sources.staging.staged``): then its real size is known and the ticks
    are not shuffled.
    """
    base = first.select(
        "product_id", F.col("time").alias("time_earliest"), F.col("price").alias("price_earliest")
    )
    rows = ticks.select("product_id", "trade_id", "time", F.col("price").cast("double").alias("price"))
    return rows.join(base, "product_id", "inner")


def price_ratio(price: Column, baseline: Column) -> Column:
    """``price / baseline``; null when either is null or NaN or the baseline is 0."""
    p, b = _clean(price), _clean(baseline)
    return F.when(b != 0, p / b)


def normalize_prices(with_baseline: DataFrame) -> DataFrame:
    """Add ``price_norm = price / price_earliest`` so each product starts at 1.0."""
    return with_baseline.withColumn("price_norm", price_ratio(F.col("price"), F.col("price_earliest")))


def rebased_ticks(ticks: DataFrame, baseline_order: str = "trade_id") -> DataFrame:
    """Ticks with baseline and ``price_norm``: first_tick, attach_baseline, normalize."""
    return normalize_prices(attach_baseline(ticks, staged(first_tick(ticks, baseline_order))))


def second_mean(ticks: DataFrame, product: str) -> DataFrame:
    """One product's mean price per rounded second, ordered by ``time_s``.

    Unweighted over rows; rows sharing a time count separately; seconds without
    ticks give no row; null if every price in the second is null.
    """
    rows = ticks.where((F.col("product_id") == F.lit(product)) & F.col("time").isNotNull())
    per = rows.groupBy(round_to_second(F.col("time")).alias("time_s")).agg(
        F.avg(_clean(F.col("price").cast("double"))).alias("price")
    )
    return per.orderBy("time_s")


def second_mean_all_products(ticks: DataFrame) -> DataFrame:
    """Mean price per product and rounded second, for every product at once."""
    rows = ticks.where(F.col("time").isNotNull())
    return rows.groupBy("product_id", round_to_second(F.col("time")).alias("time_s")).agg(
        F.avg(_clean(F.col("price").cast("double"))).alias("price")
    )


def product_second_mean(ticks: DataFrame, first: DataFrame) -> DataFrame:
    """Per product and rounded second: mean price, the baseline price, mean price_norm.

    ``first`` holds each product's baseline tick.  The baseline is one number per product,
    so prices are averaged first and only the means are joined and rebased.  Rows with null
    time are ignored; means skip nulls and are null without input.
    """
    base = first.select("product_id", F.col("price").alias("price_earliest"))
    means = second_mean_all_products(ticks).join(base, "product_id")
    return means.withColumn("price_norm", price_ratio(F.col("price"), F.col("price_earliest")))


def collapse_timestamps(ticks: DataFrame) -> DataFrame:
    """One price per product and exact time: the mean of the rows sharing it.

    Rows with null time are left out; the mean skips null prices and is null
    when all are null.  Times are not rounded.
    """
    rows = ticks.where(F.col("time").isNotNull())
    return rows.groupBy("product_id", "time").agg(
        F.avg(_clean(F.col("price").cast("double"))).alias("price")
    )


def product_list(series: DataFrame) -> list[str]:
    """Sorted distinct products of a series.

    The one value that reaches the Spark driver: one short string per product,
    needed to name pivot columns and pick the anchor.
    """
    rows = series.select("product_id").distinct().collect()
    return sorted((r["product_id"] for r in rows if r["product_id"] is not None), key=lambda s: s.encode("utf-8"))


def pivot_prices(collapsed: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one row per time, one column per product (sorted), null where no trade.

    Takes the output of ``collapse_timestamps``, which has one price per
    product and time.  Passing ``products`` spares Spark a pass to find them.
    """
    values = list(products) if products is not None else product_list(collapsed)
    return collapsed.groupBy("time").pivot("product_id", values).agg(F.first("price"))


def observed_prices(wide: DataFrame, product: str) -> DataFrame:
    """One product's column of the wide table with its gaps dropped: ``time, price``."""
    return wide.select("time", F.col(f"`{product}`").alias("price")).where(F.col("price").isNotNull())
