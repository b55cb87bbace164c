"""Running sums over the trades of a product, with a busy product spread over many tasks.

Time is cut into stretches.  One pass sums each stretch, a scan of those few sums says what
came before each, and a second pass adds up inside the stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.times import seconds_since_epoch
from tidemark.operators.asof import bucket_width

ORDER = ("time", "trade_id")


def with_sum_before(ticks: DataFrame, value: Column, name: str, seconds: int | None = None) -> DataFrame:
    """``ticks`` with the column ``name``: the sum of ``value`` over the product's earlier ticks, 0 for the first.

    Ticks are ordered by (time, trade_id); none may lack a time.  ``seconds`` is the length
    of a stretch, by default one that holds about a hundred thousand ticks of the busiest product.
    """
    seconds = seconds or bucket_width(ticks, ticks.where("false"), by=["product_id"])
    placed = ticks.withColumn("_value", value).withColumn("_stretch", F.floor(seconds_since_epoch("time") / seconds))
    kind = placed.select(F.sum("_value").alias("s")).schema["s"].dataType
    zero = F.lit(0).cast(kind)
    sums = placed.groupBy("product_id", "_stretch").agg(F.sum("_value").alias("_sum"))
    until_here = (Window.unboundedPreceding, -1)
    stretches = Window.partitionBy("product_id").orderBy("_stretch").rowsBetween(*until_here)
    carried = sums.select("product_id", "_stretch", F.coalesce(F.sum("_sum").over(stretches).cast(kind), zero).alias("_carried"))
    inside = Window.partitionBy("product_id", "_stretch").orderBy(*ORDER).rowsBetween(*until_here)
    total = (F.coalesce(F.sum("_value").over(inside), zero) + F.col("_carried")).cast(kind)
    return placed.join(carried, ["product_id", "_stretch"]).withColumn(name, total).drop("_value", "_stretch", "_carried")
