"""Ordered views: the time-ordered points behind line charts, head and tail.

Head and tail are top-k reports (``orderBy(...).limit(n)`` plans as a
distributed take-ordered, each task keeping only its best ``n``).  Their limit
is the feature, not a cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.schema import TICK_FIELDS


def sort_by_time(series: DataFrame) -> DataFrame:
    """Ascending by time, then product_id (byte order), then trade_id; null times last."""
    return series.orderBy(
        F.col("time").asc_nulls_last(), F.col("product_id").asc(), F.col("trade_id").asc()
    )


def head_ticks(ticks: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` ticks with the smallest ``(product_id, trade_id)``, in that order."""
    return ticks.select(*TICK_FIELDS).orderBy("product_id", "trade_id").limit(n)


def latest(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the greatest ``(time, product_id, trade_id)``, listed ascending.

    Rows with null time are left out.
    """
    top = rows.where(F.col("time").isNotNull()).orderBy(
        F.col("time").desc(), F.col("product_id").desc(), F.col("trade_id").desc()
    ).limit(n)
    return top.orderBy("time", "product_id", "trade_id")


def tail_ticks(ticks: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest ticks by time, oldest of them first; all fifteen columns."""
    return latest(ticks.select(*TICK_FIELDS), n)
