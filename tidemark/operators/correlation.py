"""Pearson correlation of aligned price levels for every pair of products.

The matrix needs, for every pair, the sum of co-deviations over anchor times.
Emitting all product pairs per time would multiply the data by the number of
products, so the work is done as a Gram matrix instead:

1. Aligned rows are gathered per anchor time into one dense price vector
   (products in sorted order; each time holds exactly one price per product).
2. ``mapInPandas`` adds up each partition's prices, squares and products with
   numpy and emits one row per pair.  Prices count from each product's typical
   price, the same in all partitions, so large price levels do not cancel.
3. These sums simply add up per pair, in one aggregate, and give the
   correlations.  A constant series (min equals max), or fewer than two
   anchor times, gives null, never NaN or infinity.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidemark.functions.numbers import finite

SUMS = ("n", "a", "b", "aa", "bb", "ab")
PARTIAL_SCHEMA = ("product_a string, product_b string, n long, a double, b double, aa double, bb double, ab double, "
                  "low_a double, high_a double, low_b double, high_b double")


def typical_prices(series: DataFrame) -> dict[str, float]:
    """Each product's mean price, products in byte order: one number per product reaches the Spark driver."""
    rows = series.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.avg(finite(F.col("price"))).alias("price")).collect()
    return {r["product_id"]: r["price"] or 0.0 for r in sorted(rows, key=lambda r: r["product_id"].encode("utf-8"))}


def price_vectors(aligned: DataFrame) -> DataFrame:
    """One row per anchor time: ``prices`` as an array in sorted product order."""
    entries = F.array_sort(F.collect_list(F.struct("product_id", "price")))
    return aligned.groupBy("time").agg(F.transform(entries, lambda e: e["price"]).alias("prices"))


def _partial_sums(typical: Mapping[str, float]):
    names, centre = np.array(list(typical), dtype=object), np.array(list(typical.values()))
    p = len(names)
    ia, ib = np.triu_indices(p)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total, gram = 0, np.zeros(p), np.zeros((p, p))
        low, high = np.full(p, np.inf), np.full(p, -np.inf)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["prices"].to_numpy()).astype(float)
            if x.shape[1] != p:
                raise ValueError(f"price vector of length {x.shape[1]}, expected {p}")
            low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
            x -= centre
            n += len(x)
            total += x.sum(axis=0)
            gram += x.T @ x
        if n:
            squares = gram.diagonal()
            yield pd.DataFrame({
                "product_a": names[ia], "product_b": names[ib], "n": n, "a": total[ia], "b": total[ib],
                "aa": squares[ia], "bb": squares[ib], "ab": gram[ia, ib],
                "low_a": low[ia], "high_a": high[ia], "low_b": low[ib], "high_b": high[ib],
            })

    return fold


def price_correlation(aligned: DataFrame, typical: Mapping[str, float] | None = None) -> DataFrame:
    """Correlation matrix ``product_a, product_b, corr`` over all ordered pairs.

    ``aligned`` is ``time, product_id, price`` with one price per product at
    every time (``align_products``).  The diagonal is 1.0 unless undefined;
    ``corr(a, b) = corr(b, a)``.  Passing the ``typical_prices`` of the series
    before alignment spares Spark a pass over the aligned rows.
    """
    typical = typical_prices(aligned) if typical is None else typical
    if not typical:
        return aligned.sparkSession.createDataFrame([], "product_a string, product_b string, corr double")
    sums = price_vectors(aligned).mapInPandas(_partial_sums(typical), PARTIAL_SCHEMA).groupBy("product_a", "product_b").agg(
        *(F.sum(c).alias(c) for c in SUMS),
        (F.min("low_a") < F.max("high_a")).alias("moves_a"), (F.min("low_b") < F.max("high_b")).alias("moves_b"))

    def spread(left: str, right: str, both: str):
        return F.col(both) - F.col(left) * F.col(right) / F.col("n")

    va, vb = spread("a", "a", "aa"), spread("b", "b", "bb")
    raw = finite(spread("a", "b", "ab") / (F.sqrt(va) * F.sqrt(vb)))
    same = F.col("product_a") == F.col("product_b")
    bounded = F.when(same, F.lit(1.0)).when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    corr = F.when(F.col("moves_a") & F.col("moves_b") & (va > 0) & (vb > 0), bounded)
    one_way = F.struct("product_a", "product_b", "corr")
    other_way = F.struct(F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b"), "corr")
    return (sums.select("product_a", "product_b", corr.alias("corr"))
            .select(F.inline(F.when(same, F.array(one_way)).otherwise(F.array(one_way, other_way)))))


def correlation_triangle(matrix: DataFrame) -> DataFrame:
    """Each unordered pair once, without the diagonal: rows with product_a > product_b."""
    return matrix.where(F.col("product_a") > F.col("product_b"))
