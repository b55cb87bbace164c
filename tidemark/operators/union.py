"""Combining tick batches that do not share every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union-all by column name: duplicates stay, a column missing from a batch is null."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
