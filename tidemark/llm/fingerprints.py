"""Document fingerprints by consistent weighted sampling.

Every sample draws, for each word of a text, a rate and a threshold from gamma
distributions and a shift from a uniform one, all fixed by the word and the sample's
number.  They give the word a score that depends on its weight; the least score of the
text is the sample.  Two texts agree in a sample with the probability of their
generalised Jaccard similarity, the sum of the lesser weights over that of the greater.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

WHITE = r"[\x20\x09-\x0D]+"
#: Samples worked out side by side in one row, and rows per word: small expressions compile to fast code.
#: A likeness from 64 samples has a standard error of at most 0.0625.
LANES, ROUNDS = 4, 16
SAMPLES = LANES * ROUNDS
#: Hexadecimal digits that keep a sample.
DIGITS = 4
#: Cells of the tables of gamma values.
CELLS = 256


def gamma_quantiles(shares: np.ndarray) -> np.ndarray:
    """The values below which a Gamma(2, 1) variable falls with these probabilities."""
    low, high = np.zeros_like(shares), np.full_like(shares, 60.0)
    for _ in range(80):
        middle = (low + high) / 2
        below = -np.expm1(-middle) - middle * np.exp(-middle) < shares
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return high


def _tables() -> tuple[Column, Column]:
    """Gamma values for CELLS equal shares, and logarithms of gamma values by the fourth root of the share.

    Looking draws up costs a fraction of taking logarithms.  The fourth root makes the
    second table fine where the least scores come from.
    """
    rates = gamma_quantiles((np.arange(CELLS) + 0.5) / CELLS)
    roots = np.maximum(np.arange(CELLS + 1), 0.5) / CELLS
    logs = np.log(gamma_quantiles(np.minimum(roots**4, 1 - 1e-9)))
    return F.lit([round(float(x), 6) for x in rates]), F.lit([round(float(x), 6) for x in logs])


def _score(word: Column, log_weight: Column, sample: Column, rates: Column, logs: Column) -> Column:
    """Logarithm of a word's score in one sample."""
    bits = F.xxhash64(word, sample)
    rate = F.get(rates, bits.bitwiseAND(CELLS - 1).cast("int"))
    shift = F.shiftrightunsigned(bits, 8).bitwiseAND((1 << 24) - 1) / float(1 << 24)
    root = F.sqrt(F.sqrt((F.shiftrightunsigned(bits, 32) + 0.5) / float(1 << 32))) * CELLS
    cell = root.cast("int")
    threshold = F.get(logs, cell) + (root - cell) * (F.get(logs, cell + 1) - F.get(logs, cell))
    return threshold - rate * (F.floor(log_weight / rate + shift) - shift + 1)


def fingerprint_texts(docs: DataFrame, keys: tuple[str, ...], texts: tuple[str, ...]) -> DataFrame:
    """``keys`` and, for each column of ``texts``, its ``<column>_fingerprint``: one row per distinct row of these.

    A fingerprint has SAMPLES groups of DIGITS hexadecimal digits; equal texts have equal ones.
    Words are runs without white space, in lower case, weighted by how often they occur.  Null
    texts and texts without words have the same fingerprint.  Where ``docs`` is already
    partitioned by one of ``keys``, counting and sampling stay within each task.
    """
    own = docs.select(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keys)), F.array(*texts).alias("texts"))
    own = own.withColumn("row", F.xxhash64("texts"))
    groups = [*(f"k{i}" for i in range(len(keys))), "row"]
    words = (own.select(*groups, F.posexplode("texts").alias("side", "text"))
             .select(*groups, "side", F.explode_outer(F.array_remove(F.split(F.lower("text"), WHITE), "")).alias("word"))
             .select(*groups, "side", F.xxhash64("word").alias("word")))  # a text without words keeps one row, its word null
    counted = words.groupBy(*groups, "side", "word").agg(F.log(F.count("*").cast("double")).alias("weight"))
    each = counted.withColumn("round", F.explode(F.array(*map(F.lit, range(ROUNDS)))))
    rates, logs = _tables()
    least = each.groupBy(*groups, "side", "round").agg(
        *(F.min(_score(F.col("word"), F.col("weight"), F.col("round") * LANES + i, rates, logs)).alias(f"s{i}") for i in range(LANES)))
    digits = F.concat(*(F.right(F.lpad(F.hex(F.xxhash64(f"s{i}")), 16, "0"), F.lit(DIGITS)) for i in range(LANES)))
    rounds = least.select(*groups, "side", F.struct("round", digits.alias("digits")).alias("part"))
    sides = rounds.groupBy(*groups).agg(*(
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("side") == i, F.col("part")))).getField("digits"), "").alias(f"{t}_fingerprint")
        for i, t in enumerate(texts)))
    return sides.select(*(F.col(f"k{i}").alias(k) for i, k in enumerate(keys)), *(f"{t}_fingerprint" for t in texts))


def likeness(left: Column, right: Column) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1; null if either is null."""
    def samples(fingerprint: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: F.substring(fingerprint, i * DIGITS + 1, F.lit(DIGITS)))
    equal = F.filter(F.zip_with(samples(left), samples(right), lambda a, b: a == b), lambda x: x)
    return F.when(left.isNotNull() & right.isNotNull(), F.size(equal) / float(SAMPLES))
