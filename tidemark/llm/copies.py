"""Documents that are copies of one another, edited ones included, told roughly but by Spark's own functions alone.

The hashes of a document's five-word sequences are dealt into bins, and the least of each bin is
kept.  Two documents agree in about as many bins as their sets are alike.  Bins taken three at a
time let copies meet; each document is then compared with the first one it meets there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.components import connected_components
from tidemark.sources.staging import staged

WORDS, BINS, TOGETHER = 5, 30, 3


def signatures(docs: DataFrame) -> DataFrame:
    """(node, least): the least hash of each bin, null where none falls into it, of every document (node, text) with a word."""
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    last = F.greatest(F.lit(0), F.size("words") - WORDS)
    runs = docs.select("node", words.alias("words")).where(F.size("words") > 0).select(
        "node", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("words", i + 1, WORDS)))).alias("h"))
    place = F.pmod("h", F.lit(BINS)).cast("int")
    least = runs.select("node", "h", place.alias("bin")).groupBy("node").agg(*(F.min(F.when(F.col("bin") == i, F.col("h"))).alias(f"b{i}") for i in range(BINS)))
    return least.select("node", F.array(*(f"b{i}" for i in range(BINS))).alias("least"))


def groups_of_copies(docs: DataFrame, alike: float = 0.6) -> DataFrame:
    """(node, component) of the documents (node, text) that have copies; component is the least node of the group.

    Documents count as copies when about ``alike`` or more of their five-word sequences are shared.
    The estimate has a standard error of up to 0.09, so use it where a miss does no harm.
    """
    signed = staged(signatures(docs))
    parts = F.array(*(F.struct(F.lit(i).alias("i"), F.slice("least", i + 1, TOGETHER).alias("part")) for i in range(0, BINS, TOGETHER)))
    met = (signed.select("node", F.explode(parts).alias("p")).where(F.exists("p.part", lambda x: x.isNotNull()))
           .select("node", F.xxhash64("p.i", F.transform("p.part", lambda x: F.coalesce(x, F.lit(0)))).alias("key")))
    first = met.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("key", "first")
    pairs = met.join(first, "key").where("node != first").select("first", "node").distinct()
    left, right = signed.select(F.col("node").alias("first"), F.col("least").alias("a")), signed.select("node", F.col("least").alias("b"))
    both = F.zip_with("a", "b", lambda x, y: F.when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y)))
    known = F.filter(both, lambda x: x.isNotNull())
    same = F.size(F.filter(known, lambda x: x)) >= alike * F.size(known)
    return connected_components(pairs.join(left, "first").join(right, "node").where(same).select(F.col("first").alias("u"), F.col("node").alias("v")))
