"""Shards of near equal size that keep equal texts together, by Karmarkar-Karp differencing.

A partial partition deals some groups out to as many places as there are shards.  The two
partial partitions whose places differ most in size are joined, the largest place of one with
the smallest of the other, until one is left.  Spark does this within parts of the groups,
each in its own task; what remains is one row of sizes per part, and these few rows are joined
in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.sources.staging import staged

#: Groups in a part, and the most parts there are: beyond, parts grow.
PART_GROUPS, MOST_PARTS = 4_000, 4_096
#: Groups for each shard that a part deals out one by one, the largest.
ALONE = 16
#: Documents numbered together within a shard.
RUN = 20_000


def join_partitions(partials: np.ndarray) -> np.ndarray:
    """The common place of each place of the partial partitions (one per row, sizes in any order)."""
    n, places = partials.shape
    if not n:
        return np.zeros((0, places), dtype=np.int64)
    sizes = list(partials)
    queue = [(-int(s.max() - s.min()), i) for i, s in enumerate(sizes)]
    heapq.heapify(queue)
    joined = []
    while len(queue) > 1:
        a, b = heapq.heappop(queue)[1], heapq.heappop(queue)[1]
        up, down = np.argsort(sizes[a], kind="stable"), np.argsort(-sizes[b], kind="stable")
        total = sizes[a][up] + sizes[b][down]
        sizes[a] = sizes[b] = None
        joined.append((a, up, b, down))
        heapq.heappush(queue, (-int(total.max() - total.min()), len(sizes)))
        sizes.append(total)
    # From the last join down, each learns where the places of its two sides have gone.
    gone = np.empty((len(sizes), places), dtype=np.int32)
    gone[-1] = np.arange(places)
    for i in range(len(joined) - 1, -1, -1):
        a, up, b, down = joined[i]
        gone[a][up] = gone[b][down] = gone[n + i]
    return gone[:n]


def even_places(sizes: np.ndarray, places: int) -> np.ndarray:
    """A place below ``places`` for each size, so that their sums are near equal.

    The largest sizes start as partial partitions of their own, the others as one for every ``places`` neighbours in size.
    """
    order = np.argsort(-sizes, kind="stable")
    alone = min(len(sizes), ALONE * places)
    rows = -(-(len(sizes) - alone) // places)
    partials = np.zeros((alone + rows, places), dtype=np.int64)
    partials[:alone, 0] = sizes[order[:alone]]
    partials[alone:].flat[: len(sizes) - alone] = sizes[order[alone:]]
    common = join_partitions(partials)
    out = np.empty(len(sizes), dtype=np.int32)
    out[order] = np.concatenate([common[:alone, 0], common[alone:].ravel()[: len(sizes) - alone]])
    return out


def shard_documents(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard (from 0) and slot (its place in the shard, from 0).

    A document weighs the UTF-8 bytes of its text and ``overhead``.  Documents with equal texts
    stay together, null and empty texts too, so a shard is larger than the others only if one
    such group is.  Slots follow no order of ids.  Repeated rows and null ids are documents like others.
    """
    known = F.coalesce(F.col(text), F.lit(""))
    sized = staged(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(known) + overhead).cast("long").alias("size"),
        F.crc32(known).alias("text_crc32"), F.xxhash64(known, F.octet_length(known)).alias("same")))
    groups = staged(sized.groupBy("same").agg(F.sum("size").alias("bytes")))
    parts = min(MOST_PARTS, -(-groups.count() // PART_GROUPS)) or 1

    def deal(part: pd.DataFrame) -> pd.DataFrame:
        return part.assign(place=even_places(part["bytes"].to_numpy(), shards))

    dealt = staged(groups.withColumn("part", F.pmod("same", F.lit(parts)).cast("int")).groupBy("part")
                   .applyInPandas(deal, "same long, bytes long, part int, place int"))
    sums = np.zeros((parts, shards), dtype=np.int64)
    for row in dealt.groupBy("part", "place").agg(F.sum("bytes").alias("bytes")).collect():
        sums[row["part"], row["place"]] = row["bytes"]
    common = join_partitions(sums)
    homes = docs.sparkSession.createDataFrame(
        [(p, i, int(common[p, i])) for p in range(parts) for i in range(shards)], "part int, place int, shard int")
    homes = dealt.join(homes, ["part", "place"]).select("same", "shard")

    runs = -(-sized.count() // RUN) or 1
    placed = staged(sized.join(homes, "same").select(
        "doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", "same"), F.lit(runs)).alias("run")))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
              .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("inside", inside).join(starts, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside") - 1).alias("slot")))
