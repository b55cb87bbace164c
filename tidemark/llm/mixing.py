"""Drawing documents so that overlapping sources meet target weights.

Documents are summed by membership pattern (the set of sources they belong to).
A small min-cost flow sends the words of each pattern to the quotas of its sources;
a second pass over the same words costs more than a first, so repeats are spread
as evenly as the quotas allow.  Documents are then drawn in an order set by a seed.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from tidemark.sources.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Shares of the hash range whose sizes are summed before single documents are ordered.
SLICES = 4096


def target_sizes(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, passes: int = 2) -> dict[str | None, float]:
    """``total`` shared by weight; no source gets over ``passes`` times its size, what it leaves goes to the others."""
    target = dict.fromkeys(sizes, 0.0)
    open_, left = set(sizes), float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > passes * sizes[s]}
        for s in full or open_:
            target[s] = float(passes * sizes[s]) if full else unit * weights[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def route(capacity: dict[tuple, int], demand: dict[str | None, int], passes: int = 2) -> dict[tuple, int]:
    """Words taken from each pattern, so that as much demand as possible is met at the least cost.

    The cost of a pattern's k-th pass grows with k, so all first passes are used before
    any second: each level is filled by shortest augmenting paths, which may move what
    other sources were given before.
    """
    flow = {(p, s): 0 for p in capacity for s in p}
    members = {s: [p for p in capacity if s in p] for s in demand}
    used, unmet = dict.fromkeys(capacity, 0), dict(demand)
    for level in range(1, passes + 1):
        for source in demand:
            while unmet[source] > 0:
                came, queue, end = {source: None}, deque([source]), None
                seen = set()
                while queue and end is None:
                    s = queue.popleft()
                    for p in members[s]:
                        if p in seen:
                            continue
                        seen.add(p)
                        if used[p] < level * capacity[p]:
                            end = (s, p)
                            break
                        for other in p:
                            if other not in came and flow[p, other] > 0:
                                came[other] = (s, p)
                                queue.append(other)
                if end is None:
                    break
                s, p = end
                amount, path = min(unmet[source], level * capacity[p] - used[p]), []
                while came[s]:
                    path.append((s, came[s]))
                    amount = min(amount, flow[came[s][1], s])
                    s = came[s][0]
                used[p] += amount
                flow[p, end[0]] += amount
                for given, (taker, q) in path:
                    flow[q, given] -= amount
                    flow[q, taker] += amount
                unmet[source] -= amount
    return used


@dataclass(frozen=True)
class Mix:
    """``sources``: source, source_size, target.  ``draws``: per pattern the full passes, and where the last one ends."""

    sources: DataFrame
    draws: DataFrame


def _measured(docs: DataFrame, doc_id: str, text: str, sources: Column, seed: int) -> tuple[Column, Column, Column]:
    """Pattern, size in words and place in the seeded order of each row."""
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")), {"ignoreNullFields": "false"})
    size = F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long")
    return pattern, size, F.xxhash64(docs[doc_id], docs[text], F.lit(seed))


def plan_mix(docs: DataFrame, weigh, doc_id: str = "doc_id", text: str = "text", sources: Column | None = None,
             percent: int = 150, passes: int = 2, seed: int = 23) -> Mix:
    """How to draw ``percent`` per cent of all words so that sources meet their weights.

    ``sources`` is an array column with the sources a row belongs to, a null among them
    being a source of its own; ``weigh`` maps the list of sources (by code point, null
    last) to their weights.  The patterns and sources of a mix are few, as people set
    their weights: one row for each comes to the driver, never one per document.
    """
    spark = docs.sparkSession
    pattern, size, order = _measured(docs, doc_id, text, F.array(docs["source"]) if sources is None else sources, seed)
    sized = staged(docs.select(pattern.alias("pattern"), size.alias("size"), order.alias("place")))
    capacity = {r["pattern"]: r["size"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    members = {k: tuple(json.loads(k)["s"]) for k in capacity}
    names = sorted({s for m in members.values() for s in m}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(capacity[k] for k, m in members.items() if s in m) for s in names}
    target = target_sizes(sizes, dict(zip(names, weigh(names))), percent * sum(capacity.values()) / 100, passes)
    used = route({members[k]: n for k, n in capacity.items()}, {s: round(t) for s, t in target.items()}, passes)
    goal = [(k, *(divmod(used[members[k]], n) if n else (0, 0))) for k, n in capacity.items()]
    plan = F.broadcast(spark.createDataFrame(goal, "pattern string, passes long, rest long"))  # a row per pattern
    table = spark.createDataFrame([(s, sizes[s], target[s]) for s in names], "source string, source_size long, target double")
    return Mix(table, _ends(sized, plan))


def _ends(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per pattern: passes, the place at which its last, partial pass ends, and the words taken there.

    Sums over slices of the order find the slice that holds the end; only its documents are sorted.
    """
    part = F.shiftright("place", 52)
    open_ = sized.join(plan.where("rest > 0"), "pattern").withColumn("slice", part)
    before = Window.partitionBy("pattern").orderBy("slice")
    slices = (open_.groupBy("pattern", "rest", "slice").agg(F.sum("size").alias("size"))
              .withColumn("reached", F.sum("size").over(before)).where("reached >= rest AND reached - size < rest")
              .select("pattern", "slice", (F.col("rest") - F.col("reached") + F.col("size")).alias("left")))
    along = Window.partitionBy("pattern").orderBy("place")
    ends = (open_.join(F.broadcast(slices), ["pattern", "slice"]).groupBy("pattern", "left", "place")
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .withColumn("reached", F.sum("size").over(along)).where("reached >= left AND reached - size < left")
            .select("pattern", F.col("place").alias("end"), F.floor((F.col("left") - F.col("reached") + F.col("size")) / F.col("n")).alias("part")))
    return staged(plan.join(ends, "pattern", "left").select("pattern", "passes", "end", "part"))


def draw(docs: DataFrame, mix: Mix, doc_id: str = "doc_id", text: str = "text", sources: Column | None = None, seed: int = 23) -> DataFrame:
    """Each row of ``docs`` in ``row``, its ``size``, and ``taken``: the words the mix takes of it, repeats counted.

    At most one document per pattern is taken in part; equal rows share that part.
    A null text has no words, so nothing is taken of it.
    """
    pattern, size, order = _measured(docs, doc_id, text, F.array(docs["source"]) if sources is None else sources, seed)
    rows = docs.select(F.struct("*").alias("row"), pattern.alias("pattern"), size.alias("size"), order.alias("place"))
    last = (F.when(F.col("place") < F.col("end"), F.col("size")).when(F.col("place") == F.col("end"), F.least("part", "size"))
            .otherwise(F.lit(0)))
    return (rows.join(F.broadcast(mix.draws), "pattern")
            .select("row", "size", (F.col("passes") * F.col("size") + last).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, mix: Mix, **columns) -> DataFrame:
    """The documents of the mix, all columns, each as often as it is drawn; one taken in part is kept whole."""
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return (draw(docs, mix, **columns).where("taken > 0")
            .select("row", F.explode(F.sequence(F.lit(1), times)).alias("_pass")).select("row.*"))
