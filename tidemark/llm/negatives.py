"""Hard negatives from vectors: rows of another label that score within a window below a positive.

The rows are packed into an R-tree in two steps, both by sorting into slabs of equal numbers
and each slab again (sort-tile-recursive).  Spark cuts all rows into tiles; each task packs a
tile into pages.  The least and greatest components of a page bound the inner product of a
query with its rows, so a queue takes the most promising page first and leaves out pages whose
bounds lie outside the score window or below the worst of the best rows found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.sources.staging import staged

#: Rows in a page, pages in a branch, least and greatest rows in a tile, anchors asked together.
PAGE, BRANCH, TILE, ANCHORS = 128, 8, (2_048, 32_768), 4_096


def packed_order(vectors: np.ndarray, page: int = PAGE) -> np.ndarray:
    """Rows in the order of their pages: slabs along the widest component, each sorted along the next."""
    first, second = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:2] if vectors.shape[1] > 1 else (0, 0)
    order = np.argsort(vectors[:, first], kind="stable")
    slab = page * max(1, round((len(order) / page) ** 0.5))
    return np.concatenate([s[np.argsort(vectors[s, second], kind="stable")] for s in np.split(order, range(slab, len(order), slab))])


class Tree:
    """Pages of one tile's rows with the bounds of their components, in branches of a few pages."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = packed_order(vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), PAGE)
        pages = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        branches = np.arange(0, len(starts), BRANCH)
        self.pages, self.low = len(starts), np.vstack([pages[0], np.minimum.reduceat(pages[0], branches)])
        self.high = np.vstack([pages[1], np.maximum.reduceat(pages[1], branches)])

    def ask(self, query: np.ndarray) -> Callable:
        """A search for this query: search(allowed, low, high, k) gives the k best (score, id) within [low, high]."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        least, most = (self.low @ up + self.high @ down).tolist(), (self.high @ up + self.low @ down).tolist()
        scored: dict[int, np.ndarray] = {}

        def search(allowed: Callable, low: float, high: float, k: int) -> list[tuple[float, int]]:
            best: list[tuple[float, int]] = []
            queue = [(-most[i], i) for i in range(self.pages, len(most)) if most[i] >= low and least[i] <= high]
            heapq.heapify(queue)
            while queue:
                bound, i = heapq.heappop(queue)
                if len(best) == k and -bound < best[-1][0]:
                    break
                if i >= self.pages:
                    first = (i - self.pages) * BRANCH
                    for page in range(first, min(first + BRANCH, self.pages)):
                        if most[page] >= low and least[page] <= high:
                            heapq.heappush(queue, (-most[page], page))
                    continue
                rows = slice(i * PAGE, (i + 1) * PAGE)
                if i not in scored:
                    scored[i] = self.vectors[rows] @ query
                s = scored[i]
                worst = best[-1][0] if len(best) == k else low
                at = np.flatnonzero((s >= max(low, worst)) & (s <= high) & allowed(self.ids[rows], self.labels[rows]))
                if len(at):
                    found = [(float(s[j]), int(self.ids[i * PAGE + j])) for j in at]
                    best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:k]
            return best

        return search


def _known(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, v): rows that take part, components as whole numbers, one row per id."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad)
            .select(F.col(vec_id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), F.transform(x, lambda c: F.floor(c * scale)).alias("v")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def _tiled(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """The rows with the tile each belongs to, the number of tiles and the longest vector.  Equal components are parted by a hash of the id."""
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    side = max(1, round((n / min(TILE[1], max(TILE[0], n // 32))) ** 0.5))
    keys = [(F.coalesce(F.get("v", F.lit(i)), F.lit(0)).cast("double") + F.pmod(F.xxhash64(F.lit(i), "id"), F.lit(1 << 20)) / (1 << 20)).alias(f"k{i}") for i in (0, 1)]
    keyed = rows.select("*", *keys)
    if side == 1:
        return keyed.select("id", "label", "v", F.lit(0).alias("tile")), 1, width or 0
    steps = [i / side for i in range(1, side)]
    cuts = keyed.agg(F.percentile_approx("k0", steps, 100 * side)).first()[0]

    def after(cuts: Column, key: str) -> Column:
        return F.size(F.filter(cuts, lambda c: c < F.col(key)))

    keyed = keyed.withColumn("slab", after(F.array(*map(F.lit, cuts)), "k0"))
    inner = staged(keyed.groupBy("slab").agg(F.percentile_approx("k1", steps, 100 * side).alias("cuts")))
    tile = (F.col("slab") * side + after(F.col("cuts"), "k1")).alias("tile")
    return keyed.join(inner, "slab").select("id", "label", "v", tile), side * side, width


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def hard_negatives(rows: DataFrame, anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score of the rows where ``anchor`` holds.

    Components are taken times ``scale``, rounded down; a score is the inner product of two rows,
    exact below 2**53.  Higher scores come first, equal ones by the smaller id.  An anchor's
    positives are its best ``positives`` other rows of the same label.  For each of them come the
    best ``negatives`` rows of other labels whose score is ``window`` per cent of the positive's.

    Rows with a null id, label, vector or component, or one that is not finite, take no part.
    Rows that share an id are one row.  Shorter vectors count as filled up with zeros.
    ``anchor`` is a condition on the rows' own columns.
    """
    known = staged(_known(rows, vec_id, vector, label, scale))
    asked = known.join(rows.where(anchor).select(F.col(vec_id).cast("long").alias("id")).distinct(), "id", "left_semi")
    tiled, tiles, width = _tiled(known)
    tiled = staged(tiled)
    blocks = -(-asked.count() // ANCHORS) or 1
    low, high = window

    def meet(queries: DataFrame, answer: Callable, schema: str) -> DataFrame:
        """``answer`` for every tile and block of queries."""
        left = tiled.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                 .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))))

        def both(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(tile) and len(block):
                tree = Tree(tile["id"].to_numpy(), tile["label"].to_numpy(), _matrix(tile["v"], width))
                for query, row in zip(_matrix(block["v"], width), block.itertuples()):
                    out += answer(tree.ask(query), row)
            return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

        keys = ["tile", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(both, schema)

    def same_label(search: Callable, row) -> list[tuple]:
        return [(row.id, i, int(s)) for s, i in search(lambda ids, labels: (labels == row.label) & (ids != row.id), -np.inf, np.inf, positives)]

    def other_label(search: Callable, row) -> list[tuple]:
        out = []
        for i, score in zip(row.positives, row.scores):
            least, most = -(-low * int(score) // 100), high * int(score) // 100
            if least <= most:
                out += [(row.id, int(i), int(score), n, int(s)) for s, n in search(lambda ids, labels: labels != row.label, least, most, negatives)]
        return out

    def best(found: DataFrame, by: list[str], score: str, name: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), name))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    near = best(meet(asked, same_label, "anchor_id long, positive_id long, score long"), ["anchor_id"], "score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("p"))
    queries = staged(asked.join(near, F.col("id") == F.col("anchor_id")).select("id", "label", "v", F.col("p.positive_id").alias("positives"), F.col("p.score").alias("scores")))
    found = meet(queries, other_label, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
