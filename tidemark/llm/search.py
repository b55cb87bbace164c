"""Ranked search by terms: the documents that score highest for each of a set of texts.

Every task indexes a block of documents at a time.  A term's posting list holds its impact on
each document, in order of ids, and a sparse table of range maxima over them.  For any interval
of documents the maxima of the searched terms add up to a bound on every score inside.  The
most promising interval comes first: it is split at the document where the heaviest term has
its greatest impact, or scored outright once it is short.  Intervals that can't enter the
best documents found so far are left out, also those of earlier blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.sources.staging import staged

#: Texts searched for at once, documents in a block, documents scored without a further split.
TEXTS, BLOCK, SHORT = 1_000, 8_192, 2_048
#: A-Z in lower case; of the other ASCII characters only digits and letters are part of a term.
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
PIECE = 1 << 20


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a long one in several lists."""
    folded = (text or "").encode("utf-8", "surrogatepass").translate(FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


class Postings:
    """Impacts of the searched terms on a block of documents, by term and then by document."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, times: np.ndarray, m: np.ndarray):
        """``sizes``: how many of ``term`` and ``times`` belong to each document; ``m``: its length factor."""
        rank = np.argsort(ids, kind="stable")
        place = np.empty_like(rank)
        place[rank] = np.arange(len(ids))
        doc = np.repeat(place, sizes)
        impact = (1_000_000_000 * times) // (1000 * times + 12 * np.repeat(m, sizes))
        order = np.lexsort((doc, term))
        self.ids, self.n = ids[rank], len(ids)
        self.doc, self.key = doc[order], term[order] * self.n + doc[order]
        self.maxima = [impact[order].astype(np.int32)]  # always below a million
        while (step := 1 << (len(self.maxima) - 1)) < min(self.n, len(order)):
            self.maxima.append(np.maximum(self.maxima[-1][:-step], self.maxima[-1][step:]))

    def bound(self, term: np.ndarray, weight: np.ndarray, a: int, b: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """What a document from ``a`` to below ``b`` can score at most, with each term's postings there and greatest share."""
        lo, hi = np.searchsorted(self.key, term * self.n + a), np.searchsorted(self.key, term * self.n + b)
        most = np.zeros(len(term), dtype=np.int64)
        level = np.frexp(np.maximum(hi - lo, 1).astype(float))[1] - 1
        for at in np.unique(level[hi > lo]):
            here = (level == at) & (hi > lo)
            row = self.maxima[at]
            most[here] = np.maximum(row[lo[here]], row[hi[here] - (1 << at)])
        most *= weight
        return int(most.sum()), lo, hi, most

    def scores(self, weight: np.ndarray, lo: np.ndarray, hi: np.ndarray, a: int, b: int) -> np.ndarray:
        """The scores of the documents from ``a`` to below ``b``, whose postings are given."""
        size = hi - lo
        at = np.arange(size.sum()) + np.repeat(lo - np.cumsum(size) + size, size)
        return np.bincount(self.doc[at] - a, weights=np.repeat(weight, size) * self.maxima[0][at], minlength=b - a).astype(np.int64)

    def search(self, term: np.ndarray, weight: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Bring ``best``, a heap of (score, -id), up to date with this block."""
        queue = []

        def add(a: int, b: int) -> None:
            if a < b:
                most, *found = self.bound(term, weight, a, b)
                if most and (len(best) < k or (most, -self.ids[a]) > best[0]):
                    heapq.heappush(queue, (-most, a, b, found))

        add(0, self.n)
        while queue:
            most, a, b, (lo, hi, shares) = heapq.heappop(queue)
            if len(best) == k and (-most, -self.ids[a]) <= best[0]:
                continue
            if b - a > SHORT:
                top = shares.argmax()
                at = int(self.doc[lo[top] + self.maxima[0][lo[top]:hi[top]].argmax()])
                middle = (a + b) // 2
                # The document itself, then both sides; a side that is nearly all is halved.
                for cut in ((a, at), (at, at + 1), (at + 1, b)):
                    halves = [cut] if 4 * (cut[1] - cut[0]) <= 3 * (b - a) else [(cut[0], middle), (middle, cut[1])]
                    for half in halves:
                        add(*half)
                continue
            score = self.scores(weight, lo, hi, a, b)
            at = np.flatnonzero(score >= max(1, best[0][0] if len(best) == k else 1))
            for i in at[np.lexsort((at, -score[at]))[:k]]:
                found = int(score[i]), -int(self.ids[a + i])
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term, times): a document's length in terms, and how often it has each searched term."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, found = 0, Counter()
                for part in terms(text):
                    n += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                rows.append((n, np.fromiter(found, np.int32, len(found)), np.fromiter(found.values(), np.int64, len(found))))
            yield pd.DataFrame(rows, columns=["n", "term", "times"]).assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n", "term", "times"]]

    return docs.mapInPandas(count, "doc_id long, n long, term array<int>, times array<long>").where("n > 0")


def search(docs: DataFrame, texts: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """item_id, rank, doc_id, score: the ``k`` documents that score highest for each row of ``texts``.

    A term is a run of ASCII letters and digits and any other characters outside ASCII, A-Z in
    lower case.  A document scores, for each term of the searched text, repeats included, the
    term's weight (greater when fewer documents have it) times how often it has the term, damped
    by repeats and by its length, in whole numbers.  Scores of 0 are left out, equal ones go by the
    smaller id.  Null texts have no terms; documents without an id count in the weights only.
    Repeated rows are rows of their own, on both sides.

    Texts are searched for in blocks, each over all documents.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = texts.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    blocks = -(-wanted.count() // TEXTS)
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    out = spark.createDataFrame([], wanted.select("item_id").schema).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    for block in range(blocks):
        items = [(r["item_id"], Counter(t for part in terms(r["text"]) for t in part)) for r in wanted.where(place == block).collect()]
        found = _search(source, [counts for _, counts in items], k)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"item int, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        out = out.union(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return out


def _search(docs: DataFrame, items: list[Counter], k: int) -> DataFrame:
    """(item, rank, doc_id, score) for each item's terms and how often it has them."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    counted = staged(_counted(docs, vocabulary))
    n, length = (x or 0 for x in counted.agg(F.count("*"), F.sum("n")).first())
    weight = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weight[row["term"]] = math.floor(1000 * math.log((2 * n + 2) / (2 * row["count"] + 1)))
    asked = [(np.array([vocabulary[t] for t in c], dtype=np.int64), np.array([weight[vocabulary[t]] * times for t, times in c.items()], dtype=np.int64)) for c in items]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, size, term, times = batch.slice(start, BLOCK).columns
                m = 75 + 25 * size.to_numpy() * n // length
                sizes = term.value_lengths().to_numpy()
                postings = Postings(ids.to_numpy(), sizes, term.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy(), m)
                for (own, share), top in zip(asked, best):
                    postings.search(own, share, k, top)
        rows = [(i, -doc, score) for i, top in enumerate(best) for score, doc in top]
        columns = [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    found = counted.where("doc_id IS NOT NULL AND size(term) > 0").mapInArrow(rank, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
