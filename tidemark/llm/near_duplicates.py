"""Near-equal documents by MinHash: banded signatures find pairs, full word-shingle sets confirm them.

Documents with equal shingle sets are one class and go through the search once.
Within a band, every class is first compared with one hub only, which joins large
groups of copies with as many pairs as members.  What the hubs leave apart is then
compared in full, but never inside a group that already hangs together, so no link
between groups is lost and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.components import connected_components
from tidemark.sources.staging import staged

WIDTH = 5
#: Bands and minima in each: a pair at 0.85 shares a band but for one time in a million.
BANDS, ROWS = 30, 6
#: Parts of the hash range in which sets are counted, to bound what two of them share.
CELLS = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word sequences of a text.

    Words are runs without space, tab or line break, A-Z in lower case.  A shorter
    text is one sequence; one without words has none.
    """
    words = (text or "").encode().lower().split()  # bytes change A-Z only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=len(words) > 2000)
    n = min(width, len(codes))
    h = np.full(len(codes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        h = (h ^ codes[i : len(codes) - n + 1 + i]) * _MIX
        h ^= h >> np.uint64(31)
    return np.unique(h)


def hash_functions(n: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and summands of ``n`` universal hashes x -> (a x + b) >> 32 on 64 bits."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 1 << 63, (2, n), dtype=np.uint64)
    return a * np.uint64(2) + np.uint64(1), b


def minima(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, block: int = 4096) -> np.ndarray:
    """The least value of each hash function over a non-empty set, as 32 bits."""
    low = np.full(len(a), np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), block):
        low = np.minimum(low, (a[:, None] * hashes[None, i : i + block] + b[:, None]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32)


SIGNED = "n_shingles long, whole string, signature array<smallint>, bands array<long>"


def _signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    a, b = hash_functions(BANDS * ROWS)
    weights = np.random.default_rng(11).integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for texts in batches:
        rows = []
        for text in texts:
            s = shingles(text)
            if not len(s):
                rows.append((0, None, None, None))
                continue
            low = minima(s, a, b)
            # Sorted sets are equal when these two hashes and the size are.
            whole = f"{len(s)}:{pd.util.hash_array(s).sum():x}:{(s * (s >> np.uint64(17) | np.uint64(1))).sum():x}"
            bands = (low.reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64) ^ np.arange(BANDS, dtype=np.uint64) * _MIX
            rows.append((len(s), whole, low.astype(np.uint16).view(np.int16), bands.view(np.int64)))
        yield pd.DataFrame(rows, columns=["n_shingles", "whole", "signature", "bands"])


def _set(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).view(np.int64) for t in texts])


def _alike(left: str, right: str) -> Column:
    """The share of equal minima of two signatures, which estimates the similarity of their sets."""
    return F.aggregate(F.zip_with(left, right, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x) / (BANDS * ROWS)


def _doubtful(percent: int) -> float:
    """Five standard errors below the threshold: no linked pair has less alike signatures, but for one in millions."""
    p = percent / 100
    return p - 5 * (p * (1 - p) / (BANDS * ROWS)) ** 0.5


def _links(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets are at least ``percent`` per cent alike.

    Signatures go first, as they are much shorter than the sets.
    """
    left, right = (signatures.select(F.col("node").alias(c), F.col("signature").alias(f"s{c}")) for c in "uv")
    likely = pairs.join(left, "u").join(right, "v").where(_alike("su", "sv") >= _doubtful(percent)).select("u", "v")
    left, right = (sets.select(F.col("node").alias(c), F.col("set").alias(f"s{c}")) for c in "uv")
    both = F.size(F.array_intersect("su", "sv"))
    return staged(likely.join(left, "u").join(right, "v")
                  .where(100 * both >= percent * (F.size("su") + F.size("sv") - both)).select("u", "v"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``keep``, doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word sequences (A-Z in lower case) have a
    Jaccard similarity of at least ``percent`` per cent; ``component_id`` is the least id that
    can be reached over links, and the document with that id is kept.  Texts that are null or
    without words are linked with nothing.  Rows that repeat an id are one document, linked by
    each of its texts.  A null id is never the least, so such a row is kept only if it is linked
    with no other id.
    """
    source = docs.select(*keep, F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = staged(source.select(*keep, "doc_id", F.pandas_udf(_signed, SIGNED)("text").alias("s")).select(*keep, "doc_id", "s.*"))
    # One node per class of equal sets: its least document.
    classes = staged(signed.where("whole IS NOT NULL AND doc_id IS NOT NULL").groupBy("whole").agg(F.min("doc_id").alias("node")))
    nodes = staged(signed.join(classes, "whole").where("doc_id = node").select("node", "signature", "bands").distinct())

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("band", "hub")
    placed = staged(banded.join(shared, "band"))
    texts = source.select(F.col("doc_id").alias("node"), "text").where("text IS NOT NULL")
    sets = staged(texts.join(placed.select("node").distinct(), "node", "left_semi").select("node", F.pandas_udf(_set, "array<long>")("text").alias("set")))

    by_hub = placed.where("node > hub").select(F.col("hub").alias("u"), F.col("node").alias("v")).distinct()
    # Most copies of a group hang on its least hub; only those that don't try their other hubs.
    groups = connected_components(_links(by_hub.groupBy("v").agg(F.min("u").alias("u")).select("u", "v"), nodes, sets, percent))
    groups = _joined(groups, _links(_between(by_hub, groups), nodes, sets, percent))
    groups = _joined(groups, _links(_pairs_apart(placed, groups, nodes, sets, percent), nodes, sets, percent))
    parts = classes.join(groups, "node", "left").select("whole", F.coalesce("component", "node").alias("component"))
    return (signed.select(*keep, "doc_id", "n_shingles", "whole").join(parts, "whole", "left")
            .select(*keep, "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links: each stands as one star, so only what the links join is worked on."""
    return connected_components(groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(links))


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (u, v) that no group joins yet."""
    left, right = (groups.select(F.col("node").alias(c), F.col("component").alias(f"p{c}")) for c in "uv")
    parts = pairs.join(left, "u", "left").join(right, "v", "left")
    return parts.where(F.coalesce("pu", "u") != F.coalesce("pv", "v")).select("u", "v")


def _cells(sets: pd.Series, alone: pd.Series) -> pd.Series:
    """How many sequences of each set, but for those it has alone, fall into each of CELLS parts of the hash range."""
    none = np.zeros(0, dtype=np.int64)
    return pd.Series([np.bincount(np.setdiff1d(s, none if a is None else a) % CELLS, minlength=CELLS) for s, a in zip(sets, alone)])


def _profiles(sets: DataFrame, percent: int) -> DataFrame:
    """(node, size, alone, cells) of the sets that may be linked: ``alone`` counts the sequences that no other of them has."""
    named = sets.withColumn("key", F.xxhash64("set"))
    alone = (named.select("node", "key", F.explode("set").alias("h")).groupBy("h").agg(F.count("*").alias("n"), F.min("node").alias("node"), F.min("key").alias("key"))
             .where("n = 1").groupBy("node", "key").agg(F.collect_list("h").alias("own")))
    sized = named.join(alone, ["node", "key"], "left").withColumns({"size": F.size("set"), "alone": F.when(F.col("own").isNull(), 0).otherwise(F.size("own"))})
    return (sized.where(100 * F.col("alone") <= (100 - percent) * F.col("size"))
            .select("node", "size", "alone", F.pandas_udf(_cells, "array<int>")("set", "own").alias("cells")))


def _pairs_apart(placed: DataFrame, groups: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band but no group so far, and that may be linked.

    One end of each is outside the band's largest group, so those ends alone probe the band.
    In a large group of copies, each edited in its own way, most pairs share bands without
    being linked; they are told by the sequences that each has alone, by their signatures
    and by how many sequences they can share in each cell, before they become rows.
    """
    known = placed.join(groups, "node", "left").select("band", "hub", "node", F.coalesce("component", "node").alias("part"))
    largest = (known.groupBy("band", "part").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    mixed = staged(known.where("node != hub").join(largest, "band").select("band", "node", "part", "main"))
    asked = sets.join(mixed.select("node").distinct(), "node", "left_semi")
    both = mixed.join(staged(_profiles(asked, percent)), "node").join(nodes, "node")
    u, v = (both.select("band", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "part", "main", "size", "alone", "cells", "bands", "signature"))) for x in "uv")
    shared = F.least(F.col("size_u") - F.col("alone_u"), F.col("size_v") - F.col("alone_v"))
    may = 100 * shared >= percent * (shared + F.col("alone_u") + F.col("alone_v"))
    # No two sets share more than the smaller count of each cell.
    most = F.aggregate(F.zip_with("cells_u", "cells_v", lambda a, b: F.least(a, b)), F.lit(0), lambda n, x: n + x)
    can = 100 * most >= percent * (F.col("size_u") + F.col("size_v") - most)
    first = F.element_at(F.filter("bands_u", lambda b: F.array_contains("bands_v", b)), 1) == F.col("band")
    pairs = (u.where("part_u != main_u").join(v, "band").where(F.expr("part_u != part_v AND (part_v = main_v OR node_u < node_v)"))
             .where(may).where(first).where(_alike("signature_u", "signature_v") >= _doubtful(percent)).where(can))
    return pairs.select(F.least("node_u", "node_v").alias("u"), F.greatest("node_u", "node_v").alias("v")).distinct()
