"""Token sequences of fixed length, filled with neighbouring documents.

Hashed document vectors are projected to a few dimensions, and a Hilbert curve
through that space gives each document a key: documents near each other along the
curve are alike.  Spark deals the documents out by ranges of that key, sorts them,
and every task fills sequences one after the other along its stretch of the curve.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidemark.sources.staging import staged

CELLS, DIMENSIONS, BITS = 1024, 4, 10
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def document_vector(text: str | None) -> np.ndarray:
    """Hashed counts of three-byte groups, square roots taken, of length 1 (0 for texts under three bytes)."""
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(CELLS)
    cells = (raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA77) ^ raw[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    v = np.sqrt(np.bincount(cells >> np.uint32(22), minlength=CELLS))
    return v / np.linalg.norm(v)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of rows of whole numbers below 2**bits."""
    x = points.T.astype(np.int64).copy()
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for axis in x:
            flip = (axis & step) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            axis ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, step = np.zeros_like(x[0]), 1 << (bits - 1)
    while step > 1:
        turn = np.where(x[-1] & step, turn ^ (step - 1), turn)
        step >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def curve_keys(texts: pd.Series) -> pd.Series:
    """The key of each text: its place along the curve, then 23 bits of its hash, so that copies can be parted."""
    way = np.random.default_rng(5).standard_normal((CELLS, DIMENSIONS))
    projected = np.array([document_vector(t) @ way for t in texts]).reshape(len(texts), DIMENSIONS)
    points = np.clip((projected + 2) / 4 * (1 << BITS), 0, (1 << BITS) - 1)
    return pd.Series(hilbert_keys(points.astype(np.int64)), dtype="int64")


@lru_cache(2)
def _encoding(path: str):
    """The byte-level tokenizer file as tiktoken ranks, which give the same ids several times as fast."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Printable stand-ins for bytes in the file's vocabulary: printable bytes stand for themselves, others follow from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(byte[c] for c in t): i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special}
    split = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("file", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, path: str, end: int) -> np.ndarray:
    """The ids of a text and the id that ends a document."""
    encoding = _encoding(path)
    return np.array([*encoding.encode(text or "", allowed_special="all"), end], dtype="<u4")


def fill_sequences(docs: Iterator[tuple[int, np.ndarray]], length: int, first: int) -> Iterator[tuple]:
    """Pieces of documents laid end to end into sequences of ``length``, numbered from ``first``.

    What is left at the end goes into sequences of falling powers of two, which need no padding.
    """
    sequence, held, filled = first, [], 0

    def piece(doc, start, ids, total, at):
        return doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, at

    for doc, ids in docs:
        start = 0
        while start < len(ids):
            part = ids[start : start + length - filled]
            held.append((doc, start, part, len(ids)))
            start, filled = start + len(part), filled + len(part)
            if filled == length:
                at = 0
                for d, s, p, n in held:
                    yield piece(d, s, p, n, at)
                    at += len(p)
                sequence, held, filled = sequence + 1, [], 0
    while filled:
        room, at = 1 << (filled.bit_length() - 1), 0
        filled -= room
        while at < room:
            d, s, p, n = held.pop(0)
            yield piece(d, s, p[: room - at], n, at)
            if len(p) > room - at:
                held.insert(0, (d, s + room - at, p[room - at :], n))
            at += min(len(p), room - at)
        sequence += 1


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048, end: int = 1,
         part_chars: int = 12_000_000) -> DataFrame:
    """Pieces of all documents, each token in just one: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.  A document
    is the ids of its text (none for a null text), then ``end``; ``ids`` are little-endian 32-bit
    numbers.  Sequences hold ``length`` ids without gap, but for the last few of each task, whose
    lengths are powers of two.  Repeated rows are packed each.  ``part_chars`` is about the
    text that one task packs, however many documents there are.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    curve, low = F.pandas_udf(curve_keys, "long")("text"), F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1 + DIMENSIONS * BITS)
    place = (F.shiftleft(curve, 63 - DIMENSIONS * BITS) + low).alias("place")
    placed = staged(source.select(place, F.length("text").alias("n")))
    chars, rows = placed.agg(F.sum("n"), F.count("*")).first()
    parts = max(1, -(-(chars or 0) // part_chars))
    steps = [i / parts for i in range(1, parts)]
    edges = placed.agg(F.percentile_approx("place", steps, 100 * parts)).first()[0] if steps and rows else []
    edges = np.array(edges, dtype=np.int64)

    def deal(texts: pd.Series, low: pd.Series) -> pd.DataFrame:
        places = (curve_keys(texts).to_numpy() << (63 - DIMENSIONS * BITS)) + low.to_numpy()
        return pd.DataFrame({"place": places, "part": np.searchsorted(edges, places, side="left").astype(np.int32),
                             "ids": [token_ids(t, tokenizer, end).tobytes() for t in texts]})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [re.split(" ", c)[0] for c in PIECES.split(", ")]
        number = []

        def all_docs():
            for b in batches:
                number.append(int(b["part"].iloc[0]) << 32) if len(b) and not number else None
                yield from ((None if pd.isna(d) else d, np.frombuffer(i, dtype="<u4")) for d, i in zip(b["doc_id"], b["ids"]))

        rows = []
        for piece in fill_sequences(all_docs(), length, 0):
            rows.append((*piece[:5], number[0] + piece[5], piece[6]))
            if len(rows) == 5000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    # One function for all of it: each further one would hold the texts in a Python process of its own.
    dealt = (source.select("doc_id", F.pandas_udf(deal, "place long, part int, ids binary")("text", low).alias("d")).select("doc_id", "d.*")
             .repartitionById(parts, F.col("part")).sortWithinPartitions("place", "doc_id"))
    return dealt.select("doc_id", "ids", "part").mapInPandas(packed, PIECES)
