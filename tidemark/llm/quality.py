"""Document quality: fixed rules first, then boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.boosting import Trees, fit

WHITE = b"\x20\t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"!?.,;:"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks")
#: What the trees see, and whether a growing value may only raise (1) or lower (-1) the score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "words_per_line": 0, "distinct_share": 0, "capital_share": -1, "digit_share": -1, "marks_per_word": 0,
}
#: Probability of a good document from which on the trees keep it.
LEAST_SCORE = 0.5
VERDICT = ", ".join(f"{c} long" for c in COUNTS) + ", score double"


def count_text(text: str | None) -> tuple[int, ...]:
    """The statistics named in COUNTS; a word is a run without space, tab or line break."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # splits bytes at just the characters of WHITE
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows) if len(set(windows)) < len(windows) else {}
    repeated, reach = 0, 0  # words before ``reach`` are counted
    for i, w in enumerate(windows if often else ()):
        if often[w] > 1:
            repeated += i + 3 - max(i, reach)
            reach = i + 3

    def among(characters: bytes) -> int:
        return len(raw) - len(raw.translate(None, characters))

    return (len(words), len(text) - among(WHITE), among(SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), len(set(words)), among(CAPITALS), among(DIGITS), among(MARKS))


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES of rows of COUNTS."""
    words, chars, symbols, dup, repeat, lines, distinct, capitals, digits, marks = np.maximum(counts, 0).T.astype(float)
    w, c, n = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([np.log1p(words), chars / w, symbols / w, dup / n, repeat / w, words / n, distinct / w,
                     capitals / c, digits / c, marks / w], axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                most_labels: int = 20_000, seed: int = 17) -> Trees | None:
    """Trees fitted on at most ``most_labels`` labelled documents, picked by a hash of their id.

    Null labels, ids and texts are left out.  Without both a good and a bad document
    there is nothing to learn, and the result is None.
    """
    known = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")).where("_id IS NOT NULL AND _label IS NOT NULL")
             .orderBy(F.xxhash64("_id", F.lit(seed)), "_id", "_label").limit(most_labels))
    counted = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where("_text IS NOT NULL").join(F.broadcast(known), "_id")
    # One row of numbers per label comes back, never more than ``most_labels`` unless ids repeat.
    rows = counted.select("_label", F.pandas_udf(_counted, "array<long>")("_text").alias("c"), F.xxhash64("_id", "_text").alias("_h")).orderBy("_h", "_label").limit(most_labels).toPandas()
    y = (rows["_label"] > 0).to_numpy(float)
    if not 0 < y.sum() < len(y):
        return None
    return fit(features(np.stack(rows["c"].to_numpy())), y, tuple(FEATURES.values()))


def _counted(texts: pd.Series) -> pd.Series:
    return pd.Series([list(count_text(t)) for t in texts])


def judge_quality(text: Column, trees: Trees | None) -> Column:
    """A struct per text: the statistics of COUNTS and ``score``, the probability of a good document (1 without trees)."""

    @F.pandas_udf(VERDICT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        counts = np.array([count_text(t) for t in texts], dtype=np.int64).reshape(len(texts), len(COUNTS))
        out = pd.DataFrame(counts, columns=list(COUNTS))
        out["score"] = trees.score(features(counts)) if trees else 1.0
        return out

    return judged(text)


def base_failed(verdict: Column, least_words: int = 50, most_repeated: int = 50) -> Column:
    """Too few words, or over ``most_repeated`` per cent of them in repeated three-word windows."""
    return (verdict["n_words"] < least_words) | (100 * verdict["n_repeat_words"] > most_repeated * verdict["n_words"])


def filter_quality(docs: DataFrame, trees: Trees | None, text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns, that pass the fixed rules and score ``least_score`` or more.

    A null text has no words and goes.  Repeated rows are judged alike.
    """
    verdict = judge_quality(docs[text], trees)
    judged = docs.select(F.struct("*").alias("_row"), verdict.alias("_verdict"))
    passed = ~base_failed(F.col("_verdict")) & (F.col("_verdict.score") >= least_score)
    return judged.where(passed).select("_row.*")
