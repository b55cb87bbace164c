"""Languages of texts, word by word, so that mixed texts are told apart into spans.

The script of a word narrows the candidate languages, letter groups score it in
each of them, and a Viterbi pass with a penalty for switching labels the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: First code point of each range and its script; what no language claims is "Other".
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0780, "Other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Other"), (0x0B80, "Tamil"), (0x0C00, "Other"),
    (0x0E00, "Thai"), (0x0E80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"),
    (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0x20000, "Han"), (0x32000, "Other"),
)
NAMES = tuple(dict.fromkeys(name for _, name in SCRIPTS))
_STARTS = np.array([start for start, _ in SCRIPTS])
_CODES = np.array([NAMES.index(name) for _, name in SCRIPTS])
#: Cells of the table of letter groups, one to three letters with the word's edges.
CELLS = 1 << 16
#: Code points scored at once.
BLOCK = 1 << 20


@lru_cache(1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point whether it is a letter, and its small form."""
    points = [chr(i) for i in range(0x110000)]
    small = np.fromiter((ord(low) if len(low := c.lower()) == 1 else i for i, c in enumerate(points)), np.uint32, 0x110000)
    return np.fromiter(map(str.isalpha, points), bool, 0x110000), small


@dataclass
class Words:
    """The words (runs of letters) of a batch: their letter groups' cells, and per word its text, script and letters."""

    cells: np.ndarray  # three per letter
    starts: np.ndarray  # each word's first letter among all letters
    doc: np.ndarray
    script: np.ndarray
    length: np.ndarray
    begin: np.ndarray  # code point in its own text


def split_words(texts: list[str]) -> Words:
    is_letter, small = _letters()
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    mask = is_letter[points]
    low = np.where(mask, small[points], 0).astype(np.uint64)
    before, before2 = np.roll(low, 1), np.roll(low, 2)
    after = np.roll(low, -1)
    at = np.flatnonzero(mask)

    def cell(*letters: np.ndarray) -> np.ndarray:
        h = np.full(len(at), len(letters), dtype=np.uint64)
        for x in letters:
            h = (h ^ x[at]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return (h % np.uint64(CELLS)).astype(np.int64)

    # Before a word's second letter the letter two back belongs to another word or none.
    before2 = np.where(before == 0, 0, before2)
    cells = np.stack([cell(low, after), cell(before, low, after), cell(before2, before, low, after)], axis=1)
    first = np.flatnonzero(before[at] == 0)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    doc = np.searchsorted(ends, at[first], side="right") - 1
    script = _CODES[np.searchsorted(_STARTS, points[at[first]], side="right") - 1]
    return Words(cells, first, doc, script, np.diff(np.append(first, len(at))), at[first] - ends[doc])


def cut_text(text: str) -> Iterator[tuple[int, str]]:
    """A text in pieces of BLOCK code points or less and where each begins; words stay whole unless one is as long as a piece."""
    begin = 0
    while len(text) - begin > BLOCK:
        end = begin + BLOCK
        while end > begin and text[end - 1].isalpha():
            end -= 1
        end = end if end > begin else begin + BLOCK
        yield begin, text[begin:end]
        begin = end
    yield begin, text[begin:]


def _blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Texts' positions, where their pieces begin, and the pieces: at most BLOCK code points together; nulls are left out."""
    ids, begins, block, size = [], [], [], 0
    for i, t in enumerate(texts):
        for begin, piece in cut_text(t or ""):
            if block and size + len(piece) > BLOCK:
                yield ids, begins, block
                ids, begins, block, size = [], [], [], 0
            if piece:
                ids.append(i)
                begins.append(begin)
                block.append(piece)
                size += len(piece)
    if block:
        yield ids, begins, block


@dataclass(frozen=True)
class Languages:
    """What was learned: log likelihood of each cell per language, and the scripts each language uses."""

    names: tuple[str, ...]
    cells: np.ndarray  # CELLS x languages
    scripts: np.ndarray  # scripts x languages, True where used


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """Count letter groups and scripts per language over all rows with a text and a language."""

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, own in batch.groupby("lang"):
                total = sums.setdefault(name, np.zeros(CELLS + len(NAMES)))
                for *_, block in _blocks(own["text"]):
                    w = split_words(block)
                    total[:CELLS] += np.bincount(w.cells.ravel(), minlength=CELLS)
                    total[CELLS:] += np.bincount(w.script, w.length, len(NAMES))
        for name, total in sums.items():
            filled = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "cell": filled, "n": total[filled]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    # At most CELLS and a few sums per language, however many documents there are.
    sums = known.mapInPandas(count, "lang string, cell long, n double").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = tuple(sorted(sums["lang"].unique()))
    table = np.zeros((CELLS + len(NAMES), len(names)))
    table[sums["cell"], sums["lang"].map(names.index).astype(int)] = sums["n"]
    cells, scripts = table[:CELLS], table[CELLS:]
    smooth = np.log((cells + 0.5) / (cells.sum(axis=0) + 0.5 * CELLS))
    return Languages(names, smooth.astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def best_path(scores: np.ndarray, doc: np.ndarray, n_docs: int, penalty: float) -> np.ndarray:
    """The labels of all words whose scores, less ``penalty`` per change within a text, sum highest.

    All texts of the batch go forward together, one word of each at a time.
    """
    counts = np.bincount(doc, minlength=n_docs)
    begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
    order = np.argsort(-counts, kind="stable")
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")  # texts with a word at each step
    stays = np.zeros(scores.shape, dtype=bool)
    best_before = np.zeros(len(scores), dtype=np.int64)
    total = np.zeros((n_docs, scores.shape[1]), dtype=np.float64)
    for step, n in enumerate(active):
        rows = begin[order[:n]] + step
        past = total[:n]
        top = past.argmax(axis=1)
        changed = past[np.arange(n), top] - penalty
        keep = past >= changed[:, None]
        stays[rows], best_before[rows] = keep, top
        total[:n] = np.where(keep, past, changed[:, None]) + scores[rows]
    label = np.zeros(len(scores), dtype=np.int64)
    now = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = begin[order[:n]] + step
        label[rows] = now[:n]
        now[:n] = np.where(stays[rows, now[:n]], now[:n], best_before[rows])
    return label


FOUND = "lang string, score double, spans array<string>"


def tell_texts(texts: pd.Series, model: Languages, penalty: float) -> pd.DataFrame:
    """The columns of FOUND for a batch of texts, some of which may be null."""
    share = np.zeros((len(texts), len(model.names)))
    spans: list[list] = [[] for _ in range(len(texts))]
    for ids, begins, block in _blocks(texts) if model.names else ():
        w = split_words(block)
        if not len(w.doc):
            continue
        letters = model.cells[w.cells[:, 0]] + model.cells[w.cells[:, 1]] + model.cells[w.cells[:, 2]]
        scores = np.add.reduceat(letters, w.starts, axis=0)
        used = model.scripts[w.script]
        scores = np.where(used | ~used.any(axis=1, keepdims=True), scores, scores.min() - 1e3)
        label = best_path(scores, w.doc, len(block), penalty)
        np.add.at(share, (np.array(ids)[w.doc], label), w.length)
        new = np.flatnonzero(np.append(True, (np.diff(w.doc) != 0) | (np.diff(label) != 0)))
        last = np.append(new[1:], len(label)) - 1
        for a, b in zip(new, last):
            own, begin = spans[ids[w.doc[a]]], begins[w.doc[a]]
            if own and own[-1][0] == label[a]:  # goes on from the piece before
                own[-1][2] = begin + w.begin[b] + w.length[b]
            else:
                own.append([label[a], begin + w.begin[a], begin + w.begin[b] + w.length[b]])
    known, total = share.any(axis=1), share.sum(axis=1)
    return pd.DataFrame({
        "lang": [model.names[row.argmax()] if k else "und" for row, k in zip(share, known)],
        "score": np.divide(share.max(axis=1, initial=0), total, out=np.zeros(len(texts)), where=known),
        "spans": [[f"{model.names[label]}:{start}:{end}" for label, start, end in own] for own in spans]})


def tell_languages(text: Column, model: Languages, penalty: float = 12.0) -> Column:
    """A struct per text: ``lang`` with the most letters, its share of all letters as ``score``, and ``spans``.

    Spans are ``lang:start:end`` in code points, end exclusive, from the first to the
    last word of a run of one language.  A text that is null or has no letter is
    ``und`` with score 0 and no span, and so is every text if nothing was learned.
    Texts of more than BLOCK code points are labelled piece by piece, which bounds memory;
    a span does not end where a piece does.
    """

    @F.pandas_udf(FOUND)
    def told(texts: pd.Series) -> pd.DataFrame:
        return tell_texts(texts, model, penalty)

    return told(text)
