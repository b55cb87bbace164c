"""A moving-average trading rule, tried on every product with many pairs of windows.

The rule holds a product through the next minute while the mean of its latest few closes is above that of its
latest many.  Minutes are worked through in blocks that also see as many minutes before as the
longest window needs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidemark.operators.leadlag import BLOCK, closes_by_block, held_forward, minute_closes
from tidemark.sources.staging import staged

WINDOWS = (5, 10, 20, 40, 80, 160, 320)
RESULT = "product_id string, fast int, slow int, minutes bigint, held bigint, trades bigint, rule_return double, hold_return double"


def _whole_numbers(closes: np.ndarray) -> np.ndarray:
    """32-bit prices as whole multiples of one power of two, so that their sums are exact."""
    unit = 2.0 ** (np.floor(np.log2(closes.min())) - 24)
    scaled = closes / unit
    if scaled.max() * len(closes) * max(WINDOWS) < 2.0**62:
        return scaled.astype(np.int64)
    return np.array([int(x) for x in scaled], dtype=object)


def crossover_backtest(ticks: DataFrame, windows: tuple[int, ...] = WINDOWS, block: int = BLOCK) -> DataFrame:
    """One row per product and pair of windows (fast below slow, in minutes) that had enough closes to decide by.

    ``minutes`` counts the decisions, ``held`` those to hold the product and ``trades`` the purchases and sales,
    beginning without it.  ``rule_return`` adds up the logarithmic returns of the minutes held,
    ``hold_return`` those of all.  Closes are those of ``leadlag.lead_lag``; there are no trading costs.
    """
    back = max(windows)
    if back >= block:
        raise ValueError("a block must be longer than the longest window")
    closes = staged(minute_closes(ticks))
    last = closes.agg(F.max("minute")).first()[0]
    if last is None:
        return ticks.sparkSession.createDataFrame([], RESULT)

    def tried(rows: pd.DataFrame) -> pd.DataFrame:
        start = int(rows["block"].iloc[0]) * block - back - 1
        prices = np.full(min(block + back + 2, last - start + 1), np.nan)
        rows = rows.sort_values("minute")
        prices[np.maximum(rows["minute"].to_numpy() - start, 0)] = rows["close"].to_numpy()
        prices = held_forward(prices)
        first = int(np.isnan(prices).sum())
        prices = prices[first:]
        sums = np.concatenate([[0], np.cumsum(_whole_numbers(prices))])
        moves = np.diff(np.log(prices))
        # The block's own minutes that have a next one; those before only tell what was held.
        own = np.arange(len(moves)) + first > back
        out = []
        for fast, slow in combinations(sorted(windows), 2):
            decided, held = np.arange(len(moves)) >= slow - 1, np.zeros(len(moves), dtype=bool)
            i = np.flatnonzero(decided) + 1
            held[decided] = (sums[i] - sums[i - fast]) * slow > (sums[i] - sums[i - slow]) * fast
            changed = held != np.concatenate([[False], held[:-1]])
            mine = decided & own
            if mine.any():
                out.append((rows["product_id"].iloc[0], fast, slow, mine.sum(), (held & mine).sum(), (changed & mine).sum(), moves[held & mine].sum(), moves[mine].sum()))
        return pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])

    parts = closes_by_block(closes, block, last, back=back, ahead=1).groupBy("product_id", "block").applyInPandas(tried, RESULT)
    sums = [F.sum(c).alias(c) for c in ("minutes", "held", "trades", "rule_return", "hold_return")]
    return parts.groupBy("product_id", "fast", "slow").agg(*sums)
