"""Volume bars, price spikes, price distributions and covariances against plain versions of the same rules."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows_match
from tests.test_leadlag_gaps_candles import START, TICK, made_up_ticks, minute_of, usable
from tidemark.operators.backtest import crossover_backtest
from tidemark.operators.bars import volume_bars
from tidemark.operators.covariance import trade_covariance
from tidemark.operators.distribution import price_distribution, summarize_prices
from tidemark.operators.spikes import price_spikes
from tidemark.plans.tables import stored_ticks


def by_product(rows):
    """Usable trades of each product by (time, trade_id)."""
    out = defaultdict(list)
    for r in sorted(usable(rows), key=lambda r: (r[2], r[1])):
        out[r[0]].append(r)
    return out


def plain_bars(rows, per_day=50):
    out = []
    for p, trades in by_product(rows).items():
        sized = [(r, Decimal(r[4]).quantize(Decimal("1e-8"), ROUND_HALF_UP)) for r in trades if r[4] is not None and math.isfinite(r[4])]
        sized = [(r, size) for r, size in sized if size > 0]
        total, days = sum(size for _, size in sized), len({r[2].date() for r, _ in sized})
        before, bars = Fraction(0), defaultdict(list)
        for r, size in sized:
            bars[math.floor(before * per_day * days / Fraction(total))].append((r, size))
            before += Fraction(size)
        for bar, held in bars.items():
            prices = [r[3] for r, _ in held]
            out.append((p, bar, held[0][0][2], held[-1][0][2], prices[0], max(prices), min(prices), prices[-1], float(sum(s for _, s in held)), len(held)))
    return out


@pytest.mark.parametrize("seconds", [None, 3600, 60])
def test_volume_bars_equal_a_plain_loop(spark, seconds):
    rows = made_up_ticks(4) + [("BIG", n, START + dt.timedelta(hours=9 * n), 2.0, size) for n, size in enumerate([0.001953125, 4e9, 1e-9, 7.0, 4e9])]
    ok, message = rows_match(volume_bars(spark.createDataFrame(rows, TICK), seconds=seconds).collect(), plain_bars(spark.createDataFrame(rows, TICK).collect()))
    assert ok, message


def plain_spikes(rows, side, times):
    out = []
    for p, trades in by_product(rows).items():
        prices = [Fraction(r[3]) for r in trades]
        for i, r in enumerate(trades):
            median, spike = None, False
            if side <= i < len(trades) - side:
                near = sorted(prices[i - side : i] + prices[i + 1 : i + side + 1])
                middle = (near[side - 1] + near[side]) / 2
                median, spike = float(middle), abs(prices[i] - middle) > times * sum(abs(x - middle) for x in near) / len(near)
            out.append((p, r[1], r[2], r[3], median, spike))
    return out


@pytest.mark.parametrize("side, block, seconds", [(25, 100_000, None), (25, 7, 600), (2, 30, 60)])
def test_spikes_equal_a_plain_rolling_median(spark, side, block, seconds):
    rows = made_up_ticks(5)
    # A flat price with one trade a hair off, one at exactly the limit, and prices too far apart for doubles.
    rows += [("EVEN", n, START + dt.timedelta(seconds=n // 3), 5.0 if n != 60 else 5.000001, 1.0) for n in range(120)]
    rows += [("LIMIT", n, START + dt.timedelta(seconds=n), 20.0 if n == 40 else float(9 + n % 2 * 2), 1.0) for n in range(80)]
    rows += [("WIDE", n, START + dt.timedelta(seconds=n), 1e-30 if n % 5 else 3e30, 1.0) for n in range(70)]
    ticks = spark.createDataFrame(rows, TICK)
    want = plain_spikes(ticks.collect(), side, 10)
    assert any(r[5] for r in want)
    ok, message = rows_match(price_spikes(ticks, side=side, block=block, seconds=seconds).collect(), want, abs_=0)
    assert ok, message


def check_quantiles(rows, period, got):
    prices = defaultdict(list)
    for r in usable(rows):
        start = r[2].replace(minute=0, second=0, microsecond=0)
        start = start if period == "hour" else start.replace(hour=0) if period == "day" else start.replace(hour=0, day=1)
        prices[r[0], start].append(r[3])
    assert {(r["product_id"], r["start"]) for r in got} == set(prices) and len(got) == len(prices)
    for r in got:
        held = sorted(prices[r["product_id"], r["start"]])
        assert (r["trades"], r["lowest"], r["highest"]) == (len(held), held[0], held[-1])
        for q in (5, 25, 50, 75, 95):
            x = r[f"p{q:02}"]
            assert x in held
            assert bisect_left(held, x) / len(held) <= q / 100 + 0.01 and bisect_right(held, x) / len(held) >= q / 100 - 0.01


@pytest.mark.parametrize("period", ["hour", "day", "month"])
def test_distributions_keep_their_bound(spark, sf001, period):
    rows = made_up_ticks(6)
    ticks = spark.createDataFrame(rows, TICK)
    # Summaries of two halves, as if the second was appended later.
    halves = summarize_prices(ticks.where("trade_id % 2 = 0")).union(summarize_prices(ticks.where("trade_id % 2 = 1")))
    check_quantiles(ticks.collect(), period, price_distribution(halves, period).collect())
    stored = stored_ticks(spark, sf001).select("product_id", "trade_id", "time", "price", "last_size")
    check_quantiles(stored.collect(), period, price_distribution(summarize_prices(stored), period).collect())


def plain_covariance(rows):
    returns = {}
    for p, trades in by_product([r for r in usable(rows) if r[3] > 0]).items():
        prices = defaultdict(list)
        for r in trades:
            prices[r[2]].append(r[3])
        series = [(t, math.log(np.mean(x))) for t, x in prices.items()]
        returns[p] = [(s, t, y - x) for (s, x), (t, y) in zip(series, series[1:])]
    out = []
    for a in returns:
        for b in returns:
            if a.encode() > b.encode() and returns[a] and returns[b]:
                total = sum(x * y for s, t, x in returns[a] for u, v, y in returns[b] if s < v and u < t)
                scale = math.sqrt(sum(x * x for *_, x in returns[a]) * sum(y * y for *_, y in returns[b]))
                out.append((a, b, total, total / scale if scale else None))
    return out


@pytest.mark.parametrize("seconds", [None, 900, 60])
def test_covariance_equals_the_double_loop(spark, seconds):
    rows = made_up_ticks(7) + [("FAR", n, START + dt.timedelta(days=4000 * n), 1.0 + n, 1.0) for n in range(3)]
    ok, message = rows_match(trade_covariance(spark.createDataFrame(rows, TICK), seconds).collect(), plain_covariance(rows))
    assert ok, message


def plain_backtest(rows, windows):
    minutes = {p: {minute_of(r[2]): r[3] for r in trades} for p, trades in by_product([r for r in usable(rows) if r[3] > 0]).items()}
    last, out = max(m for c in minutes.values() for m in c), []
    for p, known in minutes.items():
        m, closes = min(known), []
        while m <= last:
            closes.append(known.get(m, closes[-1] if closes else None))
            m += dt.timedelta(minutes=1)
        exact = [Fraction(x) for x in closes]
        for fast in windows:
            for slow in windows:
                if fast < slow < len(closes):
                    decided = range(slow - 1, len(closes) - 1)
                    held = [sum(exact[i + 1 - fast : i + 1]) / fast > sum(exact[i + 1 - slow : i + 1]) / slow for i in decided]
                    moves = [math.log(closes[i + 1] / closes[i]) for i in decided]
                    out.append((p, fast, slow, len(held), sum(held), sum(x != y for x, y in zip([False, *held], held)), sum(m for m, h in zip(moves, held) if h), sum(moves)))
    return out


@pytest.mark.parametrize("block", [10_080, 50])
def test_backtest_equals_a_plain_loop(spark, block):
    windows = (2, 5, 40)
    # Besides prices that go up and down: one that alternates, so that means are often equal, and one of very unequal prices.
    rows = made_up_ticks(8) + [("EVEN", n, START + dt.timedelta(minutes=n), 0.1 if n % 2 else 0.3, 1.0) for n in range(130)]
    rows += [("WIDE", n, START + dt.timedelta(minutes=3 * n), 1e-20 if n % 4 else 1e20, 1.0) for n in range(60)]
    rows = [tuple(r) for r in spark.createDataFrame(rows, TICK).collect()]
    ok, message = rows_match(crossover_backtest(spark.createDataFrame(rows, TICK), windows, block).collect(), plain_backtest(rows, windows))
    assert ok, message


def test_no_ticks_give_no_rows(spark):
    none = spark.createDataFrame([], TICK)
    for study in (volume_bars, price_spikes, trade_covariance, crossover_backtest, lambda t: price_distribution(summarize_prices(t), "day")):
        assert study(none).count() == 0
    untimed = spark.createDataFrame([("A", 1, None, 1.0, 1.0), ("A", 2, START, None, 1.0)], TICK).withColumn("size", F.lit("x"))
    assert volume_bars(untimed).count() == price_spikes(untimed).count() == 0
