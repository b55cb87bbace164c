"""Lead-lag correlations, missing trades and candles against plain versions of the same rules."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows_match
from tidemark.operators.candles import minute_candles
from tidemark.operators.gaps import heartbeats, missing_trades
from tidemark.operators.leadlag import lead_lag
from tidemark.plans.tables import stored_ticks
from tidemark.sources.tables import ticker_scan

START = dt.datetime(2026, 3, 28, 23, 50)
TICK = "product_id string, trade_id int, time timestamp_ntz, price float, last_size float"


def minute_of(t):
    return t.replace(second=0, microsecond=0)


def usable(rows):
    return [r for r in rows if r[2] is not None and r[3] is not None and math.isfinite(r[3])]


def plain_lead_lag(rows, lags):
    closes = defaultdict(dict)
    for p, n, t, price, _ in sorted((r for r in usable(rows) if r[3] > 0), key=lambda r: (r[2], r[1])):
        closes[p][minute_of(t)] = price
    if not closes:
        return []
    last = max(m for c in closes.values() for m in c)
    returns = {}
    for p, c in closes.items():
        m, held, out = min(c), c[min(c)], {}
        while m < last:
            m += dt.timedelta(minutes=1)
            now = c.get(m, held)
            out[m], held = math.log(now / held), now
        returns[p] = out
    out = []
    for a in returns:
        for b in returns:
            for lag in range(lags + 1) if a != b else []:
                pairs = [(x, returns[b][m + dt.timedelta(minutes=lag)]) for m, x in returns[a].items() if m + dt.timedelta(minutes=lag) in returns[b]]
                corr = None
                if len(pairs) >= 2 and all(len(set(side)) > 1 for side in zip(*pairs)):
                    corr = float(np.corrcoef(np.array(pairs).T)[0, 1])
                out.append((a, b, lag, len(pairs), corr))
    return out


def made_up_ticks(seed=1):
    """Trades made up for the tests: gaps of hours, late and equal times, nulls, NaN, a product of one price and one that starts last."""
    r = random.Random(seed)
    rows = []
    for p in ("A", "B", "b", "É-USD"):
        t, price = START + dt.timedelta(minutes=r.randint(0, 30)), 100.0
        for n in range(120):
            t += dt.timedelta(seconds=r.choice([0, 3, 20, 70, 600 if n % 40 == 0 else 5]))
            price *= 1 + r.uniform(-0.01, 0.01)
            late = dt.timedelta(minutes=r.choice([0] * 20 + [9]))
            rows.append((p, n * r.choice([3, 1]) + 500 * n, t - late, float(np.float32(price)), r.choice([0.5, None, float("nan"), 2.0])))
    rows += [("FLAT", i, START + dt.timedelta(minutes=7 * i), 5.0, None) for i in range(9)]
    rows += [("A", 1, None, 5.0, 1.0), ("A", 2, START, None, 1.0), ("A", 4, START, float("nan"), 1.0), ("A", 5, START, float("inf"), 1.0), ("NONE", 5, START, 0.0, 1.0)]
    end = max(r[2] for r in rows if r[2])
    return rows + [("LATE", 3, end, 7.0, 1.0), ("NEGATIVE", 3, end, -7.0, 1.0)]


@pytest.mark.parametrize("block", [10_080, 30, 11])
def test_lead_lag_equals_the_plain_version(spark, block):
    rows = made_up_ticks()
    got = lead_lag(spark.createDataFrame(rows, TICK), lags=10, block=block)
    ok, message = rows_match(got.collect(), plain_lead_lag(rows, 10))
    assert ok, message
    assert lead_lag(spark.createDataFrame([], TICK)).count() == 0


def test_candles_equal_the_plain_version(spark):
    rows, want = made_up_ticks(2), []
    minutes = defaultdict(list)
    for r in sorted(usable(rows), key=lambda r: (r[2], r[1])):
        minutes[r[0], minute_of(r[2])].append(r)
    for (p, m), trades in minutes.items():
        prices, sizes = [r[3] for r in trades], [r[4] for r in trades if r[4] is not None and math.isfinite(r[4])]
        want.append((p, m, prices[0], max(prices), min(prices), prices[-1], sum(sizes) if sizes else None, len(trades)))
    ok, message = rows_match(minute_candles(spark.createDataFrame(rows, TICK)).collect(), want)
    assert ok, message


def plain_gaps(rows, named):
    held, out = defaultdict(dict), []
    for p, n, t, *_ in rows:
        held[p][n] = t
    for p, times in held.items():
        run = []
        for n in range(min(times), max([*times, *(m for q, m in named if q == p)]) + 2):
            if n in times or n > max([*times, *(m for q, m in named if q == p)]):
                if run:
                    out.append((p, run[0], run[-1], len(run), times.get(run[0] - 1), times.get(run[-1] + 1)))
                run = []
            else:
                run.append(n)
    return out


@pytest.mark.parametrize("stretch", [100_000, 700, 3])
def test_missing_trades_equal_the_plain_version(spark, stretch):
    rows = made_up_ticks(3)
    rows = rows + rows[:5]
    named = [("A", 70_000), ("A", 3), ("FLAT", 12), ("NOWHERE", 5), ("b", 2_100)]
    got = missing_trades(spark.createDataFrame(rows, TICK), spark.createDataFrame(named, "product_id string, trade_id int"), stretch)
    ok, message = rows_match(got.collect(), plain_gaps(rows, named))
    assert ok, message


def test_missing_trades_up_to_the_greatest_number(spark):
    rows = [("A", 2**31 - 3, START, 1.0, 1.0)]
    got = missing_trades(spark.createDataFrame(rows, TICK), spark.createDataFrame([("A", 2**31 - 1)], "product_id string, trade_id int")).collect()
    assert [tuple(r) for r in got] == [("A", 2**31 - 2, 2**31 - 1, 2, START, None)]


def test_heartbeats_are_whole_objects_of_that_type(spark):
    values = ['{"type":"heart\\u0062eat","product_id":"A","last_trade_id":5}', ' {"last_trade_id":"6","product_id" : "B","type":"heartbeat"}\r\n',
              '{"type":"heartbeat","product_id":"A","last_trade_id":5.0}', '{"type":"heartbeat","product_id":7,"last_trade_id":5}',
              '{"type":"Heartbeat","product_id":"A","last_trade_id":5}', '{"type":"heartbeat","product_id":"A","last_trade_id":2147483648}',
              '{"type":"heartbeat","product_id":"A"}', '[{"type":"heartbeat","product_id":"A","last_trade_id":5}]', '{"type":"heartbeat","product_id":"A","last', None]
    frames = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "frame_id long, value string")
    assert sorted(map(tuple, heartbeats(frames, keep=("frame_id",)).collect())) == [(0, "A", 5), (1, "B", 6)]


def test_jobs_agree_with_plain_versions_on_stored_ticks(spark, odd):
    ticks = ticker_scan(stored_ticks(spark, odd)).select("product_id", "trade_id", "time", "price", "last_size")
    few = [r["product_id"] for r in ticks.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(6).collect()]
    part = ticks.where(F.col("product_id").isin(few))
    rows = [tuple(r) for r in part.collect()]
    ok, message = rows_match(lead_lag(part).collect(), plain_lead_lag(rows, 10))
    assert ok, message
