"""Hand-worked ticks with known per-second means, alignment and correlations.

The ticks are made up for the test; times are seconds after 2024-01-01 00:00:00.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import rows_match
from tidemark.operators import asof, correlation, series
from tidemark.plans import analysis

BASE = dt.datetime(2024, 1, 1)

# (product_id, trade_id, seconds after BASE, price)
GOLDEN = [
    ("BCH-USD", 10, 1.0, 100.0), ("BCH-USD", 11, 3.0, 110.0), ("BCH-USD", 12, 3.0, 130.0),
    ("BCH-USD", 13, 6.0, 90.0), ("BCH-USD", 14, 9.0, 150.0),
    ("BTC-USD", 20, 0.5, 200.0), ("BTC-USD", 21, 1.5, 220.0), ("BTC-USD", 22, 2.5, 240.0), ("BTC-USD", 23, 7.0, 160.0),
    ("ETH-USD", 30, 4.0, 50.0), ("ETH-USD", 31, 2.0, 40.0), ("ETH-USD", 32, 8.0, 60.0),
    ("XRP-USD", 40, 5.0, 2.0),
]


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [(p, tid, at(s), price) for p, tid, s, price in GOLDEN]
    return spark.createDataFrame(rows, "product_id string, trade_id int, time timestamp_ntz, price double")


def test_rebased_per_second(ticks):
    got = [tuple(r) for r in analysis.rebased_comparison(ticks).collect()]
    want = [
        ("BCH-USD", at(1), 100.0, 100.0, 1.0), ("BCH-USD", at(3), 120.0, 100.0, 1.2),
        ("BCH-USD", at(6), 90.0, 100.0, 0.9), ("BCH-USD", at(9), 150.0, 100.0, 1.5),
        ("BTC-USD", at(0), 200.0, 200.0, 1.0), ("BTC-USD", at(2), 230.0, 200.0, 1.15),
        ("BTC-USD", at(7), 160.0, 200.0, 0.8),
        ("ETH-USD", at(2), 40.0, 50.0, 0.8), ("ETH-USD", at(4), 50.0, 50.0, 1.0), ("ETH-USD", at(8), 60.0, 50.0, 1.2),
        ("XRP-USD", at(5), 2.0, 2.0, 1.0),
    ]
    assert rows_match(got, want) == (True, "ok")


def test_pivot_has_one_row_per_time(ticks):
    wide = series.pivot_prices(series.collapse_timestamps(ticks))
    assert wide.count() == 12
    assert wide.columns == ["time", "BCH-USD", "BTC-USD", "ETH-USD", "XRP-USD"]


def test_alignment_to_anchor(ticks):
    aligned = asof.align_products(analysis.price_series(ticks))
    got = [tuple(r) for r in aligned.collect()]
    table = {1: (100, 200, 40, 2), 3: (120, 240, 40, 2), 6: (90, 160, 50, 2), 9: (150, 160, 60, 2)}
    names = ["BCH-USD", "BTC-USD", "ETH-USD", "XRP-USD"]
    want = [(at(t), names[i], float(v)) for t, vals in table.items() for i, v in enumerate(vals)]
    assert rows_match(got, want) == (True, "ok")


@pytest.mark.parametrize("bucket_seconds", [1, 2, 5, 3600])
def test_correlation_triangle(ticks, bucket_seconds):
    s = analysis.price_series(ticks)
    aligned = asof.align_products(s, bucket_seconds=bucket_seconds)
    tri = correlation.correlation_triangle(correlation.price_correlation(aligned))
    got = [tuple(r) for r in tri.collect()]
    want = [
        ("BTC-USD", "BCH-USD", -0.065795), ("ETH-USD", "BCH-USD", 0.592157), ("ETH-USD", "BTC-USD", -0.818182),
        ("XRP-USD", "BCH-USD", None), ("XRP-USD", "BTC-USD", None), ("XRP-USD", "ETH-USD", None),
    ]
    assert rows_match(got, want, rel=0, abs_=1e-6) == (True, "ok")


def test_matrix_is_symmetric_with_unit_diagonal(ticks):
    m = {(a, b): c for a, b, c in analysis.correlation_matrix(ticks).collect()}
    assert len(m) == 16
    for (a, b), c in m.items():
        assert c == m[(b, a)]
    assert [m[(p, p)] for p in ["BCH-USD", "BTC-USD", "ETH-USD"]] == [1.0, 1.0, 1.0]
    assert m[("XRP-USD", "XRP-USD")] is None


def test_baseline_is_lowest_trade_not_earliest_time(ticks):
    first = {r["product_id"]: r["price"] for r in series.first_tick(ticks).collect()}
    by_time = {r["product_id"]: r["price"] for r in series.first_tick(ticks, "time").collect()}
    assert first["ETH-USD"] == 50.0
    assert by_time["ETH-USD"] == 40.0


def test_round_half_to_even(spark):
    cases = [(0.5, 0), (1.5, 2), (2.5, 2), (2.500001, 3), (3.499999, 3), (59.5, 60), (0.0, 0)]
    df = spark.createDataFrame([(at(s),) for s, _ in cases], "time timestamp_ntz")
    got = [r["time_s"] for r in series.round_time(df).collect()]
    assert got == [at(e) for _, e in cases]


def test_round_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime(2024, 3, 10, 2, 30, 0, 500000)
        df = spark.createDataFrame([(t,)], "time timestamp_ntz")
        got = series.round_time(df).collect()[0]["time_s"]
        assert got == dt.datetime(2024, 3, 10, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ratio_is_null_not_infinite(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (2.0, None), (3.0, 2.0)], "price double, price_earliest double")
    got = [r[0] for r in df.select(series.price_ratio(F.col("price"), F.col("price_earliest"))).collect()]
    assert got == [None, None, None, 1.5]


def test_pivot_matches_collapsed_series(spark, sf001):
    wide = analysis.pivot_prices(spark, sf001)
    long = analysis.collapse_timestamps(spark, sf001)
    products = [c for c in wide.columns if c != "time"]
    assert products == sorted(products)
    melted = wide.unpivot("time", products, "product_id", "price").where(F.col("price").isNotNull())
    assert melted.exceptAll(long.where(F.col("price").isNotNull()).select("time", "product_id", "price")).count() == 0
    assert melted.count() == long.where(F.col("price").isNotNull()).count()


def test_observed_prices_equals_wide_column(spark, sf001):
    wide = series.pivot_prices(series.collapse_timestamps(analysis.ticks(spark, sf001)))
    from_wide = series.observed_prices(wide, analysis.HOT_PRODUCT)
    direct = analysis.observed_prices(spark, sf001)
    assert from_wide.count() == direct.count()
    assert from_wide.exceptAll(direct).count() == 0


def test_round_to_wider_multiples(spark):
    # (seconds after BASE, width, expected multiple of the width)
    cases = [(7.5, 5, 10), (12.5, 5, 10), (2.5, 5, 0), (7.499999, 5, 5), (90.0, 60, 120), (30.0, 60, 0),
             (0.5, 1, 0), (1.5, 1, 2)]
    from tidemark.functions.times import round_time

    epoch = dt.datetime(1970, 1, 1)
    for s, width, want in cases:
        t = epoch + dt.timedelta(seconds=s)
        got = spark.createDataFrame([(t,)], "time timestamp_ntz").select(round_time("time", width)).collect()[0][0]
        assert got == epoch + dt.timedelta(seconds=want), (s, width)


def test_enforce_key_modes(spark):
    from tidemark.operators.keys import DuplicateKeyError, enforce_key

    cols = "product_id string, trade_id int, sequence bigint, frame_id bigint"
    accepted = spark.createDataFrame([("A", 1, 5, 10), ("A", 1, 3, 11), ("A", 2, None, 12), ("B", 1, 1, 13)], cols)
    stored = spark.createDataFrame([("B", 1)], "product_id string, trade_id int")
    rows = enforce_key(accepted.select("*", *[F.lit(None).cast("string").alias(c) for c in
                                              ["type", "price", "open_24h", "volume_24h", "low_24h", "high_24h",
                                               "volume_30d", "best_bid", "best_ask", "side", "time", "last_size"]]),
                       stored)
    assert sorted((r["product_id"], r["trade_id"], r["frame_id"]) for r in rows.collect()) == [("A", 1, 11), ("A", 2, 12)]
    with pytest.raises(DuplicateKeyError):
        enforce_key(accepted, stored, "error")
