"""Properties: rounding agrees with pandas, results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import given, settings, strategies as st

from tests.support import rows_match
from tidemark.functions.times import round_time
from tidemark.operators import asof, correlation
from tidemark.plans import analysis

EPOCH = dt.datetime(1970, 1, 1)


@settings(max_examples=20, deadline=None)
@given(
    micros=st.lists(st.integers(min_value=1_700_000_000_000_000, max_value=1_700_000_100_000_000), min_size=1, max_size=20),
    halves=st.lists(st.integers(min_value=0, max_value=200), max_size=10),
    width=st.sampled_from([1, 5, 60]),
)
def test_rounding_matches_pandas(spark, micros, halves, width):
    # Exact half-width points are added so that ties are always exercised.
    first = 1_700_000_000 // width
    values = micros + [(2 * (first + h) + 1) * width * 500_000 for h in halves]
    times = [EPOCH + dt.timedelta(microseconds=m) for m in values]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz")
    got = [r[0] for r in df.select(round_time("time", width)).collect()]
    want = list(pd.Series(pd.to_datetime(times)).dt.round(f"{width}s").dt.to_pydatetime())
    assert got == want


def test_alignment_and_correlation_ignore_partitioning(spark, sf001):
    s = analysis.price_series(analysis.ticks(spark, sf001))
    names = sorted(r[0] for r in s.select("product_id").distinct().collect())
    results = []
    for parts, width, fanout in [(1, None, 1024), (7, 3600, 2), (13, 60, 3)]:
        aligned = asof.align_products(s.repartition(parts), products=names, bucket_seconds=width, fanout=fanout)
        matrix = correlation.price_correlation(aligned.repartition(parts))
        results.append(([tuple(r) for r in aligned.collect()], [tuple(r) for r in matrix.collect()]))
    for aligned, matrix in results[1:]:
        assert rows_match(aligned, results[0][0]) == (True, "ok")
        assert rows_match(matrix, results[0][1], rel=1e-9, abs_=1e-12) == (True, "ok")


def test_small_moves_of_high_prices_keep_their_correlation(spark):
    moves = [(0.0, 0.25), (0.25, 0.0), (0.5, 0.75), (0.75, 0.5), (1.0, 1.25), (1.25, 1.0)]
    rows = [(EPOCH + dt.timedelta(seconds=i), p, 1e9 + m) for i, pair in enumerate(moves * 20) for p, m in zip("AB", pair)]
    aligned = spark.createDataFrame(rows, "time timestamp_ntz, product_id string, price double").repartition(5)
    got = {(r.product_a, r.product_b): r.corr for r in correlation.price_correlation(aligned).collect()}
    want = float(pd.DataFrame(moves).corr().iloc[0, 1])
    assert rows_match([(got["A", "B"], got["B", "A"], got["A", "A"])], [(want, want, 1.0)]) == (True, "ok")
