"""The nearest as-of join against a brute-force search, for any bucket width."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from tests.support import rows_match
from tidemark.operators import asof
from tidemark.operators.asof import align_products, asof_nearest

BASE = dt.datetime(2024, 1, 1)
times = st.lists(st.integers(min_value=0, max_value=4000), max_size=12)


def brute(left, right):
    out = []
    for key, t in left:
        cands = [(rt, rv) for rk, rt, rv in right if rk == key]
        if t is None or not cands:
            out.append((key, t, None, None))
            continue
        best = min(cands, key=lambda c: (abs((c[0] - t).total_seconds()), c[0]))
        out.append((key, t, best[0], best[1]))
    return out


@settings(max_examples=30, deadline=None)
@given(
    left=st.lists(st.tuples(st.sampled_from("ab"), st.one_of(st.none(), st.integers(0, 4000))), max_size=12),
    right=st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 4000)), max_size=12, unique_by=lambda x: x),
    width=st.sampled_from([1, 7, 60, 100000]),
    fanout=st.sampled_from([2, 3, 1024]),
)
def test_matches_brute_force(spark, left, right, width, fanout):
    # Times are in units of 250 ms so that exact ties and half-way points occur.
    ts = lambda n: None if n is None else BASE + dt.timedelta(milliseconds=250 * n)
    lrows = [(k, ts(n)) for k, n in left]
    rrows = [(k, ts(n), float(n)) for k, n in right]
    ldf = spark.createDataFrame(lrows, "k string, time timestamp_ntz")
    rdf = spark.createDataFrame(rrows, "k string, time timestamp_ntz, price double")
    got = [tuple(r) for r in asof_nearest(ldf, rdf, by=["k"], bucket_seconds=width, fanout=fanout).collect()]
    assert rows_match(got, brute(lrows, rrows)) == (True, "ok")


def test_ties_take_the_earlier_row(spark):
    ldf = spark.createDataFrame([(BASE + dt.timedelta(seconds=5),)], "time timestamp_ntz")
    rdf = spark.createDataFrame([(BASE + dt.timedelta(seconds=4), 1.0), (BASE + dt.timedelta(seconds=6), 2.0)],
                                "time timestamp_ntz, price double")
    row = asof_nearest(ldf, rdf, bucket_seconds=1).collect()[0]
    assert row["price_right"] == 1.0


def test_empty_right_gives_nulls(spark):
    ldf = spark.createDataFrame([(BASE,)], "time timestamp_ntz")
    rdf = spark.createDataFrame([], "time timestamp_ntz, price double")
    row = asof_nearest(ldf, rdf).collect()[0]
    assert row["time_right"] is None and row["price_right"] is None


def test_bucket_width_follows_density(spark):
    from tidemark.operators.asof import MAX_BUCKET_SECONDS, bucket_width

    dense = spark.createDataFrame([("a", BASE + dt.timedelta(milliseconds=10 * i)) for i in range(1000)],
                                  "k string, time timestamp_ntz")
    sparse = spark.createDataFrame([("b", BASE + dt.timedelta(days=i)) for i in range(3)], "k string, time timestamp_ntz")
    assert bucket_width(dense, dense.limit(0), by=["k"], target_rows=50) == 180
    assert bucket_width(sparse, sparse.limit(0), by=["k"], target_rows=10) == MAX_BUCKET_SECONDS
    # A stray time decades earlier changes nothing.
    stray = dense.union(spark.createDataFrame([("a", dt.datetime(1970, 1, 1))], dense.schema))
    assert bucket_width(stray, dense.limit(0), by=["k"], target_rows=50) == 180
    empty = spark.createDataFrame([], "k string, time timestamp_ntz")
    assert bucket_width(empty, empty, by=["k"]) == MAX_BUCKET_SECONDS


def test_far_carries_cross_super_buckets(spark):
    """Matches many empty buckets away, across super-buckets, in both directions."""
    lefts = [(BASE + dt.timedelta(seconds=s),) for s in (0, 50, 500, 999)]
    rights = [(BASE + dt.timedelta(seconds=s), float(s)) for s in (10, 990)]
    ldf = spark.createDataFrame(lefts, "time timestamp_ntz")
    rdf = spark.createDataFrame(rights, "time timestamp_ntz, price double")
    got = {r["time"]: r["price_right"] for r in asof_nearest(ldf, rdf, bucket_seconds=1, fanout=2).collect()}
    assert [got[t] for (t,) in lefts] == [10.0, 10.0, 10.0, 990.0]


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    from tidemark.operators import asof
    rows = spark.range(400).selectExpr("id % 40 k", "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, 0, id * 37 % 1009) time", "double(id) price")
    left, right = rows.where("price % 3 = 0"), rows.where("price % 3 != 0")
    want = sorted(map(tuple, asof.asof_nearest(left, right, by=["k"]).collect()))
    monkeypatch.setattr(asof, "TASK_ROWS", 10)
    joined = asof.asof_nearest(left, right, by=["k"])
    assert "REPARTITION_BY_NUM" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, joined.collect())) == want


def test_a_busy_hour_is_cut_into_buckets_that_a_task_sorts_in_little_memory(spark):
    from tidemark.operators.asof import bucket_width
    busy = spark.range(100_000).selectExpr("'a' k", "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, 0, id * 0.036) time")
    assert bucket_width(busy, busy.limit(0), by=["k"]) == 720


def test_anchor_times_are_dealt_to_tasks_by_the_rows_they_become(spark, monkeypatch):
    rows = [(p, BASE + dt.timedelta(seconds=i * n), float(i)) for n, p in enumerate("ABCD", 1) for i in range(60)]
    series = spark.createDataFrame(rows, "product_id string, time timestamp_ntz, price double").coalesce(1)
    whole = align_products(series)
    monkeypatch.setattr(asof, "TASK_ROWS", 24)
    dealt = align_products(series)
    # 240 rows of the series and a row per anchor time and product.
    assert "RoundRobinPartitioning(20)" in dealt._jdf.queryExecution().executedPlan().toString()
    got = dealt.collect()
    ok, why = rows_match(got, whole.collect())
    assert len(got) == 240 and ok, why
