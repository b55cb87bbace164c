"""Alerts for lost trades against a plain pass over all frames, whatever the micro-batches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators.frames import ACCEPTED, classify_frames
from tidemark.operators.gaps import heartbeats
from tidemark.operators.subscription import subscription_pairs
from tidemark.plans.ingest import run_until_committed
from tidemark.plans.tables import feed_sessions, landed_frames, subscriptions
from tidemark.sources.feed import frame_stream
from tidemark.streaming.alerts import LateTradeAlerts, joined_runs
from tidemark.streaming.ingest import stream_ingest

WAIT = dt.timedelta(seconds=10)


def plain_alerts(frames, sessions, subs):
    pairs = subscription_pairs(subs)
    wanted = {(r["request_id"], r["product_id"]) for r in pairs.where("channel = 'ticker'").collect()}
    request = {r["session_id"]: r["request_id"] for r in sessions.collect()}
    arrived, named = {}, {}
    for r in classify_frames(frames, sessions, pairs, carry=("received_at",)).where(F.col("status") == ACCEPTED).collect():
        key = r["product_id"], r["trade_id"]
        arrived[key] = min(arrived.get(key, r["received_at"]), r["received_at"])
    for r in heartbeats(frames, keep=("session_id", "received_at")).collect():
        key = r["product_id"], r["trade_id"]
        if (request.get(r["session_id"]), r["product_id"]) in wanted:
            named[key] = min(named.get(key, r["received_at"]), r["received_at"])
    newest = frames.agg(F.max("received_at")).first()[0]
    return sorted((*key, at) for key, at in named.items() if at + WAIT < newest and not (key in arrived and arrived[key] <= at + WAIT))


@pytest.mark.parametrize("name, files", [("sf0.01", 5), ("odd", 2)])
def test_alerts_of_a_stream_that_stops_and_resumes(spark, tmp_path, name, files):
    frames, sessions, subs = (read(spark, data_dir(name)) for read in (landed_frames, feed_sessions, subscriptions))
    frames = frames.persist()
    edges = [frames.agg(F.percentile_approx("received_at", i / files)).first()[0] for i in range(1, files)]
    part = sum((F.col("received_at") > F.lit(e)).cast("int") for e in edges)
    for i in range(files):
        frames.where(part == i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    want = plain_alerts(frames, sessions, subs)
    assert want

    def begin():
        alerts = LateTradeAlerts(spark, f"{tmp_path}/alerts", lambda: sessions, lambda: subs)
        return alerts, stream_ingest(alerts, frame_stream(spark, f"{tmp_path}/landing", 1), f"{tmp_path}/checkpoint")

    run_until_committed(begin()[1], 1)
    alerts, query = begin()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(map(tuple, alerts.alerts().collect())) == want
    # The last micro-batch again, as after a crash before its offsets were recorded.
    alerts(frames, int(alerts.versions.latest()[1]["batch"][0]))
    assert sorted(map(tuple, alerts.alerts().collect())) == want


def test_alerts_are_raised_while_the_stream_runs(spark, tmp_path):
    # A feed made up for the test: trade 2 never arrives, 3 arrives too late, 4 in the last moment, 1 long before it is named.
    start = dt.datetime(2026, 1, 1)

    def frame(i, second, kind, trade, **more):
        fields = {"heartbeat": {"last_trade_id": trade}, "ticker": {"trade_id": trade, "time": "2026-01-01T00:00:00Z", "price": "1"}}[kind]
        return i, 1, start + dt.timedelta(seconds=second), json.dumps({"type": kind, "product_id": "A", **fields, **more})

    batches = [[frame(1, 0, "ticker", 1), frame(2, 50, "heartbeat", 1), frame(3, 50, "heartbeat", 2), frame(4, 51, "heartbeat", 3), frame(5, 52, "heartbeat", 4)],
               [frame(6, 60, "heartbeat", 2)], [frame(7, 61.5, "ticker", 3), frame(8, 62, "ticker", 4)], [frame(9, 90, "heartbeat", 3), frame(10, 99, "heartbeat", 2)], []]
    sessions = spark.createDataFrame([(1, 1)], "session_id long, request_id long")
    subs = spark.createDataFrame([(1, ["A"], [("ticker", None)])], "request_id long, product_ids array<string>, channels array<struct<name:string,product_ids:array<string>>>")
    alerts, raised = LateTradeAlerts(spark, str(tmp_path), lambda: sessions, lambda: subs), []
    for i, batch in enumerate(batches):
        alerts(spark.createDataFrame(batch, "frame_id long, session_id long, received_at timestamp_ntz, value string"), i)
        raised.append(sorted(r["trade_id"] for r in alerts.alerts().collect()))
    assert raised == [[], [], [2, 3], [2, 3], [2, 3]]


def test_runs_that_touch_become_one(spark):
    runs = [("A", 0, 1, 3), ("A", 0, 4, 4), ("A", 0, 2, 9), ("A", 0, 11, 11), ("B", 0, 12, 12), ("A", 1, 12, 12)]
    got = joined_runs(spark.createDataFrame(runs, "product_id string, stretch long, first int, last int")).collect()
    assert sorted(map(tuple, got)) == [("A", 0, 1, 9), ("A", 0, 11, 11), ("A", 1, 12, 12), ("B", 0, 12, 12)]
