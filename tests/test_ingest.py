"""Ingest: batch, stream, bounded commits, restart, replay, reset and error mode.

Every mode must leave the tick table holding the stored ticks plus one row per
new accepted key, whatever the micro-batch size and however the job stops.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators.keys import DuplicateKeyError
from tidemark.plans import feed
from tidemark.plans.ingest import run_batch_ingest, run_stream_ingest, run_until_committed
from tidemark.plans.tables import feed_sessions, landed_frames, stored_ticks, subscriptions
from tidemark.schema import TABLE_SCHEMA
from tidemark.sources.feed import frame_batch, frame_stream
from tidemark.sources.tables import RejectsTable, TickTable
from tidemark.streaming.ingest import TickIngest, stream_ingest

FOLDER = "sf0.01"


def multiset(df):
    return collections.Counter(repr(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return data_dir(FOLDER)


@pytest.fixture
def run(spark, tmp_path):
    token = uuid.uuid4().hex[:10]
    db = f"ingest_test_{token}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")
    yield db, tmp_path
    spark.sql(f"DROP DATABASE {db} CASCADE")


def tables(spark, folder, db, load=True):
    table = TickTable(spark, f"{db}.ticks").create()
    rejects = RejectsTable(spark, f"{db}.rejects").create()
    if load:
        table.append(stored_ticks(spark, folder))
    return table, rejects


def land(spark, folder, path, files=3):
    frames = landed_frames(spark, folder)
    lo, hi = frames.agg(F.min("frame_id"), F.max("frame_id")).collect()[0]
    step = (hi - lo + files) // files
    ranges = []
    for i in range(files):
        a, b = lo + i * step, lo + (i + 1) * step
        frames.where((F.col("frame_id") >= a) & (F.col("frame_id") < b)).coalesce(1).write.mode("append").parquet(path)
        ranges.append((a, b))
    return ranges


@pytest.fixture(scope="module")
def expected(spark, folder):
    """Stored ticks plus the rows of enforce_key_skip, and the expected rejects."""
    want = multiset(stored_ticks(spark, folder).unionByName(feed.enforce_key_skip(spark, folder)))
    rejects = multiset(feed.tick_rejects(spark, folder))
    return want, rejects


def test_batch_ingest(spark, folder, run, expected):
    db, _ = run
    table, rejects = tables(spark, folder, db)
    got = run_batch_ingest(spark, landed_frames(spark, folder), feed_sessions(spark, folder),
                           subscriptions(spark, folder), table, rejects)
    assert multiset(got) == expected[0]
    assert multiset(rejects.rows()) == expected[1]


def test_stream_replay_and_restart(spark, folder, run, expected):
    db, tmp = run
    table, rejects = tables(spark, folder, db)
    sessions, subs = feed_sessions(spark, folder), subscriptions(spark, folder)
    ranges = land(spark, folder, f"{tmp}/landing")
    ingest = TickIngest(spark, sessions, subs, table, rejects)
    first = stream_ingest(ingest, frame_stream(spark, f"{tmp}/landing", 1), f"{tmp}/checkpoint")
    run_until_committed(first, 1)
    got = run_stream_ingest(spark, f"{tmp}/landing", sessions, subs, table, rejects, f"{tmp}/checkpoint")
    assert multiset(got) == expected[0]
    lo, hi = ranges[1]
    ingest.process(frame_batch(spark, f"{tmp}/landing").where(F.col("frame_id").between(lo, hi - 1)))
    assert multiset(table.rows()) == expected[0]
    assert multiset(rejects.rows()) == expected[1]


def made_up_frames(spark, rows):
    """Ticker frames (frame_id, product, trade_id, sequence) made up for a test, all of session 1."""
    ticks = [(i, 1, dt.datetime(2024, 1, 1), json.dumps({"type": "ticker", "sequence": s, "product_id": p, "price": str(i),
                                                         "time": "2024-01-01T00:00:00Z", "trade_id": t})) for i, p, t, s in rows]
    return spark.createDataFrame(ticks, "frame_id bigint, session_id bigint, received_at timestamp_ntz, value string")


def made_up_ingest(spark, db, products):
    sessions = spark.createDataFrame([(1, 7)], "session_id bigint, request_id bigint")
    subs = spark.createDataFrame([(7, "subscribe", products, [("ticker", None)])], "request_id bigint, type string, "
                                 "product_ids array<string>, channels array<struct<name string, product_ids array<string>>>")
    table, rejects = tables(spark, None, db, load=False)
    return TickIngest(spark, sessions, subs, table, rejects), table


@pytest.mark.parametrize("batches", [[[0, 1, 2]], [[0], [1], [2]], [[0, 1], [2], [0, 1], [2]]], ids=["one", "three", "replay"])
def test_a_better_frame_replaces_an_earlier_pick(spark, run, batches):
    rows = [(10, "A", 1, 9), (11, "A", 1, 3), (12, "A", 1, 5)]
    ingest, table = made_up_ingest(spark, run[0], ["A"])
    for batch in batches:
        ingest.process(made_up_frames(spark, [rows[i] for i in batch]))
    assert [(r["trade_id"], r["sequence"], r["price"]) for r in table.rows().collect()] == [(1, 3, 11.0)]


def test_a_failed_append_is_made_up_by_the_replay(spark, run, monkeypatch):
    ingest, table = made_up_ingest(spark, run[0], ["A", "B"])
    ingest.process(made_up_frames(spark, [(10, "A", 1, 9)]))
    second = made_up_frames(spark, [(11, "A", 1, 3), (12, "B", 1, 1)])
    with monkeypatch.context() as m:
        m.setattr(TickTable, "append", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            ingest.process(second)
    ingest.process(second)
    assert sorted((r["product_id"], r["sequence"]) for r in table.rows().collect()) == [("A", 3), ("B", 1)]


def test_key_check_prunes_for_any_number_of_products(spark, run):
    table, _ = tables(spark, None, run[0], load=False)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000000")
    try:
        plan = table.keys_near({f"P{i}": (i, i + 5) for i in range(700)})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^]]*product_part#\d+ IN", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trade_id,699\)", plan)


def test_key_check_finds_each_product_in_its_own_range(spark, run):
    table, _ = tables(spark, None, run[0], load=False)
    names = ["A", "B", "a", "é", "€", "𝄞", "Z-USD"]
    rows = [(p, n, n) for p in names for n in range(20)]
    ticks = spark.createDataFrame(rows, "product_id string, trade_id int, sequence long")
    table.append(ticks.select(*(F.col(f.name) if f.name in ticks.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA)))
    ranges = {p: (i, 2 * i) for i, p in enumerate(names) if p != "B"}
    got = sorted((r["product_id"], r["trade_id"]) for r in table.keys_near(ranges).collect())
    assert got == sorted((p, n) for p, (lo, hi) in ranges.items() for n in range(lo, hi + 1))


def test_reset_and_reingest(spark, folder, run):
    db, tmp = run
    table, rejects = tables(spark, folder, db)
    table.reset()
    rejects.reset()
    run_batch_ingest(spark, landed_frames(spark, folder), feed_sessions(spark, folder),
                     subscriptions(spark, folder), table, rejects)
    rows = table.rows()
    keys = rows.groupBy("product_id", "trade_id").count()
    assert keys.where("count > 1").count() == 0
    accepted = feed.conform_ticks(spark, folder).select("product_id", "trade_id").distinct()
    assert rows.count() == accepted.count()


def test_error_mode_fails_and_writes_nothing(spark, folder, run):
    db, _ = run
    table, rejects = tables(spark, folder, db)
    before = multiset(table.rows())
    with pytest.raises(DuplicateKeyError):
        run_batch_ingest(spark, landed_frames(spark, folder), feed_sessions(spark, folder),
                         subscriptions(spark, folder), table, rejects, on_duplicate="error")
    assert multiset(table.rows()) == before
    assert rejects.rows().count() == 0


def test_layout_reads_back_original_values(spark, folder, run):
    db, tmp = run
    table, _ = tables(spark, folder, db)
    parts = spark.table(f"{db}.ticks").select("product_part", "trade_date").distinct()
    assert parts.where("trade_date IS NULL").count() >= 1
    assert multiset(table.rows()) == multiset(stored_ticks(spark, folder))


def test_sessions_opened_later_are_seen(spark, run):
    """Made-up frames of a session that appears after the ingest was set up."""
    import datetime as dt
    import json

    db, tmp = run
    sessions_dir = f"{tmp}/sessions"
    cols = "session_id bigint, request_id bigint, client string"
    spark.createDataFrame([(1, 7, "stream-receiver")], cols).write.parquet(sessions_dir)
    subs = spark.createDataFrame(
        [(7, "subscribe", ["BTC-USD"], [("ticker", None)])],
        "request_id bigint, type string, product_ids array<string>, "
        "channels array<struct<name string, product_ids array<string>>>")
    table, rejects = tables(spark, None, db, load=False)
    ingest = TickIngest(spark, lambda: spark.read.parquet(sessions_dir), subs, table, rejects)
    spark.createDataFrame([(2, 7, "batch-client")], cols).write.mode("append").parquet(sessions_dir)
    tick = {"type": "ticker", "sequence": 1, "product_id": "BTC-USD", "price": "1.5",
            "time": "2024-01-01T00:00:00Z", "trade_id": 99}
    frames = spark.createDataFrame([(10, 2, dt.datetime(2024, 1, 1), json.dumps(tick))],
                                   "frame_id bigint, session_id bigint, received_at timestamp_ntz, value string")
    ingest.process(frames)
    assert [(r["product_id"], r["trade_id"]) for r in table.rows().collect()] == [("BTC-USD", 99)]


def test_console_preview_runs(spark, folder, run):
    from tidemark.streaming.preview import preview_ticks, stream_preview

    db, tmp = run
    land(spark, folder, f"{tmp}/landing", files=2)
    ticks = preview_ticks(frame_stream(spark, f"{tmp}/landing", 1), feed_sessions(spark, folder),
                          subscriptions(spark, folder))
    query = stream_preview(ticks, n=3, checkpoint=f"{tmp}/preview-checkpoint")
    try:
        query.processAllAvailable()
        assert sum(p["numInputRows"] for p in query.recentProgress) == landed_frames(spark, folder).count()
    finally:
        query.stop()


def test_conform_returns_both_sides(spark, folder):
    from tidemark.operators.frames import conform
    from tidemark.operators.subscription import subscription_pairs

    accepted, rejected = conform(landed_frames(spark, folder), feed_sessions(spark, folder),
                                 subscription_pairs(subscriptions(spark, folder)))
    assert multiset(accepted) == multiset(feed.conform_ticks(spark, folder))
    assert multiset(rejected) == multiset(feed.tick_rejects(spark, folder))


def test_many_folders_are_listed_by_few_tasks(spark, run):
    table, _ = tables(spark, None, run[0], load=False)
    ticks = spark.range(100).selectExpr(*(f"CAST({v} AS {f.dataType.simpleString()}) AS {f.name}" for f in TABLE_SCHEMA.fields
                                          for v in ["timestamp_ntz'2026-01-01'" if f.name == "time" else "id"]))
    table.append(ticks)
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "listing")
    try:
        rows = table.rows()
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 2 * spark.sparkContext.defaultParallelism for s in stages)
    assert rows.count() == 100


def test_rows_set_aside_outlast_an_append_and_leave_no_files(spark, run):
    table, _ = tables(spark, None, run[0], load=False)
    with table.aside("chosen", spark.range(5).selectExpr("id", "uuid() AS drawn")) as rows:
        before = multiset(rows)
        table.append(spark.createDataFrame([], TABLE_SCHEMA))
        assert multiset(rows) == before
    assert not list((run[1] / "db").glob("**/_chosen/*"))
