"""Feed jobs against the plain-Python statement of the frame rules, on real and odd tables."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests import feed_reference as ref
from tests.support import rows_match
from tidemark.plans import feed

DATASETS = ["sf0.01", "odd"]


def _frames(folder):
    frames = pd.read_parquet(f"{folder}/feed_frames.parquet").drop_duplicates("frame_id")
    sessions = pd.read_parquet(f"{folder}/feed_sessions.parquet")
    subs = pd.read_parquet(f"{folder}/subscriptions.parquet").to_dict("records")
    for s in subs:
        s["channels"] = list(s["channels"])
    pairs = ref.subscription_pairs(subs)
    request = dict(zip(sessions["session_id"], sessions["request_id"]))
    return frames, request, pairs


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    folder = data_dir(request.param)
    frames, req, pairs = _frames(folder)
    outcomes = []
    for r in frames.itertuples(index=False):
        rq = req.get(r.session_id)
        sub = lambda p, rq=rq: (rq, "ticker", p) in pairs
        outcome, fields = ref.classify(r.value, sub)
        outcomes.append((r, outcome, fields))
    return folder, outcomes, req, pairs


def test_parse_frames(spark, case):
    folder, outcomes, _, _ = case
    want = []
    for r, _, _ in outcomes:
        ok, f = ref.parse(r.value)
        want.append((r.frame_id, not ok, *([f[n] for n in ref.FIELDS] if ok else [None] * 15)))
    got = [tuple(x) for x in feed.parse_frames(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def test_ticker_filter(spark, case):
    folder, outcomes, _, _ = case
    want = []
    for r, _, _ in outcomes:
        ok, f = ref.parse(r.value)
        if ok and f["type"] == "ticker":
            want.append((r.frame_id, r.value))
    got = [tuple(x) for x in feed.ticker_filter(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def test_decode_ticks(spark, case):
    folder, outcomes, _, _ = case
    want = []
    for r, _, _ in outcomes:
        ok, f = ref.parse(r.value)
        if ok and f["type"] == "ticker":
            t = ref.typed(f, single=False)
            want.append((r.frame_id, *[t[n] for n in ref.FIELDS], tuple(ref.bad_fields(f))))
    got = [tuple(x) for x in feed.decode_ticks(spark, folder).collect()]
    assert rows_match(got, want, rel=1e-12) == (True, "ok")


def test_conform_ticks(spark, case):
    folder, outcomes, _, _ = case
    want = []
    for r, outcome, f in outcomes:
        if outcome == "accepted":
            t = ref.typed(f, single=True)
            want.append((r.frame_id, *[t[n] for n in ref.FIELDS]))
    got = [tuple(x) for x in feed.conform_ticks(spark, folder).collect()]
    assert rows_match(got, want, rel=1e-6) == (True, "ok")


def test_tick_rejects(spark, case):
    folder, outcomes, _, _ = case
    want = [(r.frame_id, r.session_id, r.value, outcome) for r, outcome, _ in outcomes
            if outcome not in ("accepted", "dropped")]
    got = [tuple(x) for x in feed.tick_rejects(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")
    assert {w[3] for w in want} <= {"malformed", "required field", "failed cast", "bad time", "too long"}


def test_strict_decode_violations(spark, case):
    folder, outcomes, _, _ = case
    want = []
    for r, _, _ in outcomes:
        ok, f = ref.parse(r.value)
        if ok and f["type"] == "ticker":
            missing = tuple(n for n in ref.FIELDS if f[n] is None)
            if missing:
                want.append((r.frame_id, missing))
    got = [tuple(x) for x in feed.strict_decode_violations(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def test_parse_event_time(spark, case):
    folder, outcomes, _, _ = case
    want = []
    for r, _, _ in outcomes:
        ok, f = ref.parse(r.value)
        if ok and f["type"] == "ticker" and f["time"] is not None:
            want.append((r.frame_id, f["time"], ref.to_time(f["time"])))
    got = [tuple(x) for x in feed.parse_event_time(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def _messages(outcomes):
    for r, _, _ in outcomes:
        ok, f = ref.parse(r.value)
        if ok and f["type"] is not None and f["product_id"] is not None:
            yield r, f


def test_subscription_filter(spark, case):
    folder, outcomes, req, pairs = case
    want = [(r.frame_id, r.session_id, f["type"], f["product_id"]) for r, f in _messages(outcomes)
            if (req.get(r.session_id), f["type"], f["product_id"]) in pairs]
    got = [tuple(x) for x in feed.subscription_filter(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def test_channel_mapped_subscription_filter(spark, case):
    folder, outcomes, req, pairs = case
    mapping = {"l2update": "level2", "snapshot": "level2"}
    want = []
    for r, f in _messages(outcomes):
        ch = mapping.get(f["type"], f["type"])
        if (req.get(r.session_id), ch, f["product_id"]) in pairs:
            want.append((r.frame_id, r.session_id, f["type"], ch, f["product_id"]))
    got = [tuple(x) for x in feed.channel_mapped_subscription_filter(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def test_standard_subscription_filter(spark, case):
    folder, outcomes, _, pairs = case
    want = [(r.frame_id, f["type"], f["product_id"]) for r, f in _messages(outcomes)
            if (1, f["type"], f["product_id"]) in pairs]
    got = [tuple(x) for x in feed.standard_subscription_filter(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def _accepted(outcomes):
    return [(r.frame_id, ref.typed(f, single=True)) for r, outcome, f in outcomes if outcome == "accepted"]


def _stored_keys(folder):
    t = pd.read_parquet(f"{folder}/ticks.parquet", columns=["product_id", "trade_id"])
    return set(zip(t["product_id"], t["trade_id"]))


def test_enforce_key_skip(spark, case):
    folder, outcomes, _, _ = case
    stored = _stored_keys(folder)
    best = {}
    for fid, t in _accepted(outcomes):
        key = (t["product_id"], t["trade_id"])
        if key in stored:
            continue
        rank = (t["sequence"] is None, t["sequence"] or 0, fid)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, t)
    want = [tuple(t[n] for n in ref.FIELDS) for _, t in best.values()]
    got = feed.enforce_key_skip(spark, folder).select(*ref.FIELDS).collect()
    assert rows_match([tuple(x) for x in got], want, rel=1e-6) == (True, "ok")


def test_duplicate_key_check(spark, case):
    folder, outcomes, _, _ = case
    stored = _stored_keys(folder)
    frames = collections.defaultdict(set)
    for fid, t in _accepted(outcomes):
        frames[(t["product_id"], t["trade_id"])].add(fid)
    want = [(k[0], k[1], len(v), k in stored) for k, v in frames.items() if len(v) >= 2 or k in stored]
    got = [tuple(x) for x in feed.duplicate_key_check(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")
    assert want, "the feed should hold repeated keys"


def test_union_batches(spark, case):
    folder, outcomes, _, _ = case
    got = feed.union_batches(spark, folder)
    n_ticks = len(pd.read_parquet(f"{folder}/ticks.parquet", columns=["trade_id"]))
    assert got.count() == n_ticks + len(_accepted(outcomes))
    assert got.where("frame_id IS NULL").count() == n_ticks


def test_session_summary(spark, case):
    folder, outcomes, req, _ = case
    sessions = pd.read_parquet(f"{folder}/feed_sessions.parquet").set_index("session_id")
    reasons = ["malformed", "required field", "failed cast", "bad time", "too long"]
    per = collections.defaultdict(collections.Counter)
    for r, outcome, _ in outcomes:
        per[r.session_id]["frames"] += 1
        per[r.session_id][outcome] += 1
    want = []
    for sid, c in per.items():
        info = sessions.loc[sid] if sid in sessions.index else None
        want.append((sid, None if info is None else int(info["request_id"]), None if info is None else info["client"],
                     c["frames"], c["accepted"], c["dropped"], *[c[x] for x in reasons]))
    got = [tuple(x) for x in feed.session_summary(spark, folder).collect()]
    assert rows_match(got, want) == (True, "ok")


def test_ingest_lag(spark, case):
    folder, outcomes, _, _ = case
    received = pd.read_parquet(f"{folder}/feed_frames.parquet").drop_duplicates("frame_id").set_index("frame_id")["received_at"]
    groups = collections.defaultdict(list)
    for r, outcome, f in outcomes:
        if outcome == "accepted":
            t = ref.to_time(f["time"])
            delay = (received[r.frame_id].to_pydatetime() - t).total_seconds()
            groups[(f["product_id"], t.replace(minute=0, second=0, microsecond=0))].append(delay)
    got = {(r["product_id"], r["hour"]): r for r in feed.ingest_lag(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        row = got[key]
        assert row["ticks"] == len(delays)
        assert row["max_delay_s"] == pytest.approx(max(delays), abs=1e-6)
        assert row["late_ticks"] == sum(d > 60 for d in delays)
        assert min(delays) - 1e-6 <= row["p50_delay_s"] <= row["p90_delay_s"] <= row["p99_delay_s"] <= max(delays) + 1e-6
        if len(delays) == 1:
            assert row["p50_delay_s"] == pytest.approx(delays[0], abs=1e-6)
