"""Frame variations and their outcomes under the default, non-strict rules.

All frames here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests import feed_reference
from tidemark.operators import frames as fr
from tidemark.operators.subscription import subscription_pairs

VALID = {
    "type": "ticker", "sequence": 20000000001, "product_id": "BTC-USD", "price": "200.25", "open_24h": "190",
    "volume_24h": "1234.5", "low_24h": "185", "high_24h": "245", "volume_30d": "45678.125", "best_bid": "200",
    "best_ask": "200.5", "side": "buy", "time": "2024-01-01T00:00:00.500000Z", "trade_id": 20, "last_size": "0.125",
}


def variant(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    ("valid", json.dumps(VALID), "accepted"),
    ("bare price", variant(price=200.25), "accepted"),
    ("quoted trade id", variant(trade_id="20"), "accepted"),
    ("extra field", variant(extra="ünïcode"), "accepted"),
    ("side missing", variant(side=...), "accepted"),
    ("NaN price", variant(price="NaN"), "accepted"),
    ("no fraction", variant(time="2024-01-01T00:00:00Z"), "accepted"),
    ("padded", " \r\n" + json.dumps(VALID) + "\r\n ", "accepted"),
    ("heartbeat", variant(type="heartbeat"), "dropped"),
    ("capital Ticker", variant(type="Ticker"), "dropped"),
    ("unsubscribed", variant(product_id="DOGE-USD"), "dropped"),
    ("lower-case product", variant(product_id="btc-usd"), "dropped"),
    ("truncated", json.dumps(VALID)[:40], "malformed"),
    ("array", "[1]", "malformed"),
    ("null", "null", "malformed"),
    ("empty", "", "malformed"),
    ("byte-order mark", "﻿" + json.dumps(VALID), "malformed"),
    ("two objects", json.dumps(VALID) + json.dumps(VALID), "malformed"),
    ("trailing text", json.dumps(VALID) + " x", "malformed"),
    ("single quotes", "{'type':'ticker'}", "malformed"),
    ("type missing", variant(type=...), "required field"),
    ("product missing", variant(product_id=...), "required field"),
    ("trade id missing", variant(trade_id=...), "required field"),
    ("time missing", variant(time=...), "required field"),
    ("time null", variant(time=None), "required field"),
    ("price abc", variant(price="abc"), "failed cast"),
    ("trade id too big", variant(trade_id=2147483648), "failed cast"),
    ("fractional trade id", variant(trade_id="20.5"), "failed cast"),
    ("offset time", variant(time="2024-01-01T00:00:00+02:00"), "bad time"),
    ("lower-case z", variant(time="2024-01-01T00:00:00z"), "bad time"),
    ("impossible date", variant(time="2024-02-30T00:00:00Z"), "bad time"),
    ("long side", variant(side="s" * 11), "too long"),
    ("long product", variant(product_id="ABCDEFG-USDT"), "too long"),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    frames = spark.createDataFrame(
        [(i, 1, dt.datetime(2024, 1, 1), v) for i, (_, v, _) in enumerate(CASES)],
        "frame_id bigint, session_id bigint, received_at timestamp_ntz, value string",
    )
    sessions = spark.createDataFrame([(1, 7)], "session_id bigint, request_id bigint")
    subs = spark.createDataFrame(
        [(7, "subscribe", ["BTC-USD", "ABCDEFG-USDT"], [("ticker", None), ("level2", ["ETH-USD"])])],
        "request_id bigint, type string, product_ids array<string>, "
        "channels array<struct<name string, product_ids array<string>>>",
    )
    rows = fr.classify_frames(frames, sessions, subscription_pairs(subs), keep_other_types=True).collect()
    return {r["frame_id"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_outcome(outcomes, i):
    name, _, expected = CASES[i]
    row = outcomes[i]
    got = row["status"] if row["status"] != fr.REJECTED else row["reason"]
    assert got == expected, name


def test_accepted_values(outcomes):
    row = outcomes[0]
    assert row["price"] == pytest.approx(200.25)
    assert row["sequence"] == 20000000001
    assert row["time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert outcomes[5]["price"] is None
    assert outcomes[4]["side"] is None


def test_literal_number_text(spark):
    df = spark.createDataFrame([(1, '{"type":"ticker","price":200.250,"last_size":1e-5,"volume_24h":"7.50"}')],
                               "frame_id bigint, value string")
    row = fr.parse_frames(df).collect()[0]
    assert (row["price"], row["last_size"], row["volume_24h"]) == ("200.250", "1e-5", "7.50")


def test_literals_are_top_level_and_may_be_huge(spark):
    df = spark.createDataFrame([(1, '{"x":{"price":200.250,"y":[{"price":1}]},"type":"ticker","price":200.25,"last_size":1e400}')],
                               "frame_id bigint, value string")
    row = fr.parse_frames(df).collect()[0]
    assert (row["price"], row["last_size"]) == ("200.25", "1e400")


def test_a_final_newline_is_not_part_of_a_number_or_time(spark):
    frames = spark.createDataFrame([(1, '{"type":"ticker","sequence":"5\\n","price":"1.5\\n","time":"2024-01-01T00:00:00Z\\n"}')],
                                   "frame_id bigint, value string")
    row = fr.decode_ticks(frames).collect()[0]
    assert (row["sequence"], row["price"], row["time"], row["bad_fields"]) == (None, None, None, ["sequence", "price", "time"])


def test_an_inner_carriage_return_does_not_split_a_frame(spark, tmp_path):
    from tidemark.sources.feed import feed_source

    (tmp_path / "feed.txt").write_bytes(b'{"a":\r1}\r\n{}\n')
    assert sorted(r["value"] for r in feed_source(spark, str(tmp_path)).collect()) == ['{"a":\r1}', "{}"]


def test_strict_mode_raises(spark):
    df = spark.createDataFrame([(1, variant(side=...))], "frame_id bigint, value string")
    with pytest.raises(fr.StrictDecodeError):
        fr.require_complete(df)


def test_literals_beside_deep_objects_and_brackets_in_texts(spark):
    deep = '{"price":200.250,"a":[{"b":{"c":[[{"d":{"price":200.250}}]]}}]}'
    values = [f'{{"x":{deep},"type":"ticker","price":200.25}}', f'{{"type":"ticker","price":200.250,"x":{deep.replace("0.250", "0.25")}}}',
              '{"note":"a{","type":"ticker","price":200.250,"more":"}b]","price_":{"price":200.25}}', '{"note":"\\"{[","type":"ticker","price":2.50}', '{"a":[],"price":1.0}']
    df = spark.createDataFrame(list(enumerate(values)), "frame_id bigint, value string")
    assert [r["price"] for r in fr.parse_frames(df).orderBy("frame_id").collect()] == ["200.25", "200.250", "200.250", "2.50", "1.0"]


def test_long_numbers_are_rounded_once(spark):
    number = "1.00000005960464477538"
    values = [f'{{"type":"ticker","price":{n},"x":{{"price":3}}}}' for n in (number, f'"{number}"', "1.0000000596046448", "-" + number)]
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)], "frame_id bigint, session_id bigint, value string")
    got = fr._fields(df, ("frame_id",)).selectExpr("frame_id", "cast(_price as float) AS price").orderBy("frame_id").collect()
    want = [feed_reference.to_measure(n, True) for n in (number, number, "1.0000000596046448", "-" + number)]
    assert [r["price"] for r in got] == want == [1.0, 1.0, want[2], -1.0]
