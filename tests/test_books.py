"""Order books against a plain replay of every frame."""

from __future__ import annotations

import json
import math
import random
import re

import pytest

from tests.conftest import data_dir
from tests.support import rows_match
from tidemark.operators.quotes import trade_quotes
from tidemark.plans import feed
from tidemark.plans.tables import landed_frames


def number(x) -> float | None:
    text = x if isinstance(x, str) else repr(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else ""
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return value if math.isfinite(value := float(text)) else None


def replay(frames, asked=()) -> list[tuple]:
    """The levels of every book at the end, or for ``asked`` (frame, session, product) the best levels just before each."""
    books, complete, quotes = {}, set(), []
    asked = sorted(asked, reverse=True)

    def quote(frame, session, product):
        book = books.get((session, product), {})
        best = [pick((level for level, size in book.items() if level[0] == side and size), key=lambda level: level[1], default=None)
                for side, pick in (("buy", max), ("sell", min))]
        quotes.append((frame, *(x for level in best for x in ((level[1], book[level]) if level else (None, None))), (session, product) in complete))

    for frame, session, value in sorted(set(frames)):
        while asked and asked[-1][0] <= frame:
            quote(*asked.pop())
        try:
            m = json.loads((value or "").strip(" \t\r\n"))
        except ValueError:
            continue
        if not isinstance(m, dict) or not isinstance(m.get("product_id"), str) or m.get("type") not in ("snapshot", "l2update"):
            continue
        key = session, m["product_id"]
        if m["type"] == "snapshot":
            books[key] = {}
            complete.add(key)
            entries = [[side, *e] for side, name in (("buy", "bids"), ("sell", "asks")) for e in m.get(name) or [] if isinstance(e, list)]
        else:
            entries = m.get("changes") or []
        for e in entries:
            if isinstance(e, list) and len(e) == 3 and e[0] in ("buy", "sell") and None not in (number(e[1]), number(e[2])):
                books.setdefault(key, {})[e[0], number(e[1])] = number(e[2])
    while asked:
        quote(*asked.pop())
    return quotes or [(*key, *level, size, key in complete) for key, book in books.items() for level, size in book.items() if size]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quotes_equal_a_replay_of_the_stored_frames(spark, name):
    frames = landed_frames(spark, data_dir(name)).select("frame_id", "session_id", "value")
    got = feed.trade_quotes(spark, data_dir(name)).collect()
    sessions = dict(frames.select("frame_id", "session_id").distinct().collect())
    assert len(got) == feed.conform_ticks(spark, data_dir(name)).count()
    want = replay(map(tuple, frames.collect()), [(r["frame_id"], sessions[r["frame_id"]], r["product_id"]) for r in got])
    assert any(r[1] for r in want)
    ok, message = rows_match([(r[0], *r[4:]) for r in got], want)
    assert ok, message


@pytest.mark.parametrize("top", [8, 1, 0])
def test_quotes_of_a_book_that_is_replaced_often(spark, top):
    # A feed made up for the test: levels set, changed twice in one message, removed and replaced, also by an empty snapshot.
    r = random.Random(top)
    frames, trades = [], []
    for frame in range(400):
        session, product = r.choice([1, 1, 2]), r.choice(["A", "A", "b"])
        kind = r.choice(["trade"] * 4 + ["l2update"] * 5 + ["snapshot"] * (frame % 40 == 7))
        if kind == "trade":
            trades.append((frame, session, product, frame, 1.5))
            continue
        levels = [[str(r.randint(1, 6)), r.choice(["0", "1.5", "2"])] for _ in range(r.randint(0, 4))]
        message = {"bids": levels, "asks": levels[1:]} if kind == "snapshot" else {"changes": [[r.choice(["buy", "sell"]), *x] for x in levels]}
        frames += [(frame, session, json.dumps({"type": kind, "product_id": product, **message}))] * r.choice([1, 1, 2])
    got = trade_quotes(spark.createDataFrame(trades + trades[:3], "frame_id long, session_id long, product_id string, trade_id int, price float"),
                       spark.createDataFrame(frames, "frame_id long, session_id long, value string"), top)
    ok, message = rows_match([(x[0], *x[4:]) for x in got.collect()], replay(frames, [t[:3] for t in trades]))
    assert ok, message
