"""A plain-Python statement of the frame rules, used to check the Spark jobs.

It reads every frame with the standard ``json`` module, row by row, so it is
slow and only fit for small tables, but it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from fractions import Fraction
import re

import numpy as np

FIELDS = ["type", "sequence", "product_id", "price", "open_24h", "volume_24h", "low_24h", "high_24h",
          "volume_30d", "best_bid", "best_ask", "side", "time", "trade_id", "last_size"]
MEASURES = ["price", "open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d", "best_bid", "best_ask", "last_size"]
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z")


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """``(ok, {field: text or None})`` for one frame text."""
    text = value.strip(" \t\r\n")
    try:
        obj = json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(obj, dict):
        return False, None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        elif isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return True, out


def to_int(text, bits):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def nearest_single(text):
    """The 32-bit float nearest the decimal, compared exactly; of two equally near ones the even."""
    near = np.float32(float(text))
    if len(text) < 16 or not np.isfinite(near):
        return near
    exact = Fraction(Decimal(text))
    around = [near, *(np.nextafter(near, np.float32(end)) for end in (-np.inf, np.inf))]
    return min((x for x in around if np.isfinite(x)), key=lambda x: (abs(Fraction(float(x)) - exact), int(x.view(np.uint32)) & 1))


def to_measure(text, single):
    if text is None or not DEC_RE.fullmatch(text):
        return None
    v = nearest_single(text) if single else float(text)
    return None if not np.isfinite(v) else float(v)


def to_time(text):
    if text is None or not TIME_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text[:-1])
    except ValueError:
        return None


def typed(fields, single=True):
    row = {}
    for f in FIELDS:
        t = fields[f]
        if f in MEASURES:
            row[f] = to_measure(t, single)
        elif f == "sequence":
            row[f] = to_int(t, 64)
        elif f == "trade_id":
            row[f] = to_int(t, 32)
        elif f == "time":
            row[f] = to_time(t)
        else:
            row[f] = t
    return row


def bad_fields(fields):
    out = []
    for f in FIELDS:
        t = fields[f]
        if t is None:
            continue
        if f in MEASURES:
            bad = t != "NaN" and to_measure(t, False) is None
        elif f == "sequence":
            bad = to_int(t, 64) is None
        elif f == "trade_id":
            bad = to_int(t, 32) is None
        elif f == "time":
            bad = to_time(t) is None
        else:
            bad = False
        if bad:
            out.append(f)
    return out


def classify(value, subscribed: bool | None):
    """Outcome of one frame: ('accepted'|'dropped'|reason, fields).

    ``subscribed`` says whether the frame's product is subscribed on ticker by
    its session's request (checked only when it matters).
    """
    ok, f = parse(value)
    if not ok:
        return "malformed", None
    if f["type"] is None:
        return "required field", f
    if f["type"] != "ticker":
        return "dropped", f
    if f["product_id"] is None:
        return "required field", f
    if not subscribed(f["product_id"]):
        return "dropped", f
    if f["trade_id"] is None or f["time"] is None:
        return "required field", f
    if (to_int(f["sequence"], 64) is None and f["sequence"] is not None) or to_int(f["trade_id"], 32) is None:
        return "failed cast", f
    if any(f[m] is not None and f[m] != "NaN" and to_measure(f[m], True) is None for m in MEASURES):
        return "failed cast", f
    if to_time(f["time"]) is None:
        return "bad time", f
    if len(f["product_id"]) > 10 or (f["side"] is not None and len(f["side"]) > 10):
        return "too long", f
    return "accepted", f


def subscription_pairs(subscriptions):
    pairs = set()
    for req in subscriptions:
        top = req["product_ids"]
        for ch in req["channels"]:
            ids = ch["product_ids"] if ch["product_ids"] is not None else top
            for p in (ids if ids is not None else []):
                pairs.add((req["request_id"], ch["name"], p))
    return pairs
