"""From landed frames to typed ticks: parse, filter, decode, conform, reject.

One pass classifies every frame.  The tests run in a fixed order and the first
failure decides the outcome:

1. not one JSON object                         -> rejected ``malformed``
2. ``type`` absent or null                     -> rejected ``required field``
3. ``type`` is not exactly ``ticker``          -> dropped
4. ``product_id`` absent or null               -> rejected ``required field``
5. product not subscribed on ``ticker`` by the
   request of the frame's session              -> dropped
6. ``trade_id`` or ``time`` absent or null     -> rejected ``required field``
7. a number that does not convert              -> rejected ``failed cast``
8. ``time`` not ``YYYY-MM-DDTHH:MM:SS[.f]Z``   -> rejected ``bad time``
9. ``product_id`` or ``side`` over 10 chars    -> rejected ``too long``

Everything else is accepted and carries the fifteen columns in table types.
Rows landed twice share a ``frame_id`` and are identical, so duplicates are
removed only from the small accepted and rejected outputs, never from the
whole feed (order-book snapshots are dropped before any shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidemark.functions.frames import LONG_NUMBER, frame_fields, literal_number, top_level
from tidemark.functions.numbers import MISSING_MEASURE, failed_integer, failed_measure, to_integer, to_measure
from tidemark.functions.times import parse_event_time
from tidemark.operators.subscription import subscribed_products, with_request
from tidemark.schema import MAX_TEXT_LENGTH, MEASURES, TICK_FIELDS

ACCEPTED = "accepted"
DROPPED = "dropped"
REJECTED = "rejected"

MALFORMED = "malformed"
REQUIRED_FIELD = "required field"
FAILED_CAST = "failed cast"
BAD_TIME = "bad time"
TOO_LONG = "too long"

TICKER = "ticker"


def parse_frames(frames: DataFrame, literal_numbers: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per frame: ``frame_id``, ``malformed`` and the fifteen fields as text.

    With ``literal_numbers`` a bare number keeps the text it was written with
    (``200.250`` stays ``200.250``).  ``keep`` names extra frame columns to carry.
    """
    top = [top_level(F.col("value")).alias("_top")] if literal_numbers else []
    parsed = frames.select("frame_id", *keep, frame_fields("value").alias("_j"), *top)
    cols = []
    for name in TICK_FIELDS:
        text = F.col(f"_j.f.{name}")
        if literal_numbers:
            text = literal_number(F.col("_top"), F.lit(name), text)
        cols.append(text.alias(name))
    out = parsed.select("frame_id", *keep, (~F.col("_j.ok")).alias("malformed"), *cols)
    return out.dropDuplicates(["frame_id"])


def _fields(frames: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Frames with their parsed field texts, not deduplicated.

    Measures with more digits than a double holds keep them all, so that they are rounded only once.
    """
    top = F.when(F.col("value").rlike(LONG_NUMBER), top_level(F.col("value")))
    parsed = frames.select(*keep, frame_fields("value").alias("_j"), top.alias("_top"))
    # Conditions on what ``inline`` returns stay above it; further down they would parse each text again.
    parsed = parsed.select(*keep, "_top", F.inline(F.array("_j")).alias("_ok", "_f"))

    # One expression for all measures: the code that Spark makes for a row must stay small, or the JVM never compiles it.
    own = F.array(*[F.col(f"_f.{m}") for m in MEASURES])
    exact = F.zip_with(F.array(*[F.lit(m) for m in MEASURES]), own, lambda name, text: literal_number(F.col("_top"), name, text))
    parsed = parsed.select(*keep, "_ok", "_f", F.when(F.col("_top").isNotNull(), exact).otherwise(own).alias("_m"))
    return parsed.select(*keep, "_ok", *[(F.col("_m")[MEASURES.index(n)] if n in MEASURES else F.col(f"_f.{n}")).alias(f"_{n}") for n in TICK_FIELDS])


def ticker_filter(frames: DataFrame) -> DataFrame:
    """Keep frames that are one JSON object whose ``type`` is exactly ``ticker``.

    Malformed texts and objects without ``type`` are dropped.  One row per
    ``frame_id``: ``frame_id`` and ``value`` as received.
    """
    f = _fields(frames, ("frame_id", "value"))
    kept = f.where(F.col("_ok") & (F.col("_type") == TICKER)).select("frame_id", "value")
    return kept.dropDuplicates(["frame_id"])


def _typed(measure_type: T.DataType) -> list[Column]:
    """Typed tick columns from the ``_<field>`` texts."""
    cols = []
    for name in TICK_FIELDS:
        text = F.col(f"_{name}")
        if name in MEASURES:
            c = to_measure(text, measure_type)
        elif name == "sequence":
            c = to_integer(text, T.LongType())
        elif name == "trade_id":
            c = to_integer(text, T.IntegerType())
        elif name == "time":
            c = parse_event_time(text)
        else:
            c = text
        cols.append(c.alias(name))
    return cols


def _bad_fields() -> Column:
    """Names of present fields whose value does not convert, in declared order."""
    flags = []
    for name in TICK_FIELDS:
        text = F.col(f"_{name}")
        if name in MEASURES:
            bad = failed_measure(text, T.DoubleType())
        elif name == "sequence":
            bad = failed_integer(text, T.LongType())
        elif name == "trade_id":
            bad = failed_integer(text, T.IntegerType())
        elif name == "time":
            bad = text.isNotNull() & parse_event_time(text).isNull()
        else:
            continue
        flags.append(F.when(bad, F.lit(name)))
    return F.array_compact(F.array(*flags))


def decode_ticks(frames: DataFrame) -> DataFrame:
    """Typed ticks (measures as double) of every well-formed ticker frame.

    Numbers may be quoted or bare; ``NaN`` gives null; a present value that does
    not convert gives null and its field name in ``bad_fields``.  Text is kept as
    sent: not trimmed, not case-folded.
    """
    f = _fields(frames, ("frame_id",))
    tick = f.where(F.col("_ok") & (F.col("_type") == TICKER))
    out = tick.select("frame_id", *_typed(T.DoubleType()), _bad_fields().alias("bad_fields"))
    return out.dropDuplicates(["frame_id"])


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _outcome(converted: Column) -> Column:
    """A frame's outcome, from its texts and what they were ``converted`` to; a text that is there without a converted value has failed."""
    failed_cast = _any(
        [F.col(f"_{n}").isNotNull() & converted[n].isNull() for n in ("sequence", "trade_id")]
        + [F.col(f"_{m}").isNotNull() & (F.col(f"_{m}") != F.lit(MISSING_MEASURE)) & converted["measures"][i].isNull() for i, m in enumerate(MEASURES)]
    )
    too_long = (F.length("_product_id") > MAX_TEXT_LENGTH) | F.coalesce(F.length("_side") > MAX_TEXT_LENGTH, F.lit(False))
    return (
        F.when(~F.col("_ok"), F.lit(MALFORMED))
        .when(F.col("_type").isNull(), F.lit(REQUIRED_FIELD))
        .when(F.col("_type") != TICKER, F.lit(DROPPED))
        .when(F.col("_product_id").isNull(), F.lit(REQUIRED_FIELD))
        .when(F.col("subscribed").isNull(), F.lit(DROPPED))
        .when(F.col("_trade_id").isNull() | F.col("_time").isNull(), F.lit(REQUIRED_FIELD))
        .when(failed_cast, F.lit(FAILED_CAST))
        .when(converted["time"].isNull(), F.lit(BAD_TIME))
        .when(too_long, F.lit(TOO_LONG))
        .otherwise(F.lit(ACCEPTED))
    )


def classify_frames(frames: DataFrame, sessions: DataFrame, pairs: DataFrame,
                    carry: tuple[str, ...] = (), keep_other_types: bool = False) -> DataFrame:
    """Every frame with its outcome: ``status``, ``reason`` and the typed columns.

    Columns: ``frame_id, session_id, value``, any ``carry`` frame columns,
    ``status, reason`` and the fifteen tick columns in table types (filled for
    accepted frames).  Messages of other types are left out before any join, or with
    ``keep_other_types`` listed as dropped, with a null ``value``.  Not deduplicated: callers deduplicate the accepted or
    rejected part they keep.
    """
    f = _fields(frames, ("frame_id", "session_id", "value") + tuple(carry))
    other = F.coalesce(F.col("_ok") & (F.col("_type") != TICKER), F.lit(False))
    if not keep_other_types:
        f = f.where(~other)
    # What is dropped anyway takes no text along through the joins.
    f = with_request(f.withColumn("value", F.when(~other, F.col("value"))), sessions)
    subscribed = subscribed_products(pairs, TICKER).withColumnRenamed("product_id", "_product_id")
    f = f.join(subscribed, ["request_id", "_product_id"], "left")

    # Each text is converted once, the measures by one expression for all, and ``once`` then holds what came of it.
    # ``inline`` keeps conditions on the outcome above all this; further down they would convert each text many times.
    # Done within ``inline``, it also adds nothing to the code that Spark makes for a row, which the JVM compiles only if it is small.
    measures = F.transform(F.array(*[F.col(f"_{m}") for m in MEASURES]), lambda text: to_measure(text, T.FloatType()))
    typed = dict(zip(TICK_FIELDS, _typed(T.FloatType())))
    converted = ("sequence", "trade_id", "time")
    once = F.struct(measures.alias("measures"), *[typed[n].alias(n) for n in converted])
    result = F.transform(F.array(once), lambda c: F.struct(
        _outcome(c).alias("_outcome"), *[(c["measures"][MEASURES.index(n)] if n in MEASURES else c[n] if n in converted else typed[n]).alias(n) for n in TICK_FIELDS]))
    return f.select("frame_id", "session_id", "value", *carry, F.inline(result)).select(
        "frame_id", "session_id", "value", *carry,
        F.when(F.col("_outcome").isin(ACCEPTED, DROPPED), F.col("_outcome")).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(~F.col("_outcome").isin(ACCEPTED, DROPPED), F.col("_outcome")).alias("reason"),
        *TICK_FIELDS,
    )


def accepted_ticks(classified: DataFrame, distinct: bool = True) -> DataFrame:
    """Accepted frames: ``frame_id`` and the fifteen columns, one row per frame_id if ``distinct``."""
    acc = classified.where(F.col("status") == ACCEPTED).select("frame_id", *TICK_FIELDS)
    return acc.dropDuplicates(["frame_id"]) if distinct else acc


def rejected_frames(classified: DataFrame) -> DataFrame:
    """Rejected frames: ``frame_id, session_id, value, reason``, one row per frame_id."""
    rej = classified.where(F.col("status") == REJECTED).select("frame_id", "session_id", "value", "reason")
    return rej.dropDuplicates(["frame_id"])


def conform(frames: DataFrame, sessions: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the table's rules at once: ``(accepted ticks, rejected frames)``."""
    classified = classify_frames(frames, sessions, pairs)
    return accepted_ticks(classified), rejected_frames(classified)


def conform_ticks(frames: DataFrame, sessions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ticks that may be stored: subscribed, decodable ticker frames in table types.

    Repeated keys are all kept here; choosing one per key is ``enforce_key``'s job.
    """
    return accepted_ticks(classify_frames(frames, sessions, pairs))


def tick_rejects(frames: DataFrame, sessions: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rejects side table of ingest: every refused frame with its reason."""
    return rejected_frames(classify_frames(frames, sessions, pairs))


def strict_decode_violations(frames: DataFrame) -> DataFrame:
    """Ticker frames lacking any of the fifteen fields (absent or JSON null).

    ``missing`` lists the lacking names in declared order.  A strict ingest
    refuses to run while this is not empty.  ``NaN`` counts as present.
    """
    f = _fields(frames, ("frame_id",))
    tick = f.where(F.col("_ok") & (F.col("_type") == TICKER))
    missing = F.array_compact(F.array(*[F.when(F.col(f"_{n}").isNull(), F.lit(n)) for n in TICK_FIELDS]))
    out = tick.select("frame_id", missing.alias("missing")).where(F.size("missing") > 0)
    return out.dropDuplicates(["frame_id"])


class StrictDecodeError(ValueError):
    """Raised by a strict ingest when ticker frames lack fields."""


def require_complete(frames: DataFrame) -> None:
    """Raise ``StrictDecodeError`` naming a frame when any ticker frame lacks a field."""
    bad = strict_decode_violations(frames).select("frame_id", "missing").limit(1).collect()
    if bad:
        raise StrictDecodeError(
            f"ticker frame {bad[0]['frame_id']} lacks fields {list(bad[0]['missing'])}"
        )
