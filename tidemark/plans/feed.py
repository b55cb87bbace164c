"""Feed jobs over landed frames: parsing, filtering, decoding and key checks.

These read the stored frames, sessions and subscriptions and write nothing;
they show what an ingest would keep, refuse or fail on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import frames as fr
from tidemark.operators import books, keys, quotes, subscription
from tidemark.operators.union import union_batches as union_all
from tidemark.plans.tables import feed_sessions, landed_frames, stored_ticks, subscriptions
from tidemark.functions.frames import frame_fields

# The standard subscribe request: level2, heartbeat and ticker for five products.
STANDARD_REQUEST = 1


def subscription_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return subscription.subscription_pairs(subscriptions(spark, folder))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """Frames that are one JSON object, with their ``type`` and ``product_id`` texts."""
    f = landed_frames(spark, folder).select("frame_id", "session_id", frame_fields("value").alias("_j"))
    return f.where(F.col("_j.ok")).select(
        "frame_id", "session_id", F.col("_j.f.type").alias("type"), F.col("_j.f.product_id").alias("product_id")
    ).where(F.col("type").isNotNull() & F.col("product_id").isNotNull())


def subscription_filter(spark: SparkSession, folder: str, channel_map=None) -> DataFrame:
    """Messages whose channel and product their own session subscribed to."""
    msgs = subscription.with_request(_messages(spark, folder), feed_sessions(spark, folder))
    pairs = subscription.subscription_pairs(subscriptions(spark, folder))
    kept = subscription.subscription_filter(msgs, pairs, channel_map)
    cols = ["frame_id", "session_id", "type"] + (["channel"] if channel_map else []) + ["product_id"]
    return kept.select(*cols).dropDuplicates(["frame_id"])


def channel_mapped_subscription_filter(spark: SparkSession, folder: str) -> DataFrame:
    return subscription_filter(spark, folder, subscription.ORDER_BOOK_CHANNELS)


def standard_subscription_filter(spark: SparkSession, folder: str, request_id: int = STANDARD_REQUEST) -> DataFrame:
    """Messages allowed by one given request, whichever session carried them."""
    msgs = _messages(spark, folder).withColumn("request_id", F.lit(request_id).cast("bigint"))
    pairs = subscription.subscription_pairs(subscriptions(spark, folder))
    kept = subscription.subscription_filter(msgs, pairs)
    return kept.select("frame_id", "type", "product_id").dropDuplicates(["frame_id"])


def parse_frames(spark: SparkSession, folder: str) -> DataFrame:
    return fr.parse_frames(landed_frames(spark, folder))


def ticker_filter(spark: SparkSession, folder: str) -> DataFrame:
    return fr.ticker_filter(landed_frames(spark, folder))


def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return fr.decode_ticks(landed_frames(spark, folder))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker frames' time texts and the zone-less timestamps they denote."""
    from tidemark.functions.times import parse_event_time as to_time

    parsed = fr.parse_frames(landed_frames(spark, folder))
    tick = parsed.where(~F.col("malformed") & (F.col("type") == fr.TICKER) & F.col("time").isNotNull())
    return tick.select("frame_id", F.col("time").alias("time_text"), to_time(F.col("time")).alias("time"))


def _classified(spark: SparkSession, folder: str, **options) -> DataFrame:
    return fr.classify_frames(
        landed_frames(spark, folder),
        feed_sessions(spark, folder),
        subscription.subscription_pairs(subscriptions(spark, folder)), **options,
    )


def _accepted_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ticks with frames landed twice still in them, for steps that don't mind copies."""
    return fr.accepted_ticks(_classified(spark, folder), distinct=False)


def conform_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return fr.accepted_ticks(_classified(spark, folder))


def tick_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return fr.rejected_frames(_classified(spark, folder))


def strict_decode_violations(spark: SparkSession, folder: str) -> DataFrame:
    return fr.strict_decode_violations(landed_frames(spark, folder))


def enforce_key_skip(spark: SparkSession, folder: str) -> DataFrame:
    """The rows an ingest appends: one per new key, chosen by sequence then frame_id."""
    chosen = keys.enforce_key_skip(_accepted_copies(spark, folder), stored_ticks(spark, folder))
    return chosen.drop("frame_id")


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return keys.duplicate_key_check(_accepted_copies(spark, folder), stored_ticks(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks and accepted feed ticks combined by name; frame_id null for stored rows."""
    return union_all(stored_ticks(spark, folder), conform_ticks(spark, folder))


def order_books(spark: SparkSession, folder: str) -> DataFrame:
    """Every connection's order books as they stood when it ended."""
    return books.order_books(landed_frames(spark, folder))


def trade_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted trade of the feed with the best bid and ask just before it, to study trading costs."""
    accepted = _classified(spark, folder).where(F.col("status") == fr.ACCEPTED)
    return quotes.trade_quotes(accepted, landed_frames(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Feed quality per connection: frames accepted, dropped and rejected by reason.

    One row per session that landed frames, with its request and client, counting
    each frame_id once.  A session whose rejects or drops climb shows a broken
    client or a subscription out of step with what is being ingested.
    """
    classified = _classified(spark, folder, keep_other_types=True).select("frame_id", "session_id", "status", "reason")
    frames = classified.dropDuplicates(["frame_id"])
    counts = frames.groupBy("session_id").agg(
        F.count("*").alias("frames"),
        F.count(F.when(F.col("status") == fr.ACCEPTED, 1)).alias("accepted"),
        F.count(F.when(F.col("status") == fr.DROPPED, 1)).alias("dropped"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r.replace(" ", "_"))
          for r in (fr.MALFORMED, fr.REQUIRED_FIELD, fr.FAILED_CAST, fr.BAD_TIME, fr.TOO_LONG)],
    )
    sessions = feed_sessions(spark, folder).select("session_id", "request_id", "client")
    return counts.join(sessions, "session_id", "left").select(
        "session_id", "request_id", "client", "frames", "accepted", "dropped",
        "malformed", "required_field", "failed_cast", "bad_time", "too_long",
    )


def ingest_lag(spark: SparkSession, folder: str, late_after_s: float = 60.0) -> DataFrame:
    """Arrival delay of accepted feed ticks per product and trade hour.

    Delay is the frame's arrival time minus the trade time, in seconds.  One row
    per product and hour of trade time (zone-free): accepted ticks, approximate
    50th/90th/99th percentile delay (bounded memory per group, so a hot
    product-hour costs no more than any other), the largest delay, and the ticks
    arriving more than ``late_after_s`` seconds after their trade.
    """
    classified = fr.classify_frames(
        landed_frames(spark, folder), feed_sessions(spark, folder),
        subscription.subscription_pairs(subscriptions(spark, folder)), carry=("received_at",),
    )
    accepted = classified.where(F.col("status") == fr.ACCEPTED).select(
        "frame_id", "product_id", "time", "received_at").dropDuplicates(["frame_id"])
    delay = (F.col("received_at") - F.col("time")).cast("decimal(20,6)").cast("double")
    hour = F.make_timestamp_ntz(F.year("time"), F.month("time"), F.dayofmonth("time"), F.hour("time"),
                                F.lit(0), F.lit(0))
    quantiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], 10000)
    per = accepted.groupBy("product_id", hour.alias("hour")).agg(
        F.count("*").alias("ticks"),
        quantiles.alias("_q"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(delay > late_after_s, 1)).alias("late_ticks"),
    )
    return per.select(
        "product_id", "hour", "ticks",
        F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p90_delay_s"), F.col("_q")[2].alias("p99_delay_s"),
        "max_delay_s", "late_ticks",
    )
