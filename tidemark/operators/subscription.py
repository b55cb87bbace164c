"""Subscriptions: which (channel, product) pairs a feed connection asked for.

A subscribe request lists top-level ``product_ids`` and ``channels``; a channel
either names its own product list or, when that list is null, takes the
top-level one.  The exchange only sends what was subscribed, so a landed frame
whose channel and product its session never asked for is noise to be dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

# Order-book messages arrive under the level2 channel.
ORDER_BOOK_CHANNELS = {"l2update": "level2", "snapshot": "level2"}


def subscription_pairs(subscriptions: DataFrame) -> DataFrame:
    """Flatten subscribe requests into distinct ``(request_id, channel, product_id)`` rows.

    Names and ids are kept exactly (``Ticker`` is not ``ticker``); repeated ids or
    channel entries give one row; a request or channel yielding no product gives none.
    """
    channels = subscriptions.select(
        "request_id",
        F.col("product_ids").alias("request_products"),
        F.explode("channels").alias("ch"),
    )
    pairs = channels.select(
        "request_id",
        F.col("ch.name").alias("channel"),
        F.explode(F.coalesce(F.col("ch.product_ids"), F.col("request_products"))).alias("product_id"),
    )
    return pairs.dropDuplicates(["request_id", "channel", "product_id"])


def channel_of(message_type: Column, channel_map: Mapping[str, str] | None = None) -> Column:
    """Channel a message type belongs to: mapped where listed, else the type itself."""
    if not channel_map:
        return message_type
    mapping = F.create_map(*[F.lit(x) for kv in sorted(channel_map.items()) for x in kv])
    return F.coalesce(mapping[message_type], message_type)


def with_request(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attach the ``request_id`` of each message's session (null for an unknown session)."""
    return messages.join(sessions.select("session_id", "request_id"), "session_id", "left")


def subscription_filter(
    messages: DataFrame,
    pairs: DataFrame,
    channel_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep messages whose ``(channel, product_id)`` their ``request_id`` subscribed to.

    ``messages`` needs ``request_id``, ``type`` and ``product_id``; the channel is
    the type passed through ``channel_map`` (identity by default).  Comparison is
    exact and case-sensitive.  The pair table holds one row per subscribed pair,
    so the semi join never multiplies messages.
    """
    keyed = messages.withColumn("channel", channel_of(F.col("type"), channel_map))
    return keyed.join(
        pairs.select("request_id", "channel", "product_id"),
        ["request_id", "channel", "product_id"],
        "left_semi",
    )


def subscribed_products(pairs: DataFrame, channel: str = "ticker") -> DataFrame:
    """Distinct ``(request_id, product_id)`` subscribed on one channel, flagged ``subscribed``."""
    return (
        pairs.where(F.col("channel") == channel)
        .select("request_id", "product_id")
        .dropDuplicates()
        .withColumn("subscribed", F.lit(True))
    )
