"""The best bid and ask at every trade, without replaying the order books.

A price level holds from the message that sets it to the next that changes it or replaces the
book: an interval of frame numbers.  Each interval is cut into nodes of a tree, aligned runs of 1, 4, 16 ... frames,
and a node keeps only the best level that covers it.  A trade then looks up the nodes above it, one of each
length.  The longest runs are short enough that no node has more trades than one task can take,
also where one book has most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.operators.books import BOOK, SNAPSHOT, book_messages, listed_levels
from tidemark.sources.staging import staged

#: A node covers 4 of the length below; the longest cover 4**8 = 65,536 frames.
BITS, HEIGHT = 2, 8


def _node(frame: Column, height: int) -> Column:
    return F.shiftright(frame, BITS * height)


def _covering(low: Column, high: Column, top: int) -> Column:
    """The fewest nodes that make up the frames from ``low`` to before ``high``: structs of height and node."""
    def run(start: Column, end: Column, height: int) -> Column:
        nodes = F.transform(F.sequence(start, end - 1), lambda n: F.struct(F.lit(height).alias("height"), n.alias("node")))
        return F.when(start < end, nodes).otherwise(F.array().cast("array<struct<height:int,node:bigint>>"))

    parts = []
    for height in range(top + 1):
        start, end = -_node(-low, height), _node(high, height)
        if height == top:
            parts.append(run(start, end, height))
            continue
        # Whole nodes of the next height are left to it.
        above, until = -_node(-low, height + 1), _node(high, height + 1)
        whole = above < until
        parts.append(run(start, F.when(whole, F.shiftleft(above, BITS)).otherwise(end), height))
        parts.append(run(F.when(whole, F.shiftleft(until, BITS)).otherwise(end), end, height))
    return F.concat(*parts)


def level_intervals(frames: DataFrame, stretch: int) -> tuple[DataFrame, DataFrame]:
    """Each price level's size with the frames after which it begins and ends (null: never), and each book's first snapshot."""
    level = F.posexplode_outer(F.filter(listed_levels(), lambda x: x["side"].isin("buy", "sell") & x["price"].isNotNull() & x["size"].isNotNull()))
    entries = staged(book_messages(frames).select(*BOOK, "frame_id", (F.col("type") == SNAPSHOT).alias("snapshot"), level.alias("at", "level"))
                     .select(*BOOK, "frame_id", "snapshot", "at", "level.*").withColumn("stretch", F.floor(F.col("frame_id") / stretch)))
    replaced = F.min(F.when(F.col("snapshot"), F.col("frame_id")))
    # The next snapshot lies in the same stretch of frames, or is the first of a later one.
    firsts = entries.groupBy(*BOOK, "stretch").agg(replaced.alias("first"))
    later = Window.partitionBy(*BOOK).orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(*BOOK, "stretch", F.min("first").over(later).alias("carried"))
    behind = Window.partitionBy(*BOOK, "stretch").orderBy(-F.col("frame_id")).rangeBetween(Window.unboundedPreceding, -1)
    dated = entries.join(carried, [*BOOK, "stretch"]).withColumn("replaced", F.coalesce(replaced.over(behind), "carried"))
    changes = Window.partitionBy(*BOOK, "side", "price").orderBy("frame_id", "at")
    held = dated.where("side IS NOT NULL").withColumn("changed", F.lead("frame_id").over(changes))
    intervals = held.where("size != 0").select(*BOOK, "side", "price", "size", F.col("frame_id").alias("since"), F.least("changed", "replaced").alias("until"))
    return intervals, firsts.groupBy(*BOOK).agg(F.min("first").alias("first_snapshot"))


def trade_quotes(trades: DataFrame, frames: DataFrame, top: int = HEIGHT) -> DataFrame:
    """``trades`` (frame_id, session_id, product_id, trade_id, price) with the book just before each, one row per frame_id.

    bid and ask are the best prices of the connection's book of the product, bid_size and ask_size
    what is offered there; null while that side is empty.  ``complete`` tells whether the book had a
    snapshot by then.  Books follow the rules of ``books.order_books``.
    """
    intervals, snapshots = level_intervals(frames, 1 << BITS * top)
    trades = staged(trades.select("frame_id", *BOOK, "trade_id", F.col("price").cast("double").alias("price")).dropDuplicates(["frame_id"]))
    last = trades.groupBy(*BOOK).agg(F.max("frame_id").alias("last"))
    low, high = F.col("since") + 1, F.least("until", "last") + 1
    nodes = (intervals.join(last, list(BOOK)).where(low < high)
             .select(*BOOK, "side", "price", "size", F.explode(_covering(low, high, top)).alias("n")).select(*BOOK, "side", "price", "size", "n.*"))
    bid = F.max(F.when(F.col("side") == "buy", F.struct("price", "size"))).alias("bid")
    ask = F.min(F.when(F.col("side") == "sell", F.struct("price", "size"))).alias("ask")
    best = nodes.groupBy(*BOOK, "height", "node").agg(bid, ask)
    above = F.array(*(F.struct(F.lit(h).alias("height"), _node(F.col("frame_id"), h).alias("node")) for h in range(top + 1)))
    asked = trades.select("*", F.explode(above).alias("n")).select(*trades.columns, "n.*")
    quoted = (asked.join(best, [*BOOK, "height", "node"], "left").groupBy(*trades.columns).agg(F.max("bid").alias("bid"), F.min("ask").alias("ask")))
    return quoted.join(snapshots, list(BOOK), "left").select(
        "frame_id", "product_id", "trade_id", "price", F.col("bid.price").alias("bid"), F.col("bid.size").alias("bid_size"),
        F.col("ask.price").alias("ask"), F.col("ask.size").alias("ask_size"),
        F.coalesce(F.col("first_snapshot") < F.col("frame_id"), F.lit(False)).alias("complete"))
