"""Alerts for trades that the feed lost: a heartbeat names a trade whose ticker does not follow in time.

Each micro-batch settles what it can.  What stays open waits in a small table of named trades, and
the trades that need no further thought are kept as unbroken runs of trade numbers, so that table
grows with the gaps between trades and not with the trades.  Alerts, open trades and runs are committed in one
step with the number of the micro-batch; a repeated micro-batch adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.operators.frames import ACCEPTED, TICKER, classify_frames
from tidemark.operators.gaps import heartbeats
from tidemark.operators.subscription import subscribed_products, subscription_pairs, with_request
from tidemark.sources.versions import Versions

TRADE = ("product_id", "trade_id")
ALERTS, OPEN, SETTLED = "alerts", "open", "settled"
NAMED = "product_id string, trade_id int, named_at timestamp_ntz"
SCHEMAS = {ALERTS: NAMED, OPEN: NAMED, SETTLED: "product_id string, stretch bigint, first int, last int"}
#: Trade numbers per stretch; runs end at its edges, so a busy product is spread over many tasks.
STRETCH = 100_000


def _stretch(number: str):
    return F.floor(F.col(number) / STRETCH).alias("stretch")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs of numbers, each within one stretch, with those that touch or overlap made one."""
    order = Window.partitionBy("product_id", "stretch").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached.cast("bigint") + 1, F.lit(True)).cast("int")
    return (runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("product_id", "stretch", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


class LateTradeAlerts:
    """The micro-batch step, for ``streaming.ingest.stream_ingest``; ``alerts`` reads what was raised so far.

    Frames (``frame_id, session_id, received_at, value``) must come in the order of ``received_at``.
    Only heartbeats of products that their connection subscribed tickers for count.  A trade is lost if
    no acceptable ticker frame was received up to ``wait`` seconds after the first heartbeat that names
    it; that is decided once a later frame has come.  ``folder`` belongs to one stream and its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, sessions: Callable[[], DataFrame], subscriptions: Callable[[], DataFrame], wait: int = 10):
        self.spark, self.folder, self.wait = spark, folder, wait
        self._sessions, self._subscriptions = sessions, subscriptions
        self.versions = Versions(spark, f"{folder}/_versions")
        self._written: set[str] = set()

    def _read(self, version: dict[str, list[str]], kind: str) -> DataFrame:
        folders = [f"{self.folder}/{f}" for f in version.get(kind, [])]
        return self.spark.read.schema(SCHEMAS[kind]).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMAS[kind])

    def _write(self, kind: str, rows: DataFrame) -> list[str]:
        folder = f"{kind}-{uuid.uuid4().hex}"
        rows.hint("rebalance").write.parquet(f"{self.folder}/{folder}")
        self._written.add(folder)
        return [folder]

    def alerts(self) -> DataFrame:
        """product_id, trade_id and named_at of every lost trade."""
        return self._read(self.versions.latest()[1], ALERTS)

    def __call__(self, frames: DataFrame, epoch_id: int) -> None:
        _, held = self.versions.latest()
        if epoch_id <= int(held.get("batch", [-1])[0]):
            return
        newest = frames.agg(F.max("received_at").cast("string")).first()[0]
        newest = max(filter(None, [newest, *held.get("newest", [])]), default=None)
        if newest is None:
            return
        pairs = subscription_pairs(self._subscriptions())
        classified = classify_frames(frames, self._sessions(), pairs, carry=("received_at",))
        tickers = classified.where(F.col("status") == ACCEPTED).groupBy(*TRADE).agg(F.min("received_at").alias("arrived")).persist()
        beats = with_request(heartbeats(frames, keep=("session_id", "received_at")), self._sessions())
        beats = beats.join(subscribed_products(pairs, TICKER), ["request_id", "product_id"], "left_semi")
        settled = self._read(held, SETTLED)
        named = beats.groupBy(*TRADE).agg(F.min("received_at").alias("named_at")).withColumn("stretch", _stretch("trade_id"))
        known = (named["product_id"] == settled["product_id"]) & (named["stretch"] == settled["stretch"]) & named["trade_id"].between(settled["first"], settled["last"])
        named = named.join(settled, known, "left_anti").select(*TRADE, "named_at")
        waiting = self._read(held, OPEN).union(named).groupBy(*TRADE).agg(F.min("named_at").alias("named_at"))
        deadline = F.col("named_at") + F.make_dt_interval(secs=F.lit(self.wait))
        due = deadline < F.lit(newest).cast("timestamp_ntz")
        missed = (waiting.join(tickers, list(TRADE), "left").where(F.col("arrived").isNull() | (F.col("arrived") > deadline))
                  .select(*TRADE, "named_at", due.alias("due")).persist())
        try:
            lost, still_open = (missed.where(c).drop("due") for c in ("due", "NOT due"))
            # Further heartbeats change nothing for a trade that has arrived or was reported.
            done = tickers.select(*TRADE).union(lost.select(*TRADE))
            runs = settled.union(done.select("product_id", _stretch("trade_id"), F.col("trade_id").alias("first"), F.col("trade_id").alias("last")))
            new = {OPEN: self._write(OPEN, still_open), SETTLED: self._write(SETTLED, joined_runs(runs)), "batch": [str(epoch_id)], "newest": [newest]}
            if not lost.isEmpty():
                new[ALERTS] = self._write(ALERTS, lost)
        finally:
            missed.unpersist()
            tickers.unpersist()
        old = {f for kind in (OPEN, SETTLED, "batch", "newest") for f in held.get(kind, [])} - {newest}
        if held.get("newest") == [newest]:
            del new["newest"]
        self.versions.commit(new, drop=old)
        self._remove(old)

    def _remove(self, folders: set[str]) -> None:
        """Delete folders that this object wrote itself and no version names any more."""
        for folder in folders & self._written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{folder}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written -= folders
