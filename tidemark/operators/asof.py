"""Nearest-time as-of join and alignment of every product to an anchor's times.

Spark has no public as-of join, and a range join is quadratic.  This one is a
composition of built-in operators that stays linear and spreads a hot key:

1. Left and right rows are unioned; right rows carry ``struct(time, values)``.
   Each row gets a coarse time bucket, and ``(by, bucket)`` is the window
   partition, so one busy product is split across many tasks.
2. Within a partition, ``last(right, ignorenulls)`` over a running frame gives
   the previous right row, once ascending and once descending by time (the
   descending pass gives the next one; no ``unboundedFollowing`` frame, which
   Spark would recompute for every row).  Right rows sort first at equal
   times, so an exact match counts.
3. A summary with one row per ``(by, bucket)`` - buckets holding only left rows
   included - gives each bucket's first and last right row; running windows
   over that small table, in two levels (buckets within super-buckets, then
   super-buckets), carry the nearest right rows in from earlier and later
   buckets without any task holding every bucket of a key.
4. The carries are joined back, and the nearer candidate is taken; an equal
   distance takes the earlier row.  There is no distance limit.

The result does not depend on the bucket width; the width only sets how much
work one window partition holds.  By default it is chosen from the data
(``bucket_width``) so the densest key's buckets hold about twenty thousand
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.times import seconds_since_epoch
from tidemark.operators.series import product_list

# Rows a window partition should hold for the densest key when the bucket
# width is chosen from the data.
TARGET_BUCKET_ROWS = 20_000
MAX_BUCKET_SECONDS = 3600
# Rows that a task should sort at most; more rows are dealt to more tasks.
TASK_ROWS = 200_000
# Buckets per super-bucket in the two-level carry scan.
CARRY_FANOUT = 1024


def bucket_width(left: DataFrame, right: DataFrame, on: str = "time", by: Sequence[str] = (),
                 target_rows: int = TARGET_BUCKET_ROWS) -> int:
    """A bucket width in seconds giving at most about ``target_rows`` rows per (key, bucket).

    It follows the densest hour of any key, left and right rows together, so neither a
    burst nor a stray time far from the others leads to oversized buckets.  Only
    two numbers reach the driver.
    """
    return _bucketing(left, right, on, by, target_rows)[0]


def _bucketing(left: DataFrame, right: DataFrame, on: str, by: Sequence[str], target_rows: int = TARGET_BUCKET_ROWS) -> tuple[int, int]:
    """The bucket width, and the number of rows on both sides."""
    by = list(by)
    times = left.select(*by, F.col(on).alias("_t")).unionByName(right.select(*by, F.col(on).alias("_t")))
    hour = F.floor(seconds_since_epoch(F.col("_t")) / MAX_BUCKET_SECONDS).alias("_hour")
    densest, total = times.where(F.col("_t").isNotNull()).groupBy(*by, hour).count().agg(F.max("count"), F.sum("count")).first()
    return int(min(MAX_BUCKET_SECONDS, max(1, target_rows * MAX_BUCKET_SECONDS / (densest or 1)))), total or 0


def _aligned_bucketing(series: DataFrame, anchor: str, products: int) -> tuple[int, int]:
    """``_bucketing`` for every product at the anchor's times, from the series alone: the width, and the rows that the join sorts."""
    hour = F.floor(seconds_since_epoch(F.col("time")) / MAX_BUCKET_SECONDS).alias("_hour")
    count, of_anchor = F.col("count"), F.when(F.col("product_id") == anchor, F.col("count"))
    hours = series.where(F.col("time").isNotNull()).groupBy("product_id", hour).count()
    densest, anchors, total, times = hours.agg(F.max(count), F.max(of_anchor), F.sum(count), F.sum(of_anchor)).first()
    dense = (densest or 0) + (anchors or 0)
    return int(min(MAX_BUCKET_SECONDS, max(1, TARGET_BUCKET_ROWS * MAX_BUCKET_SECONDS / (dense or 1)))), (total or 0) + (times or 0) * products


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    on: str = "time",
    by: Sequence[str] = (),
    values: Sequence[str] = ("price",),
    suffix: str = "_right",
    bucket_seconds: int | None = None,
    fanout: int = CARRY_FANOUT,
    rows: int = 0,
) -> DataFrame:
    """Left as-of join to the right row nearest in ``on``, either direction.

    Output: every left row (all its columns) plus ``<on><suffix>`` and
    ``<value><suffix>`` of the chosen right row.  Ties in distance take the
    earlier right row; a right row may match many left rows; matches may lie in
    the future.  Right columns are null only when no right row shares the left
    row's ``by`` key (or the left time is null).  Right times should be unique
    per key (``collapse_timestamps`` ensures it).  With ``bucket_seconds``, give the ``rows`` of both
    sides too if they are many: the number of tasks follows them.
    """
    by = list(by)
    values = list(values)
    if bucket_seconds is None:
        bucket_seconds, rows = _bucketing(left, right, on, by)
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    left_cols = left.columns
    # Left columns other than the time and keys ride along in one struct; the
    # time and keys are rebuilt from the sort columns, keeping sorted rows small.
    extra = [c for c in left_cols if c != on and c not in by]
    r_struct = F.struct(F.col(on).alias("t"), *[F.col(v).alias(v) for v in values])
    l_struct = F.struct(*[F.col(c) for c in extra]) if extra else F.lit(None).cast("boolean")
    r_type = right.select(r_struct.alias("r")).schema["r"].dataType
    l_type = left.select(l_struct.alias("l")).schema["l"].dataType

    lrows = left.select(
        *[F.col(k) for k in by], F.col(on).alias("_t"), F.lit(0).alias("_side"),
        l_struct.alias("_l"), F.lit(None).cast(r_type).alias("_r"),
    )
    rrows = right.where(F.col(on).isNotNull()).select(
        *[F.col(k) for k in by], F.col(on).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(l_type).alias("_l"), r_struct.alias("_r"),
    )
    both = lrows.unionByName(rrows).withColumn(
        "_b", F.floor(seconds_since_epoch(F.col("_t")) / F.lit(bucket_seconds)).cast("bigint")
    )
    part = by + ["_b"]

    running = (Window.unboundedPreceding, Window.currentRow)
    w_prev = Window.partitionBy(*part).orderBy(F.col("_t").asc(), F.col("_side").desc()).rowsBetween(*running)
    w_next = Window.partitionBy(*part).orderBy(F.col("_t").desc(), F.col("_side").desc()).rowsBetween(*running)
    # The session's number of shuffle partitions is fixed; a larger input needs more, or each task sorts ever more rows.
    tasks = -(-rows // TASK_ROWS)
    dealt = both.repartition(tasks, *part) if tasks > int(both.sparkSession.conf.get("spark.sql.shuffle.partitions")) else both
    scanned = dealt.select(
        *part, "_t", "_side", "_l", "_r",
        F.last("_r", ignorenulls=True).over(w_prev).alias("_prev"),
        F.last("_r", ignorenulls=True).over(w_next).alias("_next"),
    )

    # Bucket summary straight from the unioned inputs: scalar aggregates only,
    # so each task combines its rows first and just one row per (by, bucket)
    # crosses the network.
    right_time = F.when(F.col("_side") == 1, F.col("_t"))
    agg = [F.max(right_time).alias("_lt"), F.min(right_time).alias("_ft"),
           F.count(F.when(F.col("_side") == 0, F.lit(1))).alias("_lefts")]
    for v in values:
        right_value = F.when(F.col("_side") == 1, F.col("_r").getField(v))
        agg += [F.max_by(right_value, right_time).alias(f"_lv_{v}"), F.min_by(right_value, right_time).alias(f"_fv_{v}")]
    summary = both.groupBy(*part).agg(*agg).select(
        *part, "_lefts",
        F.when(F.col("_lt").isNotNull(), F.struct(F.col("_lt").alias("t"), *[F.col(f"_lv_{v}").alias(v) for v in values])).alias("_last"),
        F.when(F.col("_ft").isNotNull(), F.struct(F.col("_ft").alias("t"), *[F.col(f"_fv_{v}").alias(v) for v in values])).alias("_first"),
    )
    carries = _carries(summary, by, fanout).where(F.col("_lefts") > 0).drop("_lefts")

    matched = scanned.where(F.col("_side") == 0).join(carries, part, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_cprev"))
    nxt = F.coalesce(F.col("_next"), F.col("_cnext"))
    take_prev = nxt.isNull() | (prev.isNotNull() & ((F.col("_t") - prev.getField("t")) <= (nxt.getField("t") - F.col("_t"))))
    chosen = F.when(F.col("_t").isNotNull(), F.when(take_prev, prev).otherwise(nxt))
    def left_col(c: str):
        if c == on:
            return F.col("_t").alias(c)
        if c in by:
            return F.col(c)
        return F.col(f"_l.{c}").alias(c)

    return matched.select(
        *[left_col(c) for c in left_cols],
        chosen.getField("t").alias(on + suffix),
        *[chosen.getField(v).alias(v + suffix) for v in values],
    )


def _carries(summary: DataFrame, by: list[str], fanout: int) -> DataFrame:
    """For each (by, bucket): the last right row of earlier buckets and the first of later ones.

    A two-level scan, so no task ever holds all buckets of a key: buckets are
    grouped into super-buckets of ``fanout``; running windows inside each
    super-bucket (spread over tasks) give the carries from nearby buckets, and
    the same windows over a summary with one row per super-bucket give the
    carries from earlier and later super-buckets.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    before = (Window.unboundedPreceding, -1)
    level = summary.where(F.col("_b").isNotNull()).withColumn("_sb", F.floor(F.col("_b") / fanout).cast("bigint"))
    inner = by + ["_sb"]
    w_prev = Window.partitionBy(*inner).orderBy(F.col("_b").asc()).rowsBetween(*before)
    w_next = Window.partitionBy(*inner).orderBy(F.col("_b").desc()).rowsBetween(*before)
    near = level.select(
        *by, "_b", "_sb", "_lefts",
        F.last("_last", ignorenulls=True).over(w_prev).alias("_nprev"),
        F.last("_first", ignorenulls=True).over(w_next).alias("_nnext"),
    )
    # Buckets never overlap in time, so the greatest struct (ordered by its time
    # first) is the super-bucket's last right row and the least its first.
    outer = level.groupBy(*inner).agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    o_prev = Window.partitionBy(*by).orderBy(F.col("_sb").asc()).rowsBetween(*before)
    o_next = Window.partitionBy(*by).orderBy(F.col("_sb").desc()).rowsBetween(*before)
    far = outer.select(
        *inner,
        F.last("_last", ignorenulls=True).over(o_prev).alias("_fprev"),
        F.last("_first", ignorenulls=True).over(o_next).alias("_fnext"),
    )
    return near.join(far, inner, "left").select(
        *by, "_b", "_lefts",
        F.coalesce(F.col("_nprev"), F.col("_fprev")).alias("_cprev"),
        F.coalesce(F.col("_nnext"), F.col("_fnext")).alias("_cnext"),
    )


def anchor_times(series: DataFrame, anchor: str) -> DataFrame:
    """The anchor product's observation times."""
    return series.where(F.col("product_id") == F.lit(anchor)).select("time")


def align_products(
    series: DataFrame,
    anchor: str | None = None,
    products: Sequence[str] | None = None,
    bucket_seconds: int | None = None,
    fanout: int = CARRY_FANOUT,
) -> DataFrame:
    """Every product's price at each of the anchor's times, by nearest-time match.

    ``series`` is ``product_id, time, price`` with one non-null price per product
    and time (``collapse_timestamps`` rows with non-null price).  The anchor
    defaults to the smallest product id in byte order.  Output: one row per
    (anchor time, product), the anchor included: ``time, product_id, price``.
    """
    names = list(products) if products is not None else product_list(series)
    if not names:
        return series.select("time", "product_id", "price").limit(0)
    anchor = names[0] if anchor is None else anchor
    rows = 0
    if bucket_seconds is None:
        bucket_seconds, rows = _aligned_bucketing(series, anchor, len(names))
    times = anchor_times(series, anchor)
    # Each time becomes a row per product, so few tasks would hold more and more rows for the shuffle that follows.
    times = times.repartition(-(-rows // TASK_ROWS)) if rows > TASK_ROWS else times
    left = times.select(
        "time", F.explode(F.array(*[F.lit(p) for p in names])).alias("product_id")
    )
    aligned = asof_nearest(left, series, on="time", by=["product_id"], values=["price"],
                           bucket_seconds=bucket_seconds, fanout=fanout, rows=rows)
    return aligned.select("time", "product_id", F.col("price_right").alias("price"))
