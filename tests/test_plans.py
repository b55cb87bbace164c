"""Plan shape: pushed filters, pruned reads, no per-row Python, no single-task windows."""

from __future__ import annotations

import re

import pytest

from tidemark.operators import correlation
from tidemark.plans import analysis, feed


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_filter_reaches_the_scan(spark, sf001):
    plan = executed(analysis.product_series(spark, sf001))
    assert "EqualTo(product_id,KAV-USD)" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert read.count(":") == 3


@pytest.mark.parametrize("job", ["second_mean", "product_second_mean", "align_products",
                                 "sort_by_time", "collapse_timestamps", "first_tick", "tail_ticks"])
def test_analysis_stays_in_the_jvm(spark, sf001, job):
    plan = executed(getattr(analysis, job)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", ["conform_ticks", "tick_rejects", "parse_frames", "subscription_filter",
                                 "enforce_key_skip", "session_summary"])
def test_feed_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = executed(getattr(feed, job)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_correlation_uses_only_vectorised_python(spark, sf001):
    plan = executed(analysis.price_correlation(spark, sf001))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_correlation_gathers_no_products_partial_rows_in_one_task(spark):
    aligned = spark.sql("SELECT timestamp_ntz'2021-01-01 00:00:00' AS time, explode(array('A', 'B')) AS product_id, 1.0D AS price")
    assert "Window" not in executed(correlation.price_correlation(aligned, {"A": 1.0, "B": 2.0}))


def test_as_of_windows_are_partitioned_by_key_and_bucket(spark, sf001):
    plan = executed(analysis.align_products(spark, sf001))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert windows
    for line in windows:
        assert re.search(r"windowspecdefinition\(product_id#\d+", line), line


def test_baselines_do_not_shuffle_the_ticks(spark, sf001):
    """With the broadcast limit between the baseline's size and the tick table's."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        plan = executed(analysis.attach_baseline(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(product_id" not in plan


def test_other_messages_are_dropped_before_the_session_join(spark, sf001):
    plan = feed.tick_rejects(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    kept = [i for i, line in enumerate(plan.splitlines()) if "Filter" in line and "ticker" in line]
    joins = [i for i, line in enumerate(plan.splitlines()) if "Join" in line]
    assert kept and max(kept) > max(joins[:1])


def test_keyless_as_of_is_bucketed(spark, sf001):
    """Without a key, rows are windowed per time bucket; only the one-row-per-bucket
    summary is scanned in a single task to carry matches between buckets."""
    plan = executed(analysis.asof_nearest(spark, sf001))
    assert "Python" not in plan
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert any(re.search(r"windowspecdefinition\(_b#\d+L?, _t#", w) for w in windows)
    assert plan.count("SinglePartition") <= 1


def test_reusable_series_reads_the_checkpoint(spark, sf001):
    assert spark.sparkContext.getCheckpointDir() is not None
    series = analysis.reusable(analysis.price_series(analysis.ticks(spark, sf001)))
    plan = executed(series)
    assert "FileScan" not in plan and "Scan parquet" not in plan
    assert series.count() == analysis.price_series(analysis.ticks(spark, sf001)).count()
