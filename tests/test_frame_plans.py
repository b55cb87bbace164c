"""How often the frame rules read and convert each text."""

from __future__ import annotations

import re

from tidemark.operators.frames import classify_frames
from tidemark.operators.gaps import heartbeats

SESSIONS = "session_id long, request_id long"
PAIRS = "request_id long, channel string, product_id string"
FRAMES = "frame_id long, session_id long, value string"


def test_no_condition_parses_a_frame_again(spark):
    frames, sessions, pairs = (spark.createDataFrame([], s) for s in (FRAMES, SESSIONS, PAIRS))
    plan = classify_frames(frames, sessions, pairs)._jdf.queryExecution().optimizedPlan().toString()
    nodes = re.split(r"\n[ :]*[+:]- ", plan)
    assert not [n[:80] for n in nodes if n.startswith(("Filter", "Join")) and "from_json" in n]


def test_conditions_on_the_outcome_convert_no_text_again(spark):
    frames, sessions, pairs = (spark.createDataFrame([], s) for s in (FRAMES, SESSIONS, PAIRS))
    accepted = classify_frames(frames, sessions, pairs).where("status = 'accepted'")
    nodes = re.split(r"\n[ :]*[+:]- ", accepted._jdf.queryExecution().optimizedPlan().toString())
    filters = [n for n in nodes if n.startswith("Filter")]
    assert filters and not [n[:80] for n in filters if "try_cast" in n or "transform(" in n]


def test_the_code_for_a_row_is_small_enough_for_the_jvm_to_compile(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frames, sessions, pairs = (spark.range(1).selectExpr(*(f"CAST(id AS {kind}) AS {name}" for name, kind in (c.split() for c in s.split(", "))))
                                   for s in (FRAMES, SESSIONS, PAIRS))
        kept = classify_frames(frames, sessions, pairs).where("status <> 'dropped'")
        code = spark._jvm.PythonSQLUtils.explainString(kept._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_heartbeats_are_parsed_once(spark):
    named = heartbeats(spark.createDataFrame([], FRAMES), keep=("session_id",))
    nodes = re.split(r"\n[ :]*[+:]- ", named._jdf.queryExecution().optimizedPlan().toString())
    assert sum(n.count("from_json") for n in nodes if n.startswith("Filter")) == 0
