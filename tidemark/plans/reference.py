"""Reference SQL for the analysis jobs, in DuckDB's dialect.

Each ``sql/<job>.sql`` states what the job of the same name returns, over views
named after the stored tables (``ticks``, ``feed_frames``, ``feed_sessions``,
``subscriptions``).  They exist to check the Spark jobs against an independent
engine on small data; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", f"{job}.sql").read_text()


def reference_jobs() -> list[str]:
    folder = resources.files("tidemark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
