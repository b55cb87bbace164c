"""From raw documents to packed training sequences: filter, clean, deduplicate, mix, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written before
the next stage begins, so every stage first frees what the one before it staged.

In every stage, rows with a null text stay what they are: documents without words.  Rows without
an id are documents too.  Further columns are carried along.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm import copies, lines, mixing, near_duplicates, packing, quality
from tidemark.llm.queries import even_weights
from tidemark.plans.tables import table_path
from tidemark.sources import staging


TABLES = staging.Tables()


def stage(work: Callable) -> Callable:
    """A stage owns the tables staged for it, until the next one begins."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        TABLES.release()
        with TABLES:
            return work(spark, docs, folder)
    return run_stage


def known_by(docs: DataFrame) -> Column:
    """A number for each document: its id, or where it has none a hash of its text, which comes after all ids."""
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]).bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed rules and the trees fitted on the folder's labels.  Those without words fail."""
    return quality.filter_quality(docs, quality.fit_quality(docs, spark.read.parquet(table_path(folder, "labels"))))


@stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines.  Copies of one another lose the same lines, so the next stage still finds them."""
    marked = docs.select(known_by(docs).alias("node"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    alike = copies.groups_of_copies(marked.select("node", "text"))
    groups = marked.join(alike, "node", "left").select("doc", F.coalesce("component", "node").alias("component_id"))
    cleaned = lines.drop_repeated_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"), groups=staging.staged(groups))
    length = F.length("text").cast("long")
    return cleaned.select(*({"text": F.col("text"), "n_chars": length.alias("n_chars")}.get(c, F.col("row")[c].alias(c)) for c in docs.columns))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near-equal documents, the one with the least id.  Rows equal in id and text are one document."""
    marked = docs.select(known_by(docs).alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    kept = near_duplicates.near_duplicates(marked, percent=80, keep=("doc",)).where("kept").select("doc")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    return rows.join(kept, "doc", "left_semi").dropDuplicates(["doc"]).select("row.*")


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that sources meet their weights; one drawn twice stands there twice.  A null source is a source."""
    return mixing.mixed_documents(docs, mixing.plan_mix(docs, even_weights))


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2048 ids, filled with neighbouring documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is kept in the shared folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    base = f"{staging.shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, step) in enumerate(STAGES):
        step(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
