"""Corpus jobs over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm import languages, lines, mixing, near_duplicates as near, packing, quality, search, secrets, sharding, urls
from tidemark.plans.tables import table_path

WORDS = r"[^\x20\x09-\x0D]+"
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document, with each source as an owner and each document as a repository of it."""
    found = secrets.scan_secrets(documents(spark, folder), owner="source", repository="doc_id", keep=("doc_id",))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *map(count, secrets.BASE_KINDS),
                        F.sha2(secrets.span_list(F.col("secrets"), secrets.BASE_KINDS), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"), live.alias("n_live"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word sequences."""
    return near.near_duplicates(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one, exactly or but for a few edits."""
    return lines.drop_repeated_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_dropped", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by what three quarters of the documents teach; the last quarter is held out."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), languages.tell_languages(F.col("text"), model).alias("told"))
            .select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics and whether it passes the fixed rules and the trees fitted on the labels."""
    docs = documents(spark, folder)
    trees = quality.fit_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    judged = docs.select("doc_id", quality.judge_quality(F.col("text"), trees).alias("v"))
    failed = quality.base_failed(F.col("v"))
    return judged.select("doc_id", "v.n_words", "v.word_chars", "v.n_symbols", "v.n_dup_lines", "v.n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("v.score") >= quality.LEAST_SCORE)).alias("kept"), "v.score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed: by the longest site rule, else by the word rules."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return urls.judge_urls(pages, SITE_RULES, keep=("page_id",))


def even_weights(sources: list) -> list[float]:
    """5, 2 and 1 in turn."""
    return [(5, 2, 1)[i % 3] for i in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 per cent of the corpus takes of each document, sources weighing 5, 2 and 1 in turn."""
    docs = documents(spark, folder)
    mix = mixing.plan_mix(docs, even_weights)
    drawn = mixing.draw(docs, mix).select("row.doc_id", F.col("row.source").alias("source"), "size", "taken")
    sources = F.broadcast(mix.sources.withColumnRenamed("source", "name"))
    return (drawn.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", "taken"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, each piece's ids given by their checksum."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(documents(spark, folder), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find passages of it in the corpus."""
    return search.search(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    dealt = sharding.shard_documents(documents(spark, folder), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
