"""Stages of the corpus pipeline on small made-up documents."""

import os

import corpus_pipeline

from tests.llm.test_operators import prose
from tidemark.llm import copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in texts], SCHEMA)


def test_copies_with_boilerplate_leave_one_document(spark):
    notes = [prose(8, 900 + i) for i in range(6)]
    own = [prose(40, i) for i in range(5)]
    page = [*notes[:4], *own]
    near = [*page[:-1], page[-1] + " more words"]
    texts = [(i, f"{prose(60, 50 + i)}\n{note}") for i, note in enumerate(notes)]
    texts += [(10, "\n".join(page)), (11, "\n".join(page)), (12, "\n".join(near))]
    cleaned = corpus_pipeline.drop_repeated_lines(spark, documents(spark, texts), "").checkpoint()
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got[10] == got[11] == "\n".join(own)
    left = corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()
    assert sorted(r.doc_id for r in left) == [0, 1, 2, 3, 4, 5, 10]


def test_short_pages_of_boilerplate_lose_it(spark):
    notes = [prose(8, 900 + i) for i in range(2)]
    texts = [(i, f"{prose(60, 50 + i)}\n{note}") for i, note in enumerate(notes)]
    texts += [(2, "\n".join([*notes, prose(12, 99)]))]
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, documents(spark, texts), "").collect()}
    assert got == {**dict(texts), 2: prose(12, 99)}


def test_documents_over_four_fifths_alike_leave_one(spark):
    words = prose(104, 7).split()
    texts = [(1, " ".join(words)), (2, " ".join([*words[:50], "other", *words[51:], *prose(13, 8).split()]))]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "").collect()
    assert [r.doc_id for r in left] == [1]


def test_rows_without_id_and_repeated_rows(spark):
    one, other, third = (prose(60, i) for i in (1, 2, 3))
    texts = [(None, one), (None, one), (None, other), (5, third), (5, third), (6, third), (7, None), (8, ""), (None, third), (None, None), (None, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "").collect()
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == sorted([(None, one), (None, other), (5, third), (7, None), (8, ""), (None, None)], key=str)


def test_groups_of_copies_take_edited_ones_and_leave_others(spark):
    words = [prose(200, i).split() for i in range(6)]
    texts = [" ".join(w) for w in words]
    texts += [" ".join(words[0]).upper(), " ".join([*words[1][:90], "new", *words[1][91:]]), "one two", "one  two", "", None, "one three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    got = {r.node: r.component for r in copies.groups_of_copies(docs).collect()}
    assert got == {0: 0, 6: 0, 1: 1, 7: 1, 8: 8, 9: 8}
    assert copies.groups_of_copies(docs.limit(0)).count() == 0


def test_stages_keep_further_columns_and_clashing_names(spark):
    from pyspark.sql import functions as F
    rows = [(i, prose(60 + i % 5, i), "en", "ab"[i % 2], i) for i in range(40)] + [(None, None, None, None, None), (7, "", "en", "a", 0), (50, prose(20_000, 9), "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("n_lines", "n_dropped", "doc", "row", "node", "size", "taken", "kept"):
        docs = docs.withColumn(name, F.lit("own"))
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, "").select("*")
            assert out.columns == docs.columns
            assert all(r.doc == r.n_lines == r.size == "own" for r in out.collect())
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() >= len(rows)
