"""Corpus jobs over stored documents and pages, against plain statements of their columns."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import cycle

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in queries.documents(spark, folder).collect()}


def test_secret_spans(spark, folder, docs):
    kinds = {
        "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
        "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
        "hex": (re.compile(r"([0-9a-f]+)"), 24),
    }
    rows = queries.secret_scan(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in pattern.finditer(docs[r.doc_id].text or "") if len(m[1]) >= least]
        spans = [s for *_, s in sorted(found)]
        assert r.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in spans) for k in kinds)
        assert set(spans) <= set(r.spans.split(",")) | {""}


def test_text_statistics(spark, folder, docs):
    rows = queries.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        text = docs[r.doc_id].text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_site_rules_of_pages(spark, folder):
    pages = {r.page_id: r.url for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).select("page_id", "url").collect()}
    rows = queries.page_verdicts(spark, folder).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        _, found, rest = (pages[r.page_id] or "").partition("://")
        rest = re.split("[?#]", rest)[0] if found else ""
        host, slash, path = rest.partition("/")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = []
        for rule in queries.SITE_RULES:
            site, _, start = rule.partition("/")
            if f".{host}".endswith(f".{site}") and (slash + path).startswith(f"/{start}" if start else ""):
                fits.append(rule)
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, slash + path, rule)
        assert r.verdict == queries.SITE_RULES[rule] if rule else r.verdict in ("allow", "block")


def test_languages_of_held_out_documents(spark, folder, docs):
    rows = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in docs}
    known = {d.lang for d in docs.values()} | {"und"}
    assert all(r.lang_pred in known and 0 <= r.score <= 1 for r in rows)
    asked = [r for r in rows if r.held_out and r.lang_pred != "und" and docs[r.doc_id].lang]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in asked) >= 0.8 * len(asked)


def test_mix_of_sources(spark, folder, docs):
    rows = queries.source_mix(spark, folder).collect()
    size = {i: len(WORD.findall(d.text or "")) for i, d in docs.items()}
    assert {r.doc_id: r.size for r in rows} == size
    sizes = Counter()
    for i, d in docs.items():
        sizes[d.source] += size[i]
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle([5, 2, 1])))
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while full := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]}:
        target |= {s: 2.0 * sizes[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    taken = defaultdict(int)
    for r in rows:
        source = docs[r.doc_id].source
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source]) and 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(rows) == sorted(queries.source_mix(spark, folder).collect())


def test_pieces_of_packed_documents(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == sorted(docs)
    for i, own in pieces.items():
        ids = np.array([*tokenizer.encode(docs[i].text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048


def test_shards_of_documents(spark, folder, docs):
    rows = queries.document_shards(spark, folder).collect()
    texts = {i: (d.text or "").encode() for i, d in docs.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
