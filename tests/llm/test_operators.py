"""The corpus operators on small made-up rows, against plain versions of the same rules."""

import hashlib
import os
import random
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.llm import boosting, components, fingerprints, languages, licenses, lines, mixing, near_duplicates as near, packing, quality, secrets, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row string"
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and further columns whose names clash."""
    rows = [(None, None, None, None, "x", "y"), (1, None, "en", "a", None, None), (2, "", "en", None, "x", "y"), (3, " \n\t ", None, "a", "x", "y"),
            (4, prose(3000, 1), "en", "a", "x", "y"), (5, prose(80, 2), "en", "b", "x", "y"), (5, prose(80, 2), "en", "b", "x", "y"),
            (None, prose(80, 2), "en", "b", "x", "y"), (6, "one", "en", "b", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_odd_rows_and_empty_tables(spark, odd_docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert secrets.scan_secrets(docs, owner="source", repository="doc_id", keep=("doc_id",)).count() == n
        assert near.near_duplicates(docs).count() == n
        assert lines.drop_repeated_lines(docs).count() == n
        assert fingerprints.fingerprint_texts(docs, ("doc_id",), ("text",)).count() == docs.select("doc_id", "text").distinct().count()
        model = languages.learn_languages(docs)
        assert docs.select(languages.tell_languages(F.col("text"), model).alias("t")).where("t.lang IS NOT NULL").count() == n
        labels = docs.select("doc_id", F.lit(1).alias("quality"))
        assert quality.filter_quality(docs, quality.fit_quality(docs, labels)).columns == docs.columns
        assert urls.judge_urls(docs, {}, url="text").count() == n
        assert mixing.draw(docs, mixing.plan_mix(docs, lambda s: [1] * len(s))).count() == n
        assert licenses.scan_licenses(docs, path="source").count() == n
        tokens = packing.pack(docs, tokenizer).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        assert tokens >= n and (tokens > 0) == (n > 0)


def test_secrets_of_many_owners_are_not_live(spark):
    # Made-up credentials.
    shared, own = "password = hunter2hunter2", "api_key: 'Zx9Kq27LmNp4Rt6Vw8Yb'"
    docs = spark.createDataFrame([(i, f"é {shared}" + (f"\n{own}" if i == 4 else ""), f"o{i}") for i in range(5)], "doc_id long, text string, owner string")
    found = {r.doc_id: [(s.kind, s.start, s.live, s.owners) for s in r.secrets]
             for r in secrets.scan_secrets(docs, repository="doc_id", keep=("doc_id",)).collect()}
    assert found[0] == [("assign", 2, False, 5)]
    assert found[4] == [("assign", 2, False, 5), ("assign", 28, True, 1)]


def test_stand_ins_and_widely_copied_secrets_are_not_live(spark):
    # Made-up credentials: one owner copies the first to many repositories; the others stay in one.
    texts = ["token = Zx9Kq27LmNp4"] * 30 + ["token=example", "password: xxxxxxxx", "secret=your_key_here", "api_key=Rt6Vw8YbQe31"]
    docs = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], "doc_id long, text string, owner string")
    live = {r.doc_id for r in secrets.scan_secrets(docs, repository="doc_id", keep=("doc_id",)).collect() if any(s.live for s in r.secrets)}
    assert live == {33}


def test_failing_matches_use_up_their_text():
    assert secrets.find_secrets("token=abc token=abcdef") == [("assign", 10, 22, hashlib.blake2b(b"abcdef", digest_size=16).hexdigest())]
    assert [s[:3] for s in secrets.find_secrets("x" + "0a" * 12)] == [("hex", 1, 25)]


def test_near_duplicates_against_all_pairs(spark):
    texts, r = {}, random.Random(5)
    for i in range(60):
        base = prose(120, i % 6).split()
        for _ in range(r.randint(0, 5)):
            base[r.randrange(len(base))] = f"new{r.randrange(10**6)}"
        texts[i] = " ".join(base).upper() if i % 7 == 0 else "  ".join(base)
    words = {i: t.lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in words.items()}
    least = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    least[i] = min(least[i], least[j])
    got = near.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == least
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, None])
def test_lines_against_all_pairs(spark, edits):
    r, rows = random.Random(edits or 3), []
    for i in range(40):
        own = []
        for k in range(4):
            kind = r.randrange(12)
            line = list(prose(6 if edits else 4 + kind, kind))
            for _ in range(r.randint(0, 3 if edits else 5)):
                at = r.randrange(len(line))
                line[at:at + r.randint(0, 1)] = r.choice(["", "x", "y"])
            own.append("".join(line))
        rows.append((i, "\n".join([*own, "end"])))
    def near(a: str, b: str) -> bool:
        return distance(a, b) <= (edits or max(1, min(lines.MOST_EDITS, min(len(a), len(b)) // 20)))

    seen, want = [], {}
    for i, text in rows:
        left = []
        for line in text.split("\n"):
            if len(line) >= 20 and any(near(line, s) for s in seen):
                seen.append(line)
                continue
            left.append(line)
            seen += [line] if len(line) >= 20 else []
        want[i] = "\n".join(left)
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), edits=edits).collect()
    assert {r.doc_id: r.text for r in got} == want


def test_a_changed_year_still_repeats(spark):
    docs = spark.createDataFrame([(1, "Copyright 2019 by the authors of this page, all rights reserved."), (2, "Copyright 2020 by the authors of this page, all rights reserved.\nNew.")], "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in lines.drop_repeated_lines(docs).collect()} == {1: 0, 2: 1}


def test_copies_stay_whole(spark):
    docs = spark.createDataFrame([(1, f"{prose(9, 1)}\n{prose(9, 2)}"), (2, f"{prose(9, 1)}\n{prose(9, 2)}"), (3, f"{prose(9, 1)}\n{prose(9, 3)}\n{prose(9, 4)}")], "doc_id long, text string")
    groups = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.when(F.col("doc_id") == 2, 1).otherwise(F.col("doc_id")).alias("component_id"))
    got = {r.doc_id: r.n_dropped for r in lines.drop_repeated_lines(docs, groups=groups).collect()}
    assert got == {1: 0, 2: 0, 3: 1}


def test_fingerprints_estimate_weighted_jaccard(spark):
    rows = [(i, prose(200, i), prose(200, i)[: 40 * i] + prose(150, 99)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    got = (fingerprints.fingerprint_texts(docs, ("doc_id", "a", "b"), ("a", "b"))
           .withColumn("near", fingerprints.likeness(F.col("a_fingerprint"), F.col("b_fingerprint"))).collect())
    errors = []
    for r in got:
        a, b = r.a.split(), r.b.split()
        both = set(a) | set(b)
        errors.append(r.near - sum(min(a.count(w), b.count(w)) for w in both) / sum(max(a.count(w), b.count(w)) for w in both))
    assert abs(np.mean(errors)) < 0.05 and max(map(abs, errors)) < 0.3


def test_languages_of_a_mixed_text(spark):
    langs = {"aa": "abcde", "bb": "fghij", "ru": "абвгд"}
    r = random.Random(1)

    def text(lang: str, n: int) -> str:
        return " ".join("".join(r.choice(langs[lang]) for _ in range(5)) for _ in range(n))

    model = languages.learn_languages(spark.createDataFrame([(text(x, 60), x) for x in langs for _ in range(4)], "text string, lang string"))
    mixed = f"{text('aa', 20)} {text('ru', 3)} {text('bb', 9)}"
    got = spark.createDataFrame([(mixed,), ("1 2 3",), (None,)], "text string").select(languages.tell_languages(F.col("text"), model).alias("t")).select("t.*").collect()
    assert got[0].lang == "aa" and [s.split(":")[0] for s in got[0].spans] == ["aa", "ru", "bb"]
    assert [(g.lang, g.score) for g in got[1:]] == [("und", 0.0)] * 2


def test_long_texts_are_told_in_pieces(spark, monkeypatch):
    docs = spark.createDataFrame([("abc deca bead " * 30, "aa"), ("fgh jigh hifj " * 30, "bb")], "text string, lang string")
    model = languages.learn_languages(docs)
    text = "dead cab " * 20 + "fig hij " * 40 + "1 " * 70
    texts = pd.Series([text, "cab", None, "", "12"])
    whole = languages.tell_texts(texts, model, 12.0)
    monkeypatch.setattr(languages, "BLOCK", 64)
    assert languages.tell_texts(texts, model, 12.0).equals(whole)
    assert whole["lang"].tolist() == ["bb", "aa", "und", "und", "und"] and whole["spans"][0] == ["aa:0:179", "bb:180:499"]
    for odd in (text, "", "x" * 200, "1" * 64):
        pieces = list(languages.cut_text(odd))
        assert "".join(p for _, p in pieces) == odd and all(odd.startswith(p, at) and len(p) <= 64 for at, p in pieces)


def test_best_path_against_all_labels():
    scores = np.random.default_rng(2).normal(size=(11, 2)) * 3
    doc = np.array([0] * 7 + [2] * 4)
    got = languages.best_path(scores, doc, 3, 2.0)
    for d in (0, 2):
        own = scores[doc == d]

        def worth(label) -> float:
            return own[np.arange(len(own)), label].sum() - 2.0 * np.count_nonzero(np.diff(label))

        every = [np.array([k >> i & 1 for i in range(len(own))]) for k in range(1 << len(own))]
        assert worth(got[doc == d]) == pytest.approx(max(map(worth, every)))


def test_text_counts():
    text = "a b c a b c a\nx # 1\nx # 1\n\n"
    assert quality.count_text(text)[:5] == (13, 13, 2, 1, 13)
    assert quality.count_text(None) == (0,) * len(quality.COUNTS)


def test_trees_learn_and_stay_monotonic():
    g = np.random.default_rng(0)
    x = g.random((2000, 3))
    y = (x[:, 0] + 0.3 * g.random(2000) > 0.6).astype(float)
    trees = boosting.fit(x[:1500], y[:1500], (1, -1, 0))
    assert ((trees.score(x[1500:]) > 0.5) == (y[1500:] > 0)).mean() > 0.85
    grid = np.tile(g.random(3), (50, 1))
    for feature, way in ((0, 1), (1, -1)):
        line = grid.copy()
        line[:, feature] = np.linspace(0, 1, 50)
        assert (way * np.diff(trees.score(line)) >= -1e-12).all()


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    cases = {"https://A.Example.ORG/es/7?x": ("a.example.org", "/es/7", "example.org/es/", "block"), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
             "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/", "allow"), "http://example.org": ("example.org", "", None, "allow"),
             "http://free-bets.example.com/": ("free-bets.example.com", "/", None, "block"), "freebets": ("", "", None, "allow"), None: ("", "", None, "allow")}
    frame = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(frame, rules, keep=("url",)).collect()}
    assert got == cases


def test_rules_of_a_table_equal_a_run_of_every_rule(spark):
    pick = random.Random(3)
    pieces = ["ads", "shop", "a1", "cdn", ".", "/", "-", "?", "=", "com", "É"]
    patterns = {pick.choice(["", "", "|", "||", "|http://"]) + "".join(pick.choice([*pieces, "*", "^"]) for _ in range(pick.randint(1, 5))) + pick.choice(["", "", "|"])
                for _ in range(150)} | {"||shop.com^", "*", "|", "^"} - {"*", "|", "^"}
    table = [(p, pick.choice(["block", "block", "allow", None])) for p in sorted(patterns)]
    rules = urls.read_rules(spark.createDataFrame(table + table[:9] + [(None, "block"), ("", "allow")], "pattern string, verdict string"))
    assert len(rules) == len(table)
    addresses = ["http://" + "".join(pick.choice([*pieces, "ADS", "Shop"]) for _ in range(pick.randint(1, 9))) for _ in range(300)] + [None, "", "shop.com"]
    for some in (rules, rules[::9]):
        want = []
        for url in addresses:
            fits = sorted((r.verdict, r.words) for r in some if r.pattern.match((url or "").translate({c: c + 32 for c in range(65, 91)})))
            want.append((url, *(fits[0] if fits else ("allow", None))))
        frame = spark.createDataFrame([(u,) for u in addresses], "url string")
        assert [(r.url, r.verdict, r.matched) for r in urls.judge_urls(frame, {}, some, keep=("url",)).collect()] == want


@pytest.mark.parametrize("pattern, fits, others", [
    ("||shop.com^", ["https://shop.com", "http://www.SHOP.com/x", "http://shop.com:80/"], ["http://myshop.com/", "http://shop.community/", "http://x.org/?u=http://shop.com/"]),
    ("|http://a.org/*.gif|", ["http://a.org/x/y.gif"], ["https://a.org/x.gif", "http://a.org/x.gif?1"]),
    ("/ad*er^", ["http://x.org/adserver/", "http://x.org/ad-banner"], ["http://x.org/adverts"]),
])
def test_patterns_of_rules(pattern, fits, others):
    rule = urls.PatternRule(pattern)
    assert all(rule.pattern.match(u.lower()) for u in fits) and not any(rule.pattern.match(u.lower()) for u in others)


def test_flow_moves_what_others_took():
    # The shared pattern must go to b, as a can be served from its own documents.
    assert mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}) == {("a",): 10, ("a", "b"): 10}
    assert mixing.route({("a",): 10}, {"a": 50}) == {("a",): 20}
    assert mixing.target_sizes({"a": 10, "b": 100}, {"a": 5, "b": 1}, 165) == {"a": 20.0, "b": 145.0}


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, prose(1 + i % 50, i), ["a", "b", None][i % 3]) for i in range(300)], "doc_id long, text string, source string")
    mix = mixing.plan_mix(docs, lambda names: [5, 2, 1][: len(names)])
    target = {r.source: r.target for r in mix.sources.collect()}
    drawn = mixing.draw(docs, mix).select("row.source", "size", "taken").collect()
    assert all(0 <= r.taken <= 2 * r.size for r in drawn)
    for source, t in target.items():
        assert abs(sum(r.taken for r in drawn if r.source == source) - t) <= 1
    copies = mixing.mixed_documents(docs, mix)
    assert copies.columns == docs.columns and copies.count() == sum(-(-r.taken // r.size) for r in drawn if r.size)


def test_licenses_come_from_the_nearest_directory(spark):
    files = [("r/LICENSE", "Released under the MIT License."), ("r/a/x.txt", "words"), ("r/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
             ("r/b/c/y.txt", None), ("r/b/z.txt", "w\nLicensed under CC BY-NC 4.0."), ("s/q.txt", "no licence at all"), (None, "x")]
    got = {r.path: (r.license, r.declared_in) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"r/LICENSE": ("MIT", "r/LICENSE"), "r/a/x.txt": ("MIT", "r"), "r/b/LICENSE": ("Apache-2.0", "r/b/LICENSE"),
                   "r/b/c/y.txt": ("Apache-2.0", "r/b"), "r/b/z.txt": ("CC-BY-NC-4.0", "r/b/z.txt"), "s/q.txt": (None, None), None: (None, None)}


def test_headers_and_full_texts_declare_licenses(spark):
    full = licenses.all_templates()
    files = [(f"{name}/LICENSE", f"Copyright (c) 2021 Some Author\n\n{full[name][-1]}", name) for name in licenses.FULL_TEXTS]
    for name, header in licenses.HEADERS.items():
        words = header.split()
        rows = [" ".join(words[i:i + 10]) for i in range(0, len(words), 10)]
        files.append((f"src/{name}.py", "\n".join(["# Copyright 2021 Some Author", "#", *(f"# {r}" for r in rows), "", "x = 1", prose(200, 5)]), name))
    files.append(("MIT/a/b.txt", "words", "MIT"))
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string, name string")).collect()}
    assert got == {path: name for path, _, name in files}


def test_comments_never_closed_take_linear_time():
    notice = "Released under the MIT License."
    assert list(licenses.comments(f"a /* {notice} */ b\n<!-- c\nd --> /* e\n  # f\n# g\nh")) == [f"/* {notice} */", "<!-- c\nd -->", "  # f\n# g\n"]
    start = time.process_time()
    for sign in ("/*", "<!--", "\n", "\n#", " "):
        assert notice in licenses.passages(f"{notice}\n" + sign * 500_000)
    assert time.process_time() - start < 20


def test_hilbert_neighbours_touch():
    points = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {i: prose(r, i) + " Ünï \n\n 12,5's <|endoftext|>" for i, r in enumerate([0, 5, 900, 3000, 40, 700])} | {9: None}
    pieces = packing.pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, length=256, part_chars=5000).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        total = sum(p.length for p in own)
        assert total <= 256 and total & (total - 1) == 0
