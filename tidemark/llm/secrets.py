"""Secrets in texts, told apart by who holds them.

A credential copied from a tutorial turns up with many owners; a live one stays
with its owner.  Each text is scanned once for candidates; their hashes are then
counted over the whole corpus by distinct repository and owner.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.sources.staging import staged

#: Kinds in their order of listing: pattern, group that holds the secret, least length of that group.
KINDS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "private": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "opaque": (r"[A-Za-z0-9+/_=-]+", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")
#: Bits per character that a random-looking string has at least.
LEAST_ENTROPY = 3.5

#: Words that stand in for a secret in examples and templates.
STAND_INS = ("example", "sample", "placeholder", "changeme", "change_me", "change-me", "dummy", "your_", "your-", "yourtoken", "yourpass",
             "insert", "redacted", "todo", "123456", "abcdef", "qwerty", "xxxx", "password", "secret")

FOUND = "kind array<string>, start array<int>, end array<int>, digest array<string>, stand_in array<boolean>"


def _compiled() -> dict:
    # ``hex`` and ``opaque`` match whole runs, so the least length may stand in the
    # pattern: shorter runs fail either way, and most of a text is short runs.
    faster = {"hex": r"(?<![0-9a-f])[0-9a-f]{24,}", "opaque": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"}
    flags = {"assign": re.ASCII | re.IGNORECASE}
    return {k: (re.compile(faster.get(k, p), flags.get(k, re.ASCII)), group, least) for k, (p, group, least) in KINDS.items()}


def looks_random(value: str) -> bool:
    """Whether a string mixes digits, small and capital letters and has a high entropy."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= LEAST_ENTROPY


def is_stand_in(value: str) -> bool:
    """Whether a value only shows where a secret goes: it has a word for that, or hardly any different characters."""
    small = value.lower()
    return len(set(small)) <= 3 or any(word in small for word in STAND_INS)


def find_secrets(text: str | None, patterns: dict | None = None) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, hash of the secret) of each candidate, by start, then in the order of KINDS."""
    return [c[:4] for c in _candidates(text, patterns)]


def _candidates(text: str | None, patterns: dict | None = None) -> list[tuple[str, int, int, str, bool]]:
    """The same, and whether each is a stand-in."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate((patterns or _compiled()).items()):
        base = list(found) if kind == "opaque" else ()
        for m in pattern.finditer(text or ""):
            value = m[group]
            if len(value) < least:
                continue
            if kind == "opaque" and (not looks_random(value) or any(s < m.end() and m.start() < e for s, _, e, *_ in base)):
                continue
            digest = hashlib.blake2b(value.encode(), digest_size=16).hexdigest()
            found.append((m.start(), order, m.end(), kind, digest, is_stand_in(value)))
    return [(kind, start, end, digest, stand_in) for start, _, end, kind, digest, stand_in in sorted(found)]


def _found(texts: pd.Series) -> pd.DataFrame:
    patterns = _compiled()
    rows = [list(zip(*_candidates(t, patterns))) or [[]] * 5 for t in texts]
    return pd.DataFrame([list(map(list, r)) for r in rows], columns=["kind", "start", "end", "digest", "stand_in"])


def scan_secrets(docs: DataFrame, text: str = "text", owner: str = "owner", repository: str = "repository",
                 keep: tuple[str, ...] = (), max_owners: int = 2, max_repositories: int = 20) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep`` and ``secrets``.

    ``secrets`` is an array of structs by start: kind, start, end (code points, end
    exclusive), owners and repositories that hold the same secret anywhere in the
    corpus, and ``live``: whether at most ``max_owners`` owners hold it, in at most ``max_repositories``
    repositories, and it is no stand-in such as ``token=example``.  The kind ``opaque`` (any random-looking
    string) is too loose to stand alone, so only those of few owners are listed.  A null text has no secrets; all null owners count as one owner,
    and so do null repositories.  Repeated rows are each returned.
    """
    rows = staged(docs.select(*keep, F.col(owner).cast("string").alias("_owner"), F.col(repository).cast("string").alias("_repository"),
                              F.monotonically_increasing_id().alias("_row"), F.pandas_udf(_found, FOUND)(text).alias("_found")))
    spans = F.arrays_zip("_found.kind", "_found.start", "_found.end", "_found.digest", "_found.stand_in")
    each = rows.select("_row", F.coalesce("_owner", F.lit("")).alias("owner"), F.coalesce("_repository", F.lit("")).alias("repository"),
                       F.explode(spans).alias("s")).select("_row", "owner", "repository", "s.*")
    # Three steps, each combined before its shuffle: a secret in a third of all documents stays a few rows per task.
    held = (each.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("digest", "owner").agg(F.count("*").alias("n"))
            .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    few = F.col("owners") <= max_owners
    judged = (each.join(held, "digest").withColumn("live", few & (F.col("repositories") <= max_repositories) & ~F.col("stand_in"))
              .where((F.col("kind") != "opaque") | few))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind", "owners", "repositories", "live")
    listed = judged.groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    none = F.from_json(F.lit("[]"), listed.schema["secrets"].dataType)
    return rows.join(listed, "_row", "left").select(*keep, F.coalesce("secrets", none).alias("secrets"))


def span_list(secrets: Column, kinds: tuple[str, ...] = tuple(KINDS)) -> Column:
    """The spans of these kinds as text: ``kind:start:end``, comma-joined."""
    wanted = F.filter(secrets, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
