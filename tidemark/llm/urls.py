"""Allow and block rules for web addresses, looked up by their rarest token.

Most addresses share no rare token with any rule.  Each rule is therefore filed
under the one of its literal tokens that is rarest among the addresses at hand;
an address fetches the rules filed under its own tokens, and only those run
their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

TOKEN = "[a-z0-9]+"
PARTS = "host string, path string, rule string, verdict string, matched string"


@dataclass(frozen=True)
class SiteRule:
    """``place`` is ``host/path``: it fits the host and its subdomains where the path starts so."""

    place: str
    verdict: str

    @cached_property
    def tokens(self) -> list[str]:
        host, _, path = self.place.partition("/")
        # The last token of a path prefix may go on in the address, so it can't be looked up.
        return re.findall(TOKEN, host) + [t for t in re.findall(f"(?<![A-Za-z0-9])({TOKEN})[^A-Za-z0-9]", path)]

    @cached_property
    def pattern(self) -> re.Pattern:
        host, _, path = self.place.partition("/")
        return re.compile(rf"(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", re.DOTALL)


@dataclass(frozen=True)
class WordRule:
    """``words``, each parted by one separator, stand anywhere in the address, in either case."""

    words: str
    verdict: str = "block"

    @cached_property
    def tokens(self) -> list[str]:
        return re.findall(TOKEN, self.words)

    @cached_property
    def pattern(self) -> re.Pattern:
        return re.compile(r"(?s:.*)(?<![a-z0-9])" + r"[-_.+]".join(map(re.escape, self.tokens)) + "(?![a-z0-9])")


@dataclass(frozen=True)
class PatternRule:
    """A pattern as filter lists write them, in either case, anywhere in the address.

    ``*`` stands for any text and ``^`` for a separator or the end.  ``|`` at either end ties the
    pattern to that end of the address, ``||`` at the start to the host or a parent domain of it.
    """

    words: str
    verdict: str = "block"

    @cached_property
    def _parts(self) -> tuple[str, str, str]:
        """The anchor at the start, what lies between, and the anchor at the end."""
        m = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", _lower(self.words), re.DOTALL)
        return m[1], m[2], m[3]

    @cached_property
    def tokens(self) -> list[str]:
        start, body, end = self._parts
        # A token that touches ``*`` or an open end may go on in the address, so it can't be looked up.
        left, right = ("|" if start else "*"), ("|" if end else "*")
        return re.findall(f"(?<=[^a-z0-9*])({TOKEN})(?=[^a-z0-9*])", left + body + right)

    @cached_property
    def pattern(self) -> re.Pattern:
        start, body, end = self._parts
        signs = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|\Z)"}
        before = {"": ".*", "|": "", "||": r"[^:/?#]*://(?:[^/?#]*\.)?"}[start]
        return re.compile(before + "".join(signs.get(c) or re.escape(c) for c in body) + (r"\Z" if end else ""), re.DOTALL)


def read_rules(table: DataFrame, most: int = 1_000_000) -> tuple[PatternRule, ...]:
    """The rules of a table with the columns ``pattern`` and ``verdict`` (``block`` or ``allow``), each once.

    Every task holds all rules, so a table of more than ``most`` is refused.  Rows without a pattern are left out; a null verdict blocks.
    """
    rows = table.where("pattern != ''").select("pattern", F.coalesce("verdict", F.lit("block"))).distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"more than {most} rules")
    if wrong := next((v for _, v in rows if v not in ("allow", "block")), None):
        raise ValueError(f"a verdict is 'allow' or 'block', not {wrong!r}")
    return tuple(PatternRule(*r) for r in sorted(rows))


#: Betting, pill and adult offers, download traps and advertising hosts.
WORD_RULES = tuple(map(WordRule, (
    "free-bets", "sports-bets", "online-casino", "casino-bonus", "poker-online", "slot-machines",
    "cheap-pills", "buy-viagra", "buy-cialis", "online-pharmacy", "diet-pills",
    "adult-videos", "free-porn", "live-sex", "sex-cams", "xxx-videos",
    "payday-loans", "quick-loans", "replica-watches", "essay-writing-service",
    "warez", "keygen", "free-cracks", "torrent-download", "doubleclick", "ad-server",
))) + tuple(map(PatternRule, ("||ads.", "||adserver.", "||banners.", ".exe|", ".apk|", ".torrent|")))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    before, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    m = re.match(r"([^/?#]*)([^?#]*)", rest)
    return re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text)


def url_tokens(url: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(f"({TOKEN})"), F.lit(1)))


def rule_index(urls: DataFrame, url: str, rules: tuple) -> dict[str, list]:
    """Rules by their token that the fewest addresses have; as large as the rules, whatever the number of addresses."""
    literals = sorted({t for r in rules for t in r.tokens})
    counted = (urls.select(F.explode(url_tokens(F.col(url))).alias("token")).where(F.col("token").isin(literals))
               .groupBy("token").count().collect())
    often = defaultdict(int, {r["token"]: r["count"] for r in counted})
    index = defaultdict(list)
    for r in rules:
        # The few rules without a whole token are filed under none, and run on every address.
        index[min(r.tokens, key=lambda t: (often[t], t), default="")].append(r)
    return dict(index)


def judge_url(url: str | None, index: dict[str, list]) -> tuple[str, str, str | None, str, str | None]:
    """(host, path, site rule, verdict, word rule) of one address."""
    host, path = split_url(url)
    fetched = [r for t in {"", *re.findall(TOKEN, _lower(url or ""))} for r in index.get(t, ())]
    site = max((r for r in fetched if isinstance(r, SiteRule) and r.pattern.match(host + path)),
               key=lambda r: (len(r.place), r.verdict, r.place), default=None)
    word = min((r for r in fetched if not isinstance(r, SiteRule) and r.pattern.match(_lower(url or ""))), key=lambda r: (r.verdict, r.words), default=None)
    verdict = site.verdict if site else word.verdict if word else "allow"
    return host, path, site and site.place, verdict, word and word.words


def judge_urls(urls: DataFrame, site_rules: dict[str, str], word_rules: tuple[WordRule | PatternRule, ...] = WORD_RULES,
               url: str = "url", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``urls``: the columns ``keep``, then host, path, rule, verdict and matched.

    ``site_rules`` maps places such as ``example.org/news/`` to ``allow`` or ``block``;
    the longest that fits decides (``rule``), then ``block`` before ``allow``.  Where none
    fits, the rule among ``word_rules`` that matches does (``matched``), an allowing one before
    others; any other address is allowed.  ``read_rules`` takes such rules from a table.  Null addresses have an empty host and path and are allowed.
    """
    index = rule_index(urls, url, tuple(SiteRule(p, v) for p, v in site_rules.items()) + tuple(word_rules))

    @F.pandas_udf(PARTS)
    def judged(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge_url(u, index) for u in batch], columns=["host", "path", "rule", "verdict", "matched"])

    return urls.select(*keep, judged(F.col(url)).alias("_judged")).select(*keep, "_judged.*")
