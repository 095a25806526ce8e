"""Judging web addresses: host rules first, then a weighted vocabulary.

A rule names a host and the start of a path and fits the host's subdomains
too; of the rules that fit, the longest decides.  Addresses without a rule are
searched for unwanted terms with one Aho-Corasick pass.  A term counts only
between non-alphanumeric characters, so "class" holds no "ass".  One
strict term rejects an address, soft terms only when several different ones
meet.  The values of the query string are searched for strict terms only, since
soft ones such as "ref=x" say little there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote_plus

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that reject an address alone.
STRICT_TERMS = (
    "camgirls", "casino", "casinos", "escorts", "hentai", "jackpot", "milf", "nsfw", "payday-loans", "porn", "porno",
    "pornhub", "sexcam", "slots-online", "viagra", "warez", "xvideos", "xxx",
)
#: Terms that reject an address when two or more different ones occur.
SOFT_TERMS = (
    "ad", "ads", "adult", "banner", "bet", "bets", "betting", "bonus", "cam", "cams", "cheap", "click", "crack", "dating",
    "discount", "erotic", "escort", "farm", "free", "gambling", "girls", "hot", "keygen", "loan", "loans", "nude", "pharma",
    "pills", "pirate", "poker", "popup", "replica", "rich", "sex", "sexy", "slots", "spam", "torrent", "track", "tracker",
    "win", "x",
)


@dataclass(frozen=True)
class HostRule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlPolicy:
    """Rules and terms, held whole by every task: meant for curated lists, not for crawled ones."""

    rules: tuple[HostRule, ...] = ()
    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_hits: int = 2


_ADDRESS = re.compile(r"^.*?://([^/?#]*)([^?#]*)", re.DOTALL)
_QUERY = re.compile(r"://[^?#]*\?([^#]*)")
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for NULL."""
    found = _ADDRESS.match(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def query_values(url: str | None) -> str:
    """The decoded values of an address's query string, one a line; a part without ``=`` is a value."""
    found = _QUERY.search(url or "")
    return "\n".join(unquote_plus(part.split("=", 1)[-1]) for part in re.split("[&;]", found[1])) if found else ""


class UrlJudge:
    def __init__(self, policy: UrlPolicy):
        self.policy = policy
        self.by_host: dict[str, list[HostRule]] = {}
        for rule in sorted(policy.rules, key=lambda r: (-len(r.name), r.name)):
            self.by_host.setdefault(rule.host, []).append(rule)
        self.strict = frozenset(policy.strict)
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, policy.soft), (policy.soft_hits, policy.strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> HostRule | None:
        best = None
        parts = host.split(".")
        for start in range(len(parts)):
            for rule in self.by_host.get(".".join(parts[start:]), ()):
                if path.startswith(rule.path):
                    if best is None or len(rule.name) > len(best.name):
                        best = rule
                    break
        return best

    def hits(self, text: str) -> dict[str, int]:
        """The distinct terms in a text with their weights."""
        text = text.lower()
        found = {}
        for end, (term, weight) in self.terms.iter(text) if len(self.terms) else ():
            before, after = text[end - len(term) : end - len(term) + 1] if end >= len(term) else "", text[end + 1 : end + 2]
            if not before.isalnum() and not after.isalnum():
                found[term] = weight
        return found

    def judge(self, url: str | None) -> dict:
        host, path = split_url(url)
        rule = self.rule(host, path)
        hits = self.hits(host + path)
        if values := query_values(url):
            hits |= {term: weight for term, weight in self.hits(values).items() if term in self.strict}
        verdict = rule.verdict if rule else "block" if sum(hits.values()) >= self.policy.soft_hits else "allow"
        return {"host": host, "path": path, "rule": rule.name if rule else None, "verdict": verdict, "terms": sorted(hits)}


def judge_urls(pages: DataFrame, policy: UrlPolicy = UrlPolicy()) -> DataFrame:
    """``pages`` with host, path, rule (NULL without one), verdict (allow or block) and terms found in the address.

    NULL addresses and those without ``://`` have an empty host and path and are
    allowed.  Columns of ``pages`` named like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "terms")
    judges: list[UrlJudge] = []

    def judge(urls: pa.Array) -> pa.Array:
        if not judges:
            judges.append(UrlJudge(policy))
        text = pa.string()
        kind = pa.struct([("host", text), ("path", text), ("rule", text), ("verdict", text), ("terms", pa.list_(text))])
        return pa.array([judges[0].judge(u) for u in urls.to_pylist()], kind)

    of = F.arrow_udf(judge, "host string, path string, rule string, verdict string, terms array<string>")
    kept = [c for c in pages.columns if c not in new]
    return pages.select(*kept, of(F.col("url")).alias("_judged")).select(*kept, *[F.col(f"_judged.{c}") for c in new])


#: Top-level domains and language sections to take or leave, whatever the address says.
CRAWL_RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)


def page_verdicts(pages: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and terms of every page under ``CRAWL_RULES``."""
    return judge_urls(pages.select("page_id", "url"), UrlPolicy(rules=CRAWL_RULES)).drop("url")
