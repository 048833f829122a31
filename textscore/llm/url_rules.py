"""URL filtering with many pattern rules.

Every rule names literal tokens that each URL it fits must contain.  Rules are
indexed by the rarest of them, counted over the URLs at hand; a URL's own
tokens fetch the candidate rules, and only their regular expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKENS = re.compile(r"[0-9a-z]+")
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs whose host and path (joined) match `pattern`.

    `tokens` are runs of ASCII letters and digits, in lower case, that every
    matching URL contains.  Of the rules that fit, the largest `weight` wins,
    then the first by name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host, its subdomains and the paths that start with `path`; longer rules win."""
    tokens = {*_TOKENS.findall(host.translate(_LOWER))}
    # The last token of a path prefix may go on in the URL, so it is no whole token there.
    tokens |= {*re.findall(r"[0-9a-z]+(?=[^0-9a-z])", path.translate(_LOWER))}
    pattern = rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return UrlRule(host + path, verdict, pattern, tuple(sorted(tokens)), 1_000 + len(host + path))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for URLs with `word` as a whole token of host or path; any site rule outweighs it."""
    return UrlRule(word, verdict, rf"(?is:.*(?<![0-9a-z]){re.escape(word)}(?![0-9a-z]))", (word,), len(word))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or without `://`."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def token_frequencies(urls: DataFrame, rules: list[UrlRule]) -> dict[str, int]:
    """How many of the urls contain each token of the rules; at most one number per token."""
    wanted = {t for rule in rules for t in rule.tokens}

    def count(batches):
        counts = dict.fromkeys(wanted, 0)
        for batch in batches:
            for url in batch.column("url").to_pylist():
                for token in wanted.intersection(_TOKENS.findall("".join(split_url(url)).translate(_LOWER))):
                    counts[token] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    counted = urls.select("url").mapInArrow(count, "token string, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    return {r["token"]: r["n"] for r in counted.collect()}


class RuleIndex:
    """Rules by their rarest token."""

    def __init__(self, rules: list[UrlRule], frequencies: dict[str, int]):
        self._by_token: dict[str, list[tuple[UrlRule, re.Pattern]]] = {}
        for rule in sorted(rules, key=lambda r: (-r.weight, r.name)):
            if not rule.tokens:
                raise ValueError(f"rule {rule.name} has no literal token to index it by")
            rarest = min(rule.tokens, key=lambda t: (frequencies.get(t, 0), t))
            self._by_token.setdefault(rarest, []).append((rule, re.compile(rule.pattern)))

    def decide(self, host: str, path: str) -> UrlRule | None:
        """The winning rule for one URL, if any fits."""
        place, best = host + path, None
        for token in {*_TOKENS.findall(place.translate(_LOWER))}:
            for rule, pattern in self._by_token.get(token, ()):
                if best and (-rule.weight, rule.name) >= (-best.weight, best.name):
                    break
                if pattern.match(place):
                    best = rule
                    break
        return best


def filter_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict to every row.

    A null or malformed url has an empty host and path and gets `default`.
    Columns of the input pass through, except that added ones replace columns
    of the same name.  Repeated rows are judged alike.
    """
    frequencies = token_frequencies(pages, rules)
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in added]

    def judge(batches):
        index = RuleIndex(rules, frequencies)
        for batch in batches:
            places = [split_url(u) for u in batch.column("url").to_pylist()]
            fits = [index.decide(*p) for p in places]
            columns = ([h for h, _ in places], [p for _, p in places], [r and r.name for r in fits], [r.verdict if r else default for r in fits])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c, pa.string()) for c in columns)], [*kept, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema]
    return pages.select(*kept).mapInArrow(judge, ", ".join([*fields, *(f"{c} string" for c in added)]))
