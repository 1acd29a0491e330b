"""URL filters: allow and block rules over hosts and paths, found by their rarest token.

A URL is split into tokens, and each rule is filed under the one of its own tokens that fewest URLs
hold. A URL's tokens then fetch the few rules that could fit, and only those run their pattern.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``host`` covers its subdomains; ``path`` is a prefix, such as ``/en/``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        end = "" if self.path else r"(?=/|\Z)"
        return rf"(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}{end}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that stand whole in every URL the rule fits; the path's last one may go on there."""
        return re.findall(rf"{TOKEN}(?![A-Za-z0-9])", self.host) + re.findall(rf"{TOKEN}(?=[^A-Za-z0-9])", self.path)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    at = re.search(r"[/?#]|\Z", rest).start()
    host = rest[:at].encode().lower().decode()
    return host, re.split("[?#]", rest[at:], maxsplit=1)[0]


def token_counts(urls: DataFrame, url: Column, tokens: list[str]) -> dict[str, int]:
    """How many URLs hold each of ``tokens``, in any case; one row per token reaches the driver."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(f"({TOKEN})"), F.lit(1)))
    wanted = F.array(*map(F.lit, sorted({t.lower() for t in tokens})))
    each = urls.select(F.explode(F.array_intersect(found, wanted)).alias("token"))
    return {r.token: r["count"] for r in each.groupBy("token").count().collect()}


def index_rules(rules: Sequence[Rule], counts: dict[str, int]) -> tuple[dict[str, list[Rule]], list[Rule]]:
    """Rules by their rarest token, and those without a token, which every URL must try."""
    by_token: dict[str, list[Rule]] = {}
    always = []
    for rule in rules:
        if rule.tokens:
            by_token.setdefault(min(rule.tokens, key=lambda t: (counts.get(t.lower(), 0), t)), []).append(rule)
        else:
            always.append(rule)
    return by_token, always


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Every page's host, path, deciding rule and verdict.

    Reads ``page_id`` and ``url`` and ignores other columns; every row gives one row. Of the rules
    that fit, the longest decides. Where none fits, ``rule`` is null and the verdict ``default``. A
    null URL, or one without ``://``, has an empty host and path. The rules come from the caller
    and travel with each task.
    """
    counts = token_counts(pages, F.col("url").cast("string"), [t for r in rules for t in r.tokens]) if rules else {}
    by_token, always = index_rules(rules, counts)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = {rule: re.compile(rule.pattern) for rule in rules}
        names = ["page_id", "host", "path", "rule", "verdict"]
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                tried = [r for t in set(re.findall(TOKEN, host + path)) for r in by_token.get(t, ())] + always
                fits = [r for r in tried if patterns[r].match(host + path)]
                best = max(fits, key=lambda r: (len(r.text), r.text), default=None)
                rows.append((host, path, best and best.text, best.verdict if best else default))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.string()) for c in columns]], names=names)

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return source.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
