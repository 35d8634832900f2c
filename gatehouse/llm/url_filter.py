"""Allow and block lists for URLs, matched by one trie.

A rule is ``host/path-prefix``: it covers the host, all its subdomains and
every path that starts with its path. The trie runs over the host's labels
from the last to the first and then over the path's segments, so a lookup
costs as many steps as the URL has labels and segments, whatever the number
of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Every executor gets the whole trie, so the rules must stay small.
MAX_RULE_BYTES = 64_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PAGE_RULES = [(ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/")]


class RuleTrie:
    """Rules by reversed host labels, then whole path segments, then the start of one more segment."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.hosts: dict = {}
        size = 0
        for verdict, rule in rules:
            size += len(rule.encode())
            if size > MAX_RULE_BYTES:
                raise ValueError(f"the rules exceed {MAX_RULE_BYTES} bytes, too much to send to every executor")
            host, slash, path = rule.partition("/")
            node = self.hosts
            for label in reversed(host.split(".")):
                node = node.setdefault("labels", {}).setdefault(label, {})
            *segments, start = (slash + path).split("/")
            node = node.setdefault("paths", {})
            for segment in segments:
                node = node.setdefault("segments", {}).setdefault(segment, {})
            starts = node.setdefault("starts", {})
            if starts.get(start, (None, None))[0] != BLOCK:
                starts[start] = (verdict, rule)

    def _path(self, node: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            starts = node.get("starts")
            if starts:
                fitting = [s for s in starts if segment.startswith(s)] if len(starts) <= len(segment) else [segment[:n] for n in range(len(segment) + 1) if segment[:n] in starts]
                if fitting:
                    best = starts[max(fitting, key=len)]
            node = node.get("segments", {}).get(segment)
            if node is None:
                break
        return best

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """``(verdict, rule)`` of the longest rule that fits: most host labels first, then the longest path."""
        segments, best, node = path.split("/"), None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get("labels", {}).get(label)
            if node is None:
                break
            if "paths" in node:
                best = self._path(node["paths"], segments) or best
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def judge_urls(urls: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """One row per URL: the id, ``host, path, rule, verdict``.

    Of the rules that fit, the longest decides: that with the most host
    labels, then with the longest path; if a rule is listed both ways, block
    wins. Where none fits, ``rule`` is null and the verdict is ``default``.
    A null URL, or one without ``://``, has an empty host and path. An empty
    table gives no rows; further columns are not looked at.
    """
    trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("verdict string, rule string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) or (default, None) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["verdict", "rule"])

    host, path = url_parts(F.col(url_col))
    parts = urls.select(F.col(id_col), host.alias("host"), path.alias("path"))
    return parts.withColumn("found", judge("host", "path")).select(id_col, "host", "path", "found.rule", "found.verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL of the ``pages`` table judged by ``PAGE_RULES``."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), PAGE_RULES)
