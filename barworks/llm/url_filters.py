"""URL filters whose decisions reach a page's other addresses.

Rules name a host and a path and either block or allow. An address that no rule
fits takes the decision of its aliases: the addresses that redirects and
canonical links connect with it. If a rule allows one of them, it is allowed;
otherwise, if a rule blocks one, it is blocked; otherwise it is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

# <link rel="canonical" href="..."> and <meta http-equiv="refresh" content="0; url=...">, in either order of attributes.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
# Query parameters that say how a reader came, not what is read.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&]*(&|$)"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, or null. Each rule costs a comparison for each row."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        found = F.when(on_host & path.startswith(rule.path), F.lit(value(rule))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What an address is known by: no scheme, ``www.``, fragment, tracking parameters or last slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    known = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""), query)
    return F.when(url.contains("://"), known)


def page_links(pages: DataFrame) -> DataFrame:
    """``source, target`` addresses of the redirects and canonical links in the pages' ``html``."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.select("url", F.explode(targets).alias("href")).where("href != ''")
    origin = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    target = (
        F.when(F.col("href").contains("://"), F.col("href"))
        .when(F.col("href").startswith("//"), F.concat(scheme, "href"))
        .when(F.col("href").startswith("/"), F.concat(origin, "href"))
        .otherwise(F.concat(folder, "href"))
    )
    return found.select(F.col("url").alias("source"), target.alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``page_id, url``.

    ``links`` holds ``source, target`` addresses. A null address, or one without
    ``://``, has an empty host and path, no alias and no rule, and is allowed.
    Other columns are ignored; repeated rows are judged each.
    """

    def judged(url: Column) -> list[Column]:
        verdict = matching_rule(host_of(url), path_of(url), rules, lambda r: r.verdict)
        return [address(url).alias("address"), verdict.alias("verdict")]

    edges = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(edges, "a", "b").withColumnRenamed("node", "address")
    known = (
        pages.select(*judged(F.col("url")))
        .unionByName(links.select(*judged(F.col("source"))))
        .unionByName(links.select(*judged(F.col("target"))))
        .where("address is not null and verdict is not null")
        .distinct()
    )
    decided = (
        known.join(groups, "address", "left")
        .groupBy(F.coalesce("component", "address").alias("component"))
        .agg(F.min("verdict").alias("inherited"))  # allow comes before block
    )
    url = F.col("url")
    return (
        pages.select(
            "page_id",
            host_of(url).alias("host"),
            path_of(url).alias("path"),
            matching_rule(host_of(url), path_of(url), rules, str).alias("rule"),
            *judged(url),
        )
        .join(groups, "address", "left")
        .withColumn("component", F.coalesce("component", "address"))
        .join(decided, "component", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
    )
