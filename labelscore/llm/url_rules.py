"""Judges pages by URL rules, and carries decisions over to aliases.

A rule names a host and the start of a path.  Pages that no rule fits take the
decision of the pages they redirect to or name as their canonical address,
however long the chain: all addresses that such links connect are one group.
In a group, an explicit allow goes before a block.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscore.storage import stored
from labelscore.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def host(url: str | Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def address(url: str | Column) -> Column:
    """What a URL names: without scheme, fragment and closing slash, which
    servers redirect between."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*(\?[^#]*)?", 1)
    return F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), query)


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits ``host`` and
    ``path``, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule fits its host and the host's subdomains."""
    found = F.lit(None)
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``(address, target)``: where pages redirect to or what they name as canonical.

    Relative links start from the page's base address, or else from its URL."""

    def resolve(url, base, link):
        if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", link):
            return link
        try:
            return urljoin(urljoin(url, base), link)
        except ValueError:  # not a URL
            return None

    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    marked = pages.filter(F.col("html").rlike("(?i)canonical|http-equiv") & F.col("url").contains("://"))
    found = marked.select("url", F.regexp_extract("html", BASE, 1).alias("base"), F.explode(targets).alias("link")).filter("link <> ''")
    found = found.select("url", F.udf(resolve, "string")("url", "base", "link").alias("link")).filter(F.col("link").contains("://"))
    return found.select(address(F.col("url")).alias("address"), address(F.col("link")).alias("target")).filter("address <> '' and target <> ''").distinct()


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  ``redirects`` adds links
    between URLs (``url``, ``target``) from a crawl log.  Pages without a rule
    are allowed unless their group has blocked pages and no allowed one.  A
    null URL, or one without ``://``, has no host, no path and no alias.  Repeated
    rows are judged each, other columns are ignored, and no pages give no rows."""
    url = F.col("url")
    fitted = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("address"))
    fitted = stored(fitted.withColumn("own", longest_rule(rules)).select("page_id", "host", "path", "address", "own.rule", "own.verdict"), "judged-pages")
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(address(F.col("url")), address(F.col("target"))))
    groups = connected_components(links)
    member = F.coalesce("root", "address")
    # one row per address and verdict before anything is joined
    decided = fitted.filter("verdict is not null and address <> ''").groupBy("address").agg(
        F.bool_or(F.col("verdict") == "allow").alias("allow"))
    by_group = stored(decided.join(groups, F.col("address") == F.col("node"), "left").groupBy(member.alias("member")).agg(F.bool_or("allow").alias("allow")), "url-groups")
    open_pages = fitted.filter("verdict is null").select("address").distinct()
    carried = stored(open_pages.join(groups, F.col("address") == F.col("node"), "left").select("address", member.alias("member")).join(by_group, "member").select(
        F.col("address").alias("alias"), F.when(F.col("allow"), "allow").otherwise("block").alias("carried")), "url-carried")
    # only pages without a rule are joined, so those with one never share a null key
    judged = fitted.filter("verdict is null").join(carried, F.col("address") == F.col("alias"), "left")
    ruled = fitted.filter("verdict is not null").select("page_id", "host", "path", "rule", "verdict")
    return ruled.unionByName(judged.select("page_id", "host", "path", "rule", F.coalesce("carried", F.lit("allow")).alias("verdict")))
