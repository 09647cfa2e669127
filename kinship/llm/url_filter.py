"""Filtering of web pages by their address: rules for whole sites, and a list of single addresses.

A listed address blocks a page however its URL is spelled, so both are compared in
a canonical form. The list may be far longer than a task's memory. Its hashes go
into a blocked Bloom filter of bounded size: each address sets a few bits of one
64-bit block, so a test reads a single block. Pages that the filter rejects are
certainly not listed and are never shuffled. The others, possible hits, meet the
list itself in a hash join, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.llm.lines import ascii_lower
from kinship.llm.lookup import look_up

MOST_BLOCKS = 1 << 19  # 64-bit blocks in a filter: 4 MB, enough for two million addresses at one false hit in several hundred
KEYS_A_BLOCK = 4
BITS_A_KEY = 5
TRACKING = r"^(utm_.*|ref|fbclid|gclid|sessionid)(=|$)"  # query parameters that don't change the page


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty for a null or relative URL."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end; empty for a null or relative URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for the spellings of an address; null if the URL has no host.

    Scheme, fragment, default port, a leading ``www.`` or ``m.``, a closing slash,
    ``.html`` and tracking parameters are left out; other parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"(/index)?(\.html?|/+)$", "")
    parameters = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    parameters = F.array_sort(F.filter(parameters, lambda x: (x != "") & ~x.rlike(TRACKING)))
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")
    return F.when(url_host(url) != "", F.concat(host, path, query))


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``{rule, verdict}`` of the longest of ``rules`` that fits, else null.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the URL's path starts with the rule's.
    """
    chain = F.lit(None).cast("struct<rule:string,verdict:string>")
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        chain = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chain)
    return chain


def _bits(address: Column) -> Column:
    """The bits that an address sets in its block."""
    h = F.xxhash64(F.lit(1), address)
    places = [F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(BITS_A_KEY)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def listed_addresses(pages: DataFrame, listed: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``pages`` with a boolean ``listed``: whether ``key`` is among the values of ``listed(key)``."""
    listed = listed.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    blocks = max(1, min(MOST_BLOCKS, listed.count() // KEYS_A_BLOCK))

    def block(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(blocks)).alias("_block")

    bloom = listed.select(block(key), _bits(F.col(key)).alias("_b")).groupBy("_block").agg(F.bit_or("_b").alias("_set"))
    tested = pages.withColumn("_block", block(key)).join(F.broadcast(bloom), "_block", "left")
    own = _bits(F.col(key))
    possible = F.coalesce(F.col(key).isNotNull() & (F.col("_set").bitwiseAND(own) == own), F.lit(False))
    hits = look_up(tested.filter(possible).select(pages.columns), listed.withColumn("listed", F.lit(True)), key, spread_by)
    return tested.filter(~possible).select(*pages.columns, F.lit(False).alias("listed")).union(
        hits.select(*pages.columns, F.coalesce("listed", F.lit(False)).alias("listed")))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = (), id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, listed, verdict)`` for every page.

    The verdict is that of the longest of ``rules`` (see ``site_rule``) that fits the URL.
    Where none fits, a page is blocked if its address is that of a URL in ``listed``
    (one column, ``url``) and allowed otherwise. A null URL, or one without ``://``, has
    an empty host and path and is allowed. Repeated rows give repeated results, a
    null id stays null, null and repeated URLs in the list change nothing, and an empty
    table gives no rows. Other columns are not read, so they may have any name.
    """
    url = F.col(url_col)
    data = pages.select(F.col(id_col).alias("_id"), url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("_address"))
    data = listed_addresses(data, listed.select(canonical_url(F.col("url")).alias("_address")), "_address", "_id")
    rule = site_rule(F.col("host"), F.col("path"), rules)
    return data.withColumn("_rule", rule).select(
        F.col("_id").alias(id_col), "host", "path", F.col("_rule.rule").alias("rule"), "listed",
        F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
