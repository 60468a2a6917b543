"""Judge URLs by host and path rules and by a list of blocked URLs.

The list may be far larger than memory. A blocked Bloom filter of its
canonical URLs, held as one row per 256-bit block, lets nearly all unlisted
URLs pass without touching the list; only possible hits go on to an exact
join, which removes the filter's false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING_PARAMETER = r"^(utm_[^=]*|ref|referrer|gclid|fbclid|msclkid)(=|$)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, all its subdomains, and paths starting with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty for null and for texts without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty like ``url_host``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for all URLs of a page; null where there is no host.

    Drops the scheme, ``www.``, default ports, fragments, tracking parameters
    and closing slashes, and sorts the other parameters.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"),
                                 lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)))
    return F.when(host != "", F.concat(
        host, F.regexp_replace(url_path(url), "/+$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def matching_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        fits = (((host == rule.host) | host.endswith("." + rule.host))
                & path.startswith(rule.path))
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """The eight bits a key sets in its block: two in each of four 64-bit words."""
    spread = F.xxhash64(key, F.lit("bits"))

    def bit(i: int) -> Column:
        at = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), at)

    return [bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i in range(4)]


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """A blocked Bloom filter as a table: ``block`` and its words ``w0`` to ``w3``."""
    k = F.col(key)
    bits = [b.alias(f"w{i}") for i, b in enumerate(_bits(k))]
    return (keys.select(_block(k, blocks).alias("block"), *bits)
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)]))


def find_listed(urls: DataFrame, listed: DataFrame, key: str, bits_per_key: int = 16) -> DataFrame:
    """``urls`` with a boolean ``is_listed``: whether ``key`` is in ``listed`` (column ``key``).

    ``listed`` needs no null or repeated keys. Null keys are not listed. Both
    joins have one row a key on the list's side, so a URL that fills a third
    of the table is split over tasks by skew handling and makes no extra rows.
    """
    blocks = max(1, math.ceil(listed.count() * bits_per_key / 256))
    filter_rows = bloom_filter(listed, key, blocks).select(
        F.col("block").alias("_block"), *[F.col(f"w{i}").alias(f"_w{i}") for i in range(4)])
    hit = F.lit(True)
    for i, bits in enumerate(_bits(F.col(key))):
        hit = hit & (F.col(f"_w{i}").bitwiseAND(bits) == bits)
    tested = (urls.withColumn("_block", _block(F.col(key), blocks))
              .join(filter_rows, "_block", "left")
              .withColumn("_hit", F.coalesce(hit, F.lit(False)))
              .select(*urls.columns, "_hit"))
    exact = listed.select(F.col(key), F.lit(True).alias("_exact"))
    return (tested.where("_hit").join(exact, key, "left")
            .select(*urls.columns, F.coalesce("_exact", F.lit(False)).alias("is_listed"))
            .unionByName(tested.where("not _hit")
                         .select(*urls.columns, F.lit(False).alias("is_listed"))))


def judge_urls(urls: DataFrame, blocked: DataFrame, rules: list[Rule],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per URL: ``host``, ``path``, the ``rule`` that fits, ``is_listed``, ``verdict``.

    The longest fitting rule decides. Where none fits, URLs whose canonical
    form is that of a URL in ``blocked`` (column ``url``) are blocked and the
    rest allowed. Null URLs and URLs without a host fit no rule, are never
    listed and are allowed. Repeated rows are each judged; other columns of
    either table are ignored.
    """
    url = F.col(url_col)
    parts = urls.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"),
                        canonical_url(url).alias("canonical"))
    listed = (blocked.select(canonical_url(F.col("url")).alias("canonical"))
              .where("canonical is not null").distinct())
    host, path = F.col("host"), F.col("path")
    by_list = F.when(F.col("is_listed"), "block").otherwise("allow")
    return find_listed(parts, listed, "canonical").select(
        id_col, "host", "path", matching_rule(host, path, rules, "name").alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "verdict"), by_list).alias("verdict"),
        "is_listed")
