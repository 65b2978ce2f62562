"""Page filtering by host and path rules and by a list of URLs, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: (rule, verdict); a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Blocks of 64 bits in the Bloom filter: 2 MB, whatever the list's length.
BLOCKS = 1 << 17
BITS = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_PATH = r"^(?s).*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path after the first ``://``; both empty without one or for null."""
    part = lambda k: F.coalesce(F.regexp_extract(url, _HOST_PATH, k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def canonical_url(url: Column) -> Column:
    """One spelling for a page's addresses, or null if there is no host.

    Scheme, ``www.``, default port, fragment, trailing slash and tracking parameters are left
    out, and the host is lower-cased.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^(?s)[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(?<=^|&)(?:utm_[^=&]*|fbclid|gclid|ref)(?:=[^&]*)?(?:&|$)", "")
    query = F.regexp_replace(query, "&$", "")
    host = F.regexp_replace(host, r"^www\.|:(?:80|443)$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        own_host, slash, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _block_and_mask(key: Column) -> tuple[Column, Column]:
    """The filter block of a key and the bits that it sets there."""
    first, second = F.xxhash64(key), F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        bit = F.shiftrightunsigned(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(first, F.lit(BLOCKS)), mask


def bloom_filter(listed: DataFrame) -> DataFrame:
    """(block, bits) of the one-column table of keys: at most ``BLOCKS`` rows."""
    block, mask = _block_and_mask(F.col(listed.columns[0]))
    return listed.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))


def judge_pages(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages``.

    The longest fitting rule decides; without one, a page is blocked if its canonical URL is one
    of those in ``listed`` (a table with a column ``url``), else allowed. A Bloom filter of fixed
    size lets most pages pass at once, and only possible hits reach the exact join, which also
    removes the false ones; a list too long for the filter costs time, not correctness. Null and
    relative URLs have an empty host and path, fit no rule and are never listed. Repeated rows
    are judged alike; repeated and null list entries do no harm.
    """
    host, path = host_and_path(F.col(url_column))
    rule, says = matching_rule(host, path, rules)
    block, mask = _block_and_mask(F.col("key"))
    keys = listed.select(canonical_url(F.col("url")).alias("key")).filter("key is not null").distinct()
    judged = (pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"), rule.alias("rule"),
                           says.alias("says"), canonical_url(F.col(url_column)).alias("key"))
              .withColumn("block", block).withColumn("mask", mask)
              .join(F.broadcast(bloom_filter(keys)), "block", "left")
              .withColumn("possible", F.coalesce(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False))))
    exact = keys.select(F.col("key").alias("listed_key"))
    likely = judged.filter("possible").join(exact.hint("shuffle_hash"), F.col("key") == F.col("listed_key"), "left")
    both = judged.filter("not possible").withColumn("listed_key", F.lit(None).cast("string")).unionByName(likely)
    found = F.col("listed_key").isNotNull()
    return both.select("page_id", "host", "path", "rule",
                       F.coalesce("says", F.when(found, "block").otherwise("allow")).alias("verdict"), found.alias("listed"))
