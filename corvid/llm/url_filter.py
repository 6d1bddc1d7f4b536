"""URL filters: path rules for hosts, and a list of blocked URLs.

The list is looked up in two steps.  A blocked Bloom filter, whose table of blocks is
small enough to broadcast, lets possible hits through; an exact hash join with the list
then removes the false ones, so only a small part of the URLs is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import stored

#: Blocks of 256 bits (four longs) at most: 2 MB of bits, and few false hits up to a million URLs.
MAX_BLOCKS = 1 << 16
URLS_PER_BLOCK = 16
WORDS = 4


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host without a leading ``www.`` or ``m.``, and path without a final slash; null for no host."""
    name = F.regexp_replace(host(url), r"^(www|m)\.", "")
    return F.when(host(url) != "", F.concat(name, F.regexp_replace(path(url), r"/+\z", "")))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null.

    ``rules`` holds (host, path, verdict).  A rule fits its host and all subdomains, where
    the path starts with the rule's.  Of rules of one length the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> list[Column]:
    """One bit in each of the block's four longs."""
    code = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(code, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The blocks that the strings in ``keys.key`` set bits in: (block, word0 to word3)."""
    bits = keys.select(_block(F.col("key"), blocks).alias("block"),
                       *[b.alias(f"word{i}") for i, b in enumerate(_bits(F.col("key")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)])


def listed(urls: DataFrame, blocked: DataFrame) -> DataFrame:
    """The distinct values of ``urls.key`` that ``blocked.key`` lists; null is never listed."""
    keys = blocked.select("key").where("key IS NOT NULL").distinct()
    blocks = min(MAX_BLOCKS, keys.count() // URLS_PER_BLOCK + 1)
    filter_rows = F.broadcast(bloom_blocks(keys, blocks))
    possible = urls.select("key").distinct().withColumn("block", _block(F.col("key"), blocks))
    all_set = None
    for i, bit in enumerate(_bits(F.col("key"))):
        one = F.col(f"word{i}").bitwiseAND(bit) != 0
        all_set = one if all_set is None else all_set & one
    hits = possible.join(filter_rows, "block").where(all_set).select("key")
    return hits.join(keys.hint("shuffle_hash"), "key", "left_semi")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages``.

    The longest fitting rule decides.  Without one, a URL is blocked if ``blocked.key``
    holds its canonical form, and allowed if not.  A URL that is null or lacks ``://``
    has an empty host and path and is allowed.  Rows that repeat are judged alike.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                         canonical(F.col("url")).alias("key"))
    found = stored(listed(parts, blocked), "listed-urls").withColumn("listed", F.lit(True))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    judged = parts.join(found, "key", "left").withColumn("found", rule)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_list).alias("verdict"),
                         F.coalesce("listed", F.lit(False)).alias("listed"))
