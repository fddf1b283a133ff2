"""Judge URLs by host rules and by a list of unwanted URLs.

The list may hold billions of URLs, of which few occur in a crawl. A blocked Bloom filter, which keeps all
bits of a URL in one 256-bit block, tells most crawled URLs apart from the list with one lookup each;
only possible hits go on to an exact join, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.sources.storage import fresh_output_dir, write_table

#: (host, path prefix, verdict) of the hosts with a fixed verdict.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Query parameters that only track visits.
TRACKING = r"(?i)^(utm_[^=]*|gclid|fbclid|ref)(=|$)"
BITS_PER_URL = 16
BLOCK_BITS = 256
PROBES = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for NULL or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page: no scheme, default port, ``www.``, fragment, closing slash or tracking
    parameters; the other parameters in order. NULL for a URL without a host."""
    site = F.regexp_replace(host(url), r"^www\.|:(80|443)?$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(site, F.regexp_replace(path(url), r"/+$", ""))
    return F.when(site != "", F.when(F.size(kept) > 0, F.concat(page, F.lit("?"), F.array_join(kept, "&"))).otherwise(page))


def fitting_rule(site: Column, place: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits host and path, or NULL.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((site == domain) | site.endswith(f".{domain}")) & place.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def block_of(key: Column, blocks: int) -> Column:
    """The filter's block for a URL."""
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def block_masks(key: Column) -> list[Column]:
    """The URL's bits within its block, as one 64-bit mask for each of the block's four words."""
    spread = F.xxhash64(F.lit("bits"), key)
    bits = [F.shiftrightunsigned(spread, 8 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(PROBES)]
    words = []
    for word in range(BLOCK_BITS // 64):
        mask = F.lit(0).cast("long")
        for bit in bits:
            own = F.shiftright(bit, 6) == word
            mask = mask.bitwiseOR(F.when(own, F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))).otherwise(F.lit(0).cast("long")))
        words.append(mask)
    return words


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter: one row (block, word0 .. word3) for each block with a bit set, from ``listed`` (key)."""
    masks = {f"word{i}": mask for i, mask in enumerate(block_masks(F.col("key")))}
    return listed.select(block_of(F.col("key"), blocks).alias("block"), *[m.alias(n) for n, m in masks.items()]).groupBy("block").agg(*[F.bit_or(n).alias(n) for n in masks])


def judged(urls: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES, url: str = "url") -> DataFrame:
    """Add host, path, ``rule``, ``listed`` and ``verdict`` (allow or block) to every row of ``urls``.

    The rule decides where one fits; else a URL is blocked if ``listed`` (url) has it in any spelling.
    NULL and malformed URLs have no host and are allowed. Columns of these names are replaced; repeated
    rows are judged alike. Spark sends the filter and the list's hits to all tasks only if their stored
    size is under its broadcast threshold, and shuffles otherwise; it can split the rows of a frequent URL.
    """
    spark = urls.sparkSession
    known = listed.select(canonical(F.col("url")).alias("key")).where("key IS NOT NULL").distinct()
    known = write_table(known, fresh_output_dir(spark, "listed-urls"))
    blocks = max(1, known.count() * BITS_PER_URL // BLOCK_BITS)
    bloom = write_table(bloom_blocks(known, blocks), fresh_output_dir(spark, "url-filter"))

    site, place = host(F.col(url)), path(F.col(url))
    rows = urls.select(F.struct(*[c for c in urls.columns if c not in ("host", "path", "rule", "listed", "verdict")]).alias("row"), site.alias("host"), place.alias("path"), canonical(F.col(url)).alias("key"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    open_ = rows.where("fit IS NULL AND key IS NOT NULL").withColumn("block", block_of(F.col("key"), blocks)).join(bloom, "block", "left")
    possible = F.lit(True)
    for i, mask in enumerate(block_masks(F.col("key"))):
        possible = possible & F.coalesce(F.col(f"word{i}").bitwiseAND(mask) == mask, F.lit(False))
    hits = open_.where(possible).join(known.hint("shuffle_hash").withColumn("listed", F.lit(True)), "key", "left")
    parts = [
        rows.where("fit IS NOT NULL OR key IS NULL").withColumn("listed", F.lit(False)),
        open_.where(~possible).withColumn("listed", F.lit(False)),
        hits.withColumn("listed", F.coalesce("listed", F.lit(False))),
    ]
    columns = ["row.*", "host", "path", F.col("fit.rule").alias("rule"), "listed"]
    verdict = F.coalesce(F.col("fit.verdict"), F.when(F.col("listed"), "block").otherwise("allow"))
    return reduce(DataFrame.unionByName, [part.select(*columns, verdict.alias("verdict")) for part in parts])
