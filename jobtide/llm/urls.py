"""Allow or block web addresses by rules and by a list of addresses.

Rules name a host and a path.  Where no rule fits, the listed addresses decide.
A blocked Bloom filter of the list goes to every task: 256-bit blocks, of which
an address reads one.  Only addresses that may be listed are then joined with
the list itself, which removes the filter's false hits.  The filter has a fixed
number of blocks, so its size doesn't grow with the list.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.frames import lower_ascii

BLOCKS = 1 << 16  # of four 64-bit words: at most 3 MB, one false hit in a hundred at 1.5 million addresses
WORDS = 4


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z as a-z."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One form for the addresses of one page: no leading ``www.``, ``m.`` or final ``/`` or ``.html``."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/|\.html?)+$", ""))


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits.

    A rule is a verdict and ``host/path``.  It fits its host and all below it,
    if the address's path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: len(r[1]), reverse=True)

    def fits(rule: str) -> Column:
        own_host, slash, own_path = rule.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)

    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, rule in ordered], F.lit(None))


def _bits(address: Column) -> tuple[Column, list[Column]]:
    """The address's block, and the bit it sets in each word of it."""
    second = F.xxhash64(F.lit("bits"), address)
    places = [F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    return (F.pmod(F.xxhash64(address), F.lit(BLOCKS)).cast("int"),
            [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places])


def bloom_filter(listed: DataFrame, address: str) -> DataFrame:
    """The filter's blocks that hold a bit: ``__block`` and four words."""
    block, bits = _bits(F.col(address))
    return (listed.select(block.alias("__block"), *[b.alias(f"__w{i}") for i, b in enumerate(bits)])
            .groupBy("__block").agg(*[F.bit_or(f"__w{i}").alias(f"__w{i}") for i in range(WORDS)]))


def judged_urls(pages: DataFrame, listed: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    ``listed`` has one column with canonical addresses to block.  A null
    address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows stay; columns with one of the new names are replaced.
    """
    new = {"host", "path", "rule", "verdict"}
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    found = (pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
             .withColumn("__by", rule_for(F.col("host"), F.col("path"), rules))
             .withColumn("__address", canonical(F.col("host"), F.col("path"))))
    addresses = listed.toDF("__address").where(F.col("__address").isNotNull()).distinct()
    block, bits = _bits(F.col("__address"))
    filled = bloom_filter(addresses, "__address")
    all_set = reduce(lambda a, b: a & b, [F.col(f"__w{i}").bitwiseAND(b) == b for i, b in enumerate(bits)])
    probed = (found.withColumn("__block", block).join(F.broadcast(filled), "__block", "left")
              .withColumn("__maybe", F.col("__by").isNull() & F.coalesce(all_set, F.lit(False)))
              .drop("__block", *[f"__w{i}" for i in range(WORDS)]))
    free = probed.where(~F.col("__maybe")).withColumn("__listed", F.lit(False))
    checked = (probed.where("__maybe").join(addresses.withColumn("__hit", F.lit(True)), "__address", "left")
               .withColumn("__listed", F.coalesce("__hit", F.lit(False))).drop("__hit"))
    return (free.unionByName(checked)
            .select(*kept, "host", "path", F.col("__by.rule").alias("rule"),
                    F.coalesce("__by.verdict", F.when(F.col("__listed"), "block").otherwise("allow")).alias("verdict")))
