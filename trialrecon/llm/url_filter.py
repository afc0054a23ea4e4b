"""Allow or block web addresses by listed host and path rules.

A blocked Bloom filter of the listed addresses is asked first: each key sets
bits in one 512-bit block. What passes goes to an exact hash join that removes
false positives; the most specific rule that is left decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.sources.tables import read_table

#: Rules as (host, path, verdict); a rule holds for the host and its subdomains.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

WORDS = 8  # 64-bit words in a block
BITS_SET = 6
KEYS_PER_BLOCK = 32
#: A filter up to this size is broadcast; a larger one is joined by block number.
BROADCAST_BYTES = 32 << 20


def canonical(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty where it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[tuple[Column, Column]]:
    """Word number and mask of every bit that a key sets in its block."""
    seed = F.xxhash64(key, F.lit(1))
    places = [F.shiftrightunsigned(seed, 9 * i).bitwiseAND(F.lit(511)) for i in range(BITS_SET)]
    return [(F.shiftright(p, 6), F.expr("1L"), p.bitwiseAND(F.lit(63))) for p in places]


def _words(key: Column) -> list[Column]:
    """The block's words with the bits of one key set."""
    bits = _bits(key)
    return [
        reduce(
            lambda a, b: a.bitwiseOR(b),
            [F.when(word == w, F.call_function("shiftleft", one, at.cast("int"))).otherwise(F.lit(0).cast("long")) for word, one, at in bits],
        )
        for w in range(WORDS)
    ]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row for each block that has keys: its number and eight 64-bit words."""
    rows = keys.select(_block(F.col("key"), blocks).alias("block"), *[c.alias(f"w{i}") for i, c in enumerate(_words(F.col("key")))])
    return rows.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host, path, the rule that holds and its verdict.

    ``rules`` has host, path and verdict, any number of rows. A rule fits its
    host and all subdomains where the path starts with the rule's path. The
    longest host wins, then the longest path. Without a rule the address is
    allowed. Rows with a null address or page_id and repeated rows come back
    as often as they came in.
    """
    rules = rules.select(F.concat_ws("", "host", "path").alias("rule"), F.concat_ws("\n", "host", "path").alias("key"), "path", "verdict")
    rules = rules.groupBy("key").agg(F.min(F.struct("rule", "verdict")).alias("hit"), F.min(F.length("path")).alias("path_length"))
    sizes = rules.agg(F.count("*").alias("n"), F.collect_set("path_length").alias("lengths")).first()
    blocks = sizes["n"] // KEYS_PER_BLOCK + 1
    host, path = canonical(F.col("url"))
    pages = pages.select("page_id", "url").withColumns({"host": host, "path": path}).drop("url")

    lengths = F.array(*[F.lit(int(n)) for n in sorted(sizes["lengths"])]).cast("array<int>")
    labels = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.expr("path").substr(F.lit(1), n))
    keys = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
        .select("host", "path", "suffix", F.explode("starts").alias("start"))
        .withColumn("key", F.concat_ws("\n", "suffix", "start"))
        .withColumn("block", _block(F.col("key"), blocks))
    )
    bloom = bloom_filter(rules, blocks)
    if blocks * (WORDS + 1) * 8 <= BROADCAST_BYTES:
        bloom = F.broadcast(bloom)
    passed = reduce(
        lambda a, b: a & b,
        [F.col(f"w{i}").bitwiseAND(word) == word for i, word in enumerate(_words(F.col("key")))],
    )
    possible = keys.join(bloom, "block").where(passed).select("host", "path", "suffix", "start", "key")
    verdicts = (
        possible.join(rules, "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("suffix").alias("host_length"), F.length("start").alias("path_length"), "hit")).alias("best"))
        .select("host", "path", "best.hit.rule", "best.hit.verdict")
    )
    return pages.join(verdicts, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by the listed host and path rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), rules)
