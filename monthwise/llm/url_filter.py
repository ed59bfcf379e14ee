"""Judge URLs by a list of host and path rules, with a Bloom filter before the exact join.

A rule is stored under the hash of its host and path. A URL can only match the rules of its
own host's parents and its own path's beginnings. The filter holds all listed keys in blocks of
eight 64-bit words; a key sets one bit in each word of its block. Only keys that find all
their bits set go on to the exact join with the list, which removes the false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = 8
MOST_BLOCKS = 1 << 14  # 1 MB, the most that is handed to every task


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null or a text without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _bits(key: Column) -> list[Column]:
    second = F.xxhash64(key, F.lit("bits"))
    return [F.shiftright(second, 6 * k).bitwiseAND(63).cast("int") for k in range(WORDS)]


def _one(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _filter_table(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with one array: the words of block 0, of block 1 and so on."""
    at = F.pmod("key", F.lit(blocks))
    filled = keys.groupBy(at.alias("block")).agg(
        F.array(*(F.bit_or(_one(b)) for b in _bits(F.col("key")))).alias("words")
    )
    every = keys.sparkSession.range(blocks).join(filled, F.col("id") == F.col("block"), "left")
    empty = F.array_repeat(F.lit(0).cast("long"), WORDS)
    rows = F.sort_array(F.collect_list(F.struct("id", F.coalesce("words", empty).alias("words"))))
    return every.agg(F.flatten(F.transform(rows, lambda r: r["words"])).alias("filter"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of `pages`, by its url.

    `rules` has host, path and verdict. A rule fits its host and all subdomains, for paths that start with
    the rule's. The rule with the longest host and path wins; of equal rules, the one whose verdict
    comes last by name. `rule` is null and the verdict `default` where none fits. Columns of `pages` with
    the names of the four new ones are replaced.
    """
    listed = rules.groupBy("host", "path").agg(F.max("verdict").alias("listed_verdict"))
    key = lambda host, path: F.xxhash64(host, path)
    n = listed.count()
    blocks = min(MOST_BLOCKS, 1 << max(0, (n // 25).bit_length()))  # about 20 bits for each rule
    bloom = _filter_table(listed.select(key("host", "path").alias("key")), blocks)
    # Only as many lengths as there are different ones among the rules' paths.
    lengths = [r[0] for r in listed.select(F.length("path")).distinct().collect()] or [0]
    # The same for the numbers of labels in their hosts.
    depths = [r[0] for r in listed.select(F.size(F.split("host", r"\."))).distinct().collect()] or [1]

    host, path = split_url(F.col("url"))
    judged = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"))
    labels = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    parents = F.array_compact(F.array(*(F.when(labels >= d, F.substring_index("host", ".", -d)) for d in sorted(depths))))
    starts = F.filter(F.array(*map(F.lit, sorted(lengths))), lambda k: k <= F.length("path"))
    pairs = F.flatten(
        F.transform(
            parents, lambda h: F.transform(starts, lambda k: F.struct(h.alias("host"), F.substring(F.col("path"), F.lit(1), k).alias("path")))
        )
    )

    def possible(pair: Column) -> Column:
        k = key(pair["host"], pair["path"])
        first = F.pmod(k, F.lit(blocks)).cast("int") * WORDS
        hit = F.lit(True)
        for word, bit in enumerate(_bits(k)):
            hit = hit & (F.get(F.col("filter"), first + word).bitwiseAND(_one(bit)) != 0)
        return hit

    urls = judged.select("host", "path").distinct().withColumn("filter", bloom.scalar())
    hits = urls.select(
        F.col("host").alias("url_host"), F.col("path").alias("url_path"), F.explode(F.filter(pairs, possible)).alias("pair")
    ).select("url_host", "url_path", "pair.*")
    rule = F.concat("host", "path")
    found = (
        hits.join(listed, ["host", "path"])
        .groupBy("url_host", "url_path")
        .agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "listed_verdict")).alias("best"))
    )
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.join(found, (F.col("host") == F.col("url_host")) & (F.col("path") == F.col("url_path")), "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict")
    )
