"""Judge urls by a list of rules held in a cascade of Bloom filters.

A rule names a host, with all its subdomains, and the beginning of a path.  A
url so has a few keys that could be rules.  The first filter encodes the listed
keys; the second those other keys of the corpus that the first lets through by
mistake; the third the listed keys that the second holds by mistake, and so on
until none is left.  Over the keys of the corpus the answer is then exact, and
judging a url needs no join.

The filters' size follows the list, not the corpus: the first one lets through
about as many keys as are listed, and every later one about half.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.llm.expressions import let, read_table
from minecart.session import checkpoint_dir, settled

#: (host, path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
DEFAULT_VERDICT = "allow"


def _places(keys: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """Bit positions (key, hash) of 64-bit keys in the filter of a level."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    low, high = x & np.uint64(0xFFFFFFFF), (x >> np.uint64(32)) | np.uint64(1)
    return ((low[:, None] + np.arange(hashes, dtype=np.uint64) * high[:, None]) % np.uint64(bits)).astype(np.int64)


class Cascade:
    """Filters as (bits, hashes, array of 64-bit words), first level first."""

    def __init__(self):
        self.levels: list[tuple[int, int, np.ndarray]] = []

    def passes(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits, hashes, words = self.levels[level]
        at = _places(keys, level, bits, hashes)
        return ((words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).all(axis=1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed: it is if an odd number of levels lets it through before one stops it."""
        depth, going = np.zeros(len(keys), int), np.ones(len(keys), bool)
        for level in range(len(self.levels)):
            going[going] = self.passes(keys[going], level)
            depth += going
        return depth % 2 == 1


def _bloom(keys: DataFrame, count: int, level: int, rate: float) -> tuple[int, int, np.ndarray]:
    """Build one filter in Spark; only its words, as many as its size allows, reach the driver."""
    bits = max(64, 64 * math.ceil(count * 1.4427 * math.log2(1 / rate) / 64))
    hashes = max(1, round(math.log2(1 / rate)))

    @F.pandas_udf("array<bigint>")
    def places(part: pd.Series) -> pd.Series:
        return pd.Series(list(_places(part.to_numpy(), level, bits, hashes)))

    rows = (keys.select(F.explode(places("key")).alias("at"))
            .groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("bits"))
            .toPandas())
    words = np.zeros(bits // 64, np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits, hashes, words


def _passing(cascade: Broadcast, level: int):
    @F.pandas_udf("boolean")
    def passing(part: pd.Series) -> pd.Series:
        return pd.Series(cascade.value.passes(part.to_numpy(), level))

    return passing


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Build the cascade for ``listed`` keys that is exact over the keys of ``universe``.

    Both hold distinct 64-bit keys in a column ``key``.
    """
    spark = listed.sparkSession
    checkpoint_dir(spark)
    cascade = Cascade()
    sides = [listed.transform(settled), universe.join(listed, "key", "left_anti").transform(settled)]
    counts = [side.count() for side in sides]
    level = 0
    while counts[level % 2]:
        inside, outside = counts[level % 2], counts[1 - level % 2]
        rate = 0.5 if level else min(0.5, max(1e-9, math.sqrt(0.5) * inside / max(outside, 1)))
        cascade.levels.append(_bloom(sides[level % 2], inside, level, rate))
        other = 1 - level % 2
        passing = _passing(spark.sparkContext.broadcast(cascade), level)
        sides[other] = sides[other].filter(passing("key")).transform(settled)
        counts[other] = sides[other].count()
        level += 1
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a url; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(rest, upper, upper.lower()), path


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys of a url that a rule with a path of one of ``lengths`` could have, longest first."""
    labels = F.split(host, r"\.", -1)
    hosts = let(labels, lambda p: F.transform(F.sequence(F.lit(1), F.size(p)), lambda i: F.array_join(
        F.slice(p, i, F.size(p)), ".")))
    paths = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.transform(F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k")))),
                       lambda x: x["k"])


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge every row's url by the longest rule that fits.

    Returns (page, host, path, rule, verdict): the struct ``page`` is the input
    row; without a fitting rule, ``rule`` is null and the verdict ``default``.
    Of rules with the same host and path, the first counts.  A url that is
    null or has no ``://`` fits none.
    """
    spark = pages.sparkSession
    table = {host + path: verdict for host, path, verdict in reversed(rules)}
    host, path = url_parts(F.col(url))
    keyed = (pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
             .withColumn("keys", F.when(F.col("host") != "", rule_keys(
                 F.col("host"), F.col("path"), sorted({len(p) for _, p, _ in rules})))
                 .otherwise(F.array().cast("array<string>"))))
    universe = keyed.select(F.explode("keys").alias("k")).select(F.xxhash64("k").alias("key")).distinct()
    checkpoint_dir(spark)
    universe = universe.transform(settled)
    verdicts = sorted(set(table.values()))
    cascades: list[Broadcast] = []
    for verdict in verdicts:
        listed = spark.createDataFrame([(k,) for k, v in table.items() if v == verdict], "k string")
        cascades.append(spark.sparkContext.broadcast(
            build_cascade(listed.select(F.xxhash64("k").alias("key")).distinct(), universe)))

    @F.pandas_udf("place int, verdict string")
    def first_listed(rows: pd.Series) -> pd.DataFrame:
        sizes = rows.map(len).to_numpy(np.int64)
        keys = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        kind = np.full(len(keys), -1)
        for i, cascade in enumerate(cascades):
            kind[cascade.value.holds(keys)] = i
        out = []
        for start, size in zip(np.cumsum(sizes) - sizes, sizes):
            hit = np.flatnonzero(kind[start:start + size] >= 0)
            out.append((int(hit[0]), verdicts[kind[start + hit[0]]]) if len(hit) else (None, None))
        return pd.DataFrame(out, columns=["place", "verdict"]).astype({"place": "Int32"})

    return (keyed.withColumn("found", first_listed(F.transform("keys", lambda k: F.xxhash64(k))))
            .select("page", "host", "path", F.get("keys", F.col("found.place")).alias("rule"),
                    F.coalesce("found.verdict", F.lit(default)).alias("verdict")))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url: (page_id, host, path, rule, verdict)."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")
