"""Order features by what each one adds about the label beyond those already chosen."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.functions.time import CUTOFF
from minecart.plans.samples import FEATURE_COLUMNS, build_training_set, train_rows


def bin_of(value: Column) -> Column:
    """Bins that double in width: 0 below 1, then k for values from 2^(k-1) up to 2^k; null stays null."""
    x = value.cast("double")
    # Halving down to one digit is exact, unlike a logarithm.
    whole = F.length(F.conv(F.floor(x).cast("bigint").cast("string"), 10, 2)).cast("int")
    return F.when(x < 1, F.lit(0)).when(x >= 1, whole)


def joint_counts(rows: DataFrame, features: list[str], label: str = "label") -> Counter:
    """Rows by feature pair, their two bins and the label: {(f, g, bin of f, bin of g, label): rows}.

    All pairs are counted in one pass.  The result grows with the number of
    features and bins, not with the rows.
    """
    bins = rows.select(F.col(label).alias("y"), F.array(*[bin_of(F.col(f)) for f in features]).alias("b"))
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.get("b", F.lit(i)).alias("bi"), F.get("b", F.lit(j)).alias("bj"))
                      for i, j in combinations(range(len(features)), 2)])
    counted = bins.select("y", F.explode(pairs).alias("p")).groupBy("p.i", "p.j", "p.bi", "p.bj", "y").count().collect()
    out: Counter = Counter()
    for r in counted:
        f, g = features[r.i], features[r.j]
        out[f, g, r.bi, r.bj, r.y] = out[g, f, r.bj, r.bi, r.y] = r["count"]
    return out


def _information(counts: Counter) -> float:
    """Mutual information, in nats, of the two parts of the keys of ``counts``."""
    total = sum(counts.values())
    left, right = Counter(), Counter()
    for (a, b), n in counts.items():
        left[a] += n
        right[b] += n
    return sum(n * log(n * total / (left[a] * right[b])) for (a, b), n in counts.items()) / total


def order_features(rows: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Choose features one by one, always the one with the highest gain, ties by name.

    The gain of a feature is its information about the label given the chosen
    feature that covers it best.  A copy of a chosen feature gains nothing and
    so comes last.  Returns (feature, rank, relevance, gain, covered_by); needs
    two features at least.
    """
    joint: dict[tuple[str, str], Counter] = defaultdict(Counter)
    for (f, g, bf, bg, y), n in joint_counts(rows, features, label).items():
        joint[f, g][bf, bg, y] = n
    relevance, given = dict.fromkeys(features, 0.0), {pair: 0.0 for pair in joint}
    for (f, g), counts in joint.items():
        total = sum(counts.values())
        single, within = Counter(), defaultdict(Counter)
        for (bf, bg, y), n in counts.items():
            single[bf, y] += n
            within[bg][bf, y] += n
        relevance[f] = round(_information(single), 9)
        given[f, g] = round(sum(sum(c.values()) * _information(c) for c in within.values()) / total, 9)
    out, left = [], sorted(features)
    while left:
        best = None
        for f in left:
            gain, cover = min(((given.get((f, g), 0.0), g) for g, *_ in out), default=(relevance[f], None))
            if best is None or gain > best[1]:
                best = f, gain, cover
        f, gain, cover = best
        out.append((f, len(out) + 1, relevance[f], gain, cover))
        left.remove(f)
    return rows.sparkSession.createDataFrame(out, "feature string, rank int, relevance double, gain double, covered_by string")


def feature_selection(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """The order of the training set's features by what they add about a purchase."""
    return order_features(train_rows(build_training_set(spark, base, cutoff)), FEATURE_COLUMNS)
