"""Counting the groups that two items share, such as goods seen in the same session.

A group of k items has k (k - 1) / 2 pairs, nearly all of which occur once in
the whole table.  A crawler's session can hold a tenth of the catalog, so the
pairs of the largest groups are never formed.  These groups get a bit each;
an item's bits tell which of them hold it, and the bits that two items have in
common count their shared large groups.

Each group is kept as one row with a list of its items, and pairs are formed
from that row, so that only the pairs themselves are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minecart.session import settled

#: Groups of more items than this are large, and so many of them get a bit; pairs of all others are formed.
LARGE, BITS = 1000, 640
#: Partitions that the items of large groups are compared in.
COMPARED_IN = 200


def _marks(numbered: DataFrame, words: int) -> DataFrame:
    """Items of the ``numbered`` groups with a bit for each group that holds them, in columns _m0, _m1, ..."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit") % 64)
    held = numbered.select("_bit", F.explode("_items").alias("_item"))
    return held.groupBy("_item").agg(*[F.coalesce(F.bit_or(F.when(F.floor(F.col("_bit") / 64) == w, bit)), F.lit(0).cast("long")).alias(f"_m{w}")
                                       for w in range(words)], F.count("*").alias("_held"))


def shared_groups(rows: DataFrame, group: list[str], item: str, least: int = 2, large: int = LARGE) -> DataFrame:
    """Pairs of items that at least ``least`` groups hold both of.

    ``rows`` hold (``group``, ``item``); repeats count once.  Returns (a, b,
    n_a, n_b, n) with a < b: the groups that hold a, b and both.
    """
    sets = settled(rows.groupBy(*group).agg(F.array_sort(F.collect_set(item)).alias("_items"))
                   .select(F.monotonically_increasing_id().alias("_group"), "_items"))
    size = F.size("_items")
    largest = sets.filter(size > large).select("_group", size.alias("_k")).orderBy(F.col("_k").desc(), "_group").limit(BITS)
    numbered = settled(largest.select("_group", (F.row_number().over(Window.orderBy(F.col("_k").desc(), "_group")) - 1).alias("_bit")))
    words = -(-numbered.count() // 64)
    items = sets.select(F.explode("_items").alias("_item")).groupBy("_item").agg(F.count("*").alias("_n"))
    small = sets
    if words:
        marks = settled(_marks(sets.join(F.broadcast(numbered), "_group"), words))
        small = sets.join(F.broadcast(numbered), "_group", "left_anti")

    def side(name: str, held: int = 1) -> DataFrame:
        return marks.filter(F.col("_held") >= held).select(F.col("_item").alias(name), *[F.col(f"_m{w}").alias(f"_{name}{w}") for w in range(words)])

    common: Column = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"_a{w}").bitwiseAND(F.col(f"_b{w}"))) for w in range(words)],
                            F.lit(0))
    formed = (small.filter(size > 1).select("_items", F.posexplode("_items").alias("_place", "a"))
              .select("a", F.explode(F.slice("_items", F.col("_place") + 2, size)).alias("b")))
    if words:
        alone = side("a", least).repartition(COMPARED_IN, "a").join(
            F.broadcast(side("b", least)), (F.col("a") < F.col("b")) & (common >= least))
        # Pairs that large groups alone make frequent enough come from there with their count.
        known = formed.join(F.broadcast(side("a")), "a", "left").join(F.broadcast(side("b")), "b", "left")
        pairs = (known.select("a", "b", F.lit(1).alias("_one"), F.when(common < least, common).otherwise(0).alias("_large"))
                 .union(alone.select("a", "b", F.lit(0), common)))
        counted = pairs.groupBy("a", "b").agg((F.sum("_one") + F.max("_large")).alias("n"))
    else:
        counted = formed.groupBy("a", "b").agg(F.count("*").alias("n"))
    return (counted.filter(F.col("n") >= least).join(items.select(F.col("_item").alias("a"), F.col("_n").alias("n_a")), "a")
            .join(items.select(F.col("_item").alias("b"), F.col("_n").alias("n_b")), "b").select("a", "b", "n_a", "n_b", "n"))
