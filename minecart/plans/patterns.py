"""Frequent patterns: categories bought together and orders of categories within sessions.

Patterns have no limit of length.  ``pyspark.ml`` grows them on all executors:
each frequent item gets the parts of the baskets or paths that matter to it, so
no task ever holds them all.
"""

from __future__ import annotations

import os

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.operators.sessions import assign_sessions
from minecart.session import settled
from minecart.sources.events import valid_events
from minecart.sources.tables import Tables
from minecart.sources.trades import paid_trades

# A pattern is frequent when this many baskets or sessions hold it, and one in so many.
MIN_COUNT, ONE_IN = 5, 500


def least_count(total: int) -> int:
    """How many of ``total`` baskets or sessions a frequent pattern needs."""
    return max(MIN_COUNT, -(-total // ONE_IN))


def _share(total: int) -> float:
    """``least_count`` as a share that the library rounds up to exactly that count."""
    return (least_count(total) - 0.5) / total


def association_rules(baskets: DataFrame) -> DataFrame:
    """Rules between the items of baskets (items: array of distinct numbers).

    One row per frequent set of two or more items and each item in it as the
    consequent: (antecedent, consequent, n_baskets, support, confidence, lift).
    The antecedent is the rest of the set, ascending, joined by commas.  It is
    frequent as well, so its count comes from the same list of sets.
    """
    baskets = settled(baskets.select("items").filter(F.size("items") > 0))
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], "antecedent string, consequent int, n_baskets bigint, support double, "
                                                        "confidence double, lift double")
    sets = FPGrowth(itemsCol="items", minSupport=_share(total)).fit(baskets).freqItemsets
    sets = settled(sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_baskets")))
    named = sets.select(F.array_join("items", ",").alias("antecedent"), F.col("n_baskets").alias("n_antecedent"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n_baskets").alias("n_consequent"))
    rules = (sets.filter(F.size("items") > 1).withColumn("consequent", F.explode("items"))
             .withColumn("antecedent", F.array_join(F.array_remove("items", F.col("consequent")), ",")))
    confidence = F.col("n_baskets") / F.col("n_antecedent")
    return (rules.join(named, "antecedent").join(single, "consequent")
            .select("antecedent", F.col("consequent").cast("int").alias("consequent"), "n_baskets",
                    (F.col("n_baskets") / total).alias("support"), confidence.alias("confidence"),
                    (confidence / (F.col("n_consequent") / total)).alias("lift")))


def category_association_rules(spark: SparkSession, base: str) -> DataFrame:
    """Which goods categories members buy together, from their paid current trades."""
    t = Tables(spark, base)
    bought = paid_trades(t.trades).select("member_id", "goods_id").distinct().join(t.goods.select("goods_id", "category_id"), "goods_id")
    return association_rules(bought.groupBy("member_id").agg(F.collect_set("category_id").alias("items")))


def write_category_association_rules(spark: SparkSession, base: str, out: str) -> None:
    """Write the rules as a new Parquet table ``<out>/category_association_rules``."""
    category_association_rules(spark, base).write.parquet(os.path.join(out, "category_association_rules"))


def frequent_sequences(paths: DataFrame) -> DataFrame:
    """Sequences of two or more items that many paths (path: array of numbers) hold in that order, gaps allowed.

    Returns (sequence, length, n_sessions, support, confidence).  ``sequence``
    joins the items by ``>``; ``confidence`` is the share of the paths with all
    but its last item that hold it whole.
    """
    paths = settled(paths.select(F.transform("path", lambda item: F.array(item)).alias("sequence")).filter(F.size("sequence") > 0))
    total = paths.count()
    if not total:
        return paths.sparkSession.createDataFrame([], "sequence string, length int, n_sessions bigint, support double, confidence double")
    # No path is longer than this, so the limit that the library asks for cuts nothing.
    longest = paths.agg(F.max(F.size("sequence"))).first()[0]
    found = PrefixSpan(minSupport=_share(total), maxPatternLength=longest).findFrequentSequentialPatterns(paths)
    found = settled(found.select(F.flatten("sequence").alias("items"), F.col("freq").alias("n_sessions")))
    begun = found.select(F.array_join("items", ">").alias("begin"), F.col("n_sessions").alias("n_begun"))
    return (found.filter(F.size("items") > 1)
            .withColumn("begin", F.array_join(F.slice("items", 1, F.size("items") - 1), ">")).join(begun, "begin")
            .select(F.array_join("items", ">").alias("sequence"), F.size("items").alias("length"), "n_sessions",
                    (F.col("n_sessions") / total).alias("support"), (F.col("n_sessions") / F.col("n_begun")).alias("confidence")))


def session_paths(spark: SparkSession, base: str) -> DataFrame:
    """The goods categories of each session in order, immediate repeats once: (member_id, session_start, path).

    Events of unknown goods are left out once sessions are cut.  Repeats are
    dropped by hour before a session's events meet, so a crawler's long session
    brings one entry for each change of category.
    """
    t = Tables(spark, base)
    events = (assign_sessions(valid_events(t.behavior_log).select("member_id", "log_id", "event_time", "goods_id"))
              .join(t.goods.select("goods_id", "category_id"), "goods_id"))
    hour = Window.partitionBy("member_id", "session_start", F.date_trunc("hour", "event_time")).orderBy("event_time", "log_id")
    changes = events.withColumn("before", F.lag("category_id").over(hour)).filter("before is null or before <> category_id")
    steps = F.array_sort(F.collect_list(F.struct("event_time", "log_id", "category_id")))
    path = F.filter("all", lambda c, i: (i == 0) | (c != F.get(F.col("all"), i - 1)))
    return (changes.groupBy("member_id", "session_start").agg(F.transform(steps, lambda s: s["category_id"]).alias("all"))
            .select("member_id", "session_start", path.alias("path")))


def frequent_category_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Orders in which members often move between goods categories within a session."""
    return frequent_sequences(session_paths(spark, base))
