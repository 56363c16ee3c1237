"""Recommendations in two steps: gather candidate goods for every member, then rank them by a learned model.

Candidates come from a member's own history, from goods that share sessions
with those touched last week, and from the goods with most visitors.  Each
source has a bound per member, so the ranker scores a few hundred goods for a
member however large the catalog is.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.functions.time import CUTOFF, days_before, hours_between, ts_lit
from minecart.operators.ranking import global_row_number, top_n_per_group
from minecart.plans.models import classifier, positive_probability
from minecart.plans.recall import like_touched, session_goods, similar_goods
from minecart.plans.samples import N_FOLDS, member_folds, train_rows
from minecart.session import settled
from minecart.sources.events import ACTIONS, coded_events
from minecart.sources.tables import Tables

# Candidates per member from its own history, from similar goods and from popular goods.
OWN, SIMILAR, POPULAR = 100, 50, 20
RECENT_DAYS = 7

COUNTS = [f"n_{a}" for a in ACTIONS]
RANK_FEATURES = [*COUNTS, "n_recent", "hours_since", "never", "similarity", "visitors", "m_goods", "m_recent", "price", "level"]


def pair_counts(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Events per member and goods before ``cutoff``: counts by action, events of the last week, last event."""
    of = [F.count_if(F.col("code") == i + 1).alias(f"n_{a}") for i, a in enumerate(ACTIONS)]
    recent = F.col("event_time") >= ts_lit(days_before(cutoff, RECENT_DAYS))
    return (coded_events(log, end=cutoff).groupBy("member_id", "goods_id")
            .agg(*of, F.count_if(recent).alias("n_recent"), F.max("event_time").alias("last")))


def gather_candidates(members: DataFrame, pairs: DataFrame, similar: DataFrame, visitors: DataFrame) -> DataFrame:
    """(member_id, goods_id, similarity) of all candidates of ``members``, each once.

    ``pairs`` is ``pair_counts``, ``similar`` the goods similar to each goods,
    and ``visitors`` (goods_id, visitors) the whole catalog, so that even
    members without events get their share.
    """
    history = pairs.join(members, "member_id", "left_semi")
    own = top_n_per_group(history, "member_id", [F.col("last").desc(), F.col("goods_id")], OWN)
    others = like_touched(history.filter("n_recent > 0").select("member_id", "goods_id"), similar, SIMILAR)
    popular = visitors.orderBy(F.col("visitors").desc(), "goods_id").limit(POPULAR).agg(F.collect_list("goods_id").alias("goods"))
    everyone = members.withColumn("goods_id", F.explode(popular.scalar()))
    none = F.lit(0.0).alias("similarity")
    return (own.select("member_id", "goods_id", none).union(others.select("member_id", "goods_id", "score"))
            .union(everyone.select("member_id", "goods_id", none))
            .groupBy("member_id", "goods_id").agg(F.max("similarity").alias("similarity")))


def member_candidates(t: Tables, cutoff: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pair counts before ``cutoff``, recent visitors of the whole catalog and the sampled members' candidates."""
    pairs = settled(pair_counts(t.behavior_log, cutoff))
    visitors = (t.goods.select("goods_id").join(pairs.filter("n_recent > 0").groupBy("goods_id").agg(F.count("*").alias("n")),
                                                "goods_id", "left")
                .select("goods_id", F.coalesce("n", F.lit(0)).alias("visitors")))
    similar = settled(similar_goods(session_goods(t.behavior_log, cutoff)))
    return pairs, visitors, gather_candidates(t.samples.select("member_id").distinct(), pairs, similar, visitors)


def ranking_features(rows: DataFrame, pairs: DataFrame, visitors: DataFrame, goods: DataFrame, members: DataFrame,
                     cutoff: datetime) -> DataFrame:
    """Add RANK_FEATURES to rows (member_id, goods_id, similarity); rows of unknown goods are dropped."""
    activity = pairs.groupBy("member_id").agg(F.count("*").alias("m_goods"), F.sum("n_recent").alias("m_recent"))
    price = F.when((F.col("price") > 0) & (F.col("price") < 1_000_000), F.col("price"))
    joined = (rows.join(pairs, ["member_id", "goods_id"], "left").join(activity, "member_id", "left")
              .join(visitors, "goods_id").join(goods.select("goods_id", price.alias("price")), "goods_id")
              .join(members.select("member_id", "level"), "member_id", "left"))

    def log(name: str) -> Column:
        return F.log1p(F.coalesce(F.col(name), F.lit(0)).cast("double")).alias(name)

    # Pairs without an event count as if their last one was 100 days ago.
    hours = F.coalesce(hours_between(ts_lit(cutoff), F.col("last")), F.lit(2400.0))
    kept = [c for c in rows.columns if c != "similarity"]
    return joined.select(*kept, *map(log, [*COUNTS, "n_recent", "visitors", "m_goods", "m_recent", "price"]), "similarity",
                         F.log1p(hours).alias("hours_since"), F.col("last").isNull().cast("double").alias("never"),
                         F.coalesce(F.col("level").cast("double"), F.lit(0.0)).alias("level"))


def rank_by_folds(candidates: DataFrame, labelled: DataFrame, family: str, top: int) -> DataFrame:
    """The ``top`` candidates of each member by a model that never saw a label of the member's fold."""
    parts = []
    for fold in range(N_FOLDS):
        rows, train = candidates.filter(F.col("fold") == fold), labelled.filter(F.col("fold") != fold)
        if train.isEmpty():
            scored = rows.withColumn("score", F.lit(0.0))
        else:
            scored = classifier(family, features=RANK_FEATURES).fit(train).transform(rows)
            scored = scored.withColumn("score", positive_probability(scored))
        parts.append(scored.select("member_id", "goods_id", "score"))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    return top_n_per_group(scores, "member_id", [F.col("score").desc(), F.col("goods_id")], top).select(
        "member_id", "rank", "goods_id", "score")


def recommend_goods(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, top: int = 10, family: str = "forest") -> DataFrame:
    """The ``top`` goods that each sampled member will most likely buy in the week from ``cutoff``.

    Returns (member_id, rank, goods_id, score), ``top`` rows for every member
    with or without events.
    """
    t = Tables(spark, base)
    pairs, visitors, candidates = member_candidates(t, cutoff)
    known = train_rows(t.samples).select("member_id", "goods_id", F.col("label").cast("double").alias("label"))
    examples = known.join(candidates, ["member_id", "goods_id"], "left").fillna(0.0, ["similarity"])
    rows = candidates.withColumn("label", F.lit(None).cast("double")).unionByName(examples)
    table = settled(member_folds(ranking_features(rows, pairs, visitors, t.goods, t.members, cutoff)))
    return rank_by_folds(table.filter("label is null"), table.filter("label is not null"), family, top)


def hit_rate(lists: DataFrame, samples: DataFrame) -> DataFrame:
    """One row: distinct train pairs with label 1, those in their member's list, and their share."""
    bought = train_rows(samples).filter("label = 1").select("member_id", "goods_id").distinct()
    listed = lists.select("member_id", "goods_id", F.lit(1).alias("hit"))
    return (bought.join(listed, ["member_id", "goods_id"], "left")
            .agg(F.count("*").alias("n_pos_pairs"), F.count("hit").alias("n_hit"))
            .withColumn("hit_rate", F.try_divide("n_hit", "n_pos_pairs")))


def recall_and_rank(spark: SparkSession, base: str) -> DataFrame:
    """Ten goods for every sampled member for the week after the log ends."""
    return recommend_goods(spark, base)


def run_recall_and_rank(spark: SparkSession, base: str, out: str, cutoff: datetime = CUTOFF) -> dict[str, float | None]:
    """Write ``<out>/recommendations`` and ``<out>/hit_rate``, new Parquet tables, and return the latter's row."""
    table, report = os.path.join(out, "recommendations"), os.path.join(out, "hit_rate")
    recommend_goods(spark, base, cutoff).write.parquet(table)
    hit_rate(spark.read.parquet(table), Tables(spark, base).samples).write.parquet(report)
    return spark.read.parquet(report).first().asDict()


# Implicit-feedback strength of each action for the latent factor model.
ACTION_WEIGHTS = {"pv": 1, "fav": 2, "cart": 3, "buy": 4}


def als_recommend(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, top: int = 10, rank: int = 32,
                  max_iter: int = 15, reg: float = 0.05, alpha: float = 10.0, seed: int = 42) -> DataFrame:
    """The ``top`` candidate goods of each sampled member by an implicit-feedback ALS model.

    The model learns from all members' actions, weighted by kind, and scores
    each member's own candidates, not the whole catalog.  ALS needs integer
    ids, so members and goods are numbered first.  Members without events have
    no factors and get the goods with most visitors.
    """
    pairs, visitors, candidates = member_candidates(Tables(spark, base), cutoff)
    strength = sum(w * F.col(f"n_{a}") for a, w in ACTION_WEIGHTS.items()).cast("double")
    users = settled(global_row_number(pairs.select("member_id").distinct(), [F.col("member_id")], "u"))
    items = settled(global_row_number(pairs.select("goods_id").distinct(), [F.col("goods_id")], "g"))

    def numbered(rows: DataFrame, how: str) -> DataFrame:
        return (rows.join(users, "member_id", how).join(items, "goods_id", how)
                .withColumns({"u": F.coalesce("u", F.lit(0)).cast("int"), "g": F.coalesce("g", F.lit(0)).cast("int")}))

    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, userCol="u", itemCol="g",
                ratingCol="strength", seed=seed, coldStartStrategy="nan", nonnegative=True
                ).fit(numbered(pairs.withColumn("strength", strength), "inner"))
    scored = model.transform(numbered(candidates, "left")).join(visitors, "goods_id")
    order = [F.nanvl("prediction", F.lit(-1.0)).desc(), F.col("visitors").desc(), F.col("goods_id")]
    return top_n_per_group(scored, "member_id", order, top).select("member_id", "rank", "goods_id")
