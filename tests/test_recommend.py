"""Candidate gathering and ranking."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from minecart.plans import recommend
from minecart.plans.samples import member_folds


def test_most_purchases_are_recommended(spark, sf001, scratch_dir):
    report = recommend.run_recall_and_rank(spark, sf001, f"{scratch_dir}/out")
    lists = spark.read.parquet(f"{scratch_dir}/out/recommendations").cache()
    assert report["n_pos_pairs"] >= 100 and report["hit_rate"] >= 0.5
    members = spark.read.parquet(f"{sf001}/samples.parquet").select("member_id").distinct().count()
    per = lists.groupBy("member_id").agg(F.countDistinct("goods_id").alias("goods"), F.sort_array(F.collect_list("rank")).alias("ranks"))
    assert per.filter("goods = 10").count() == members == per.count()
    assert per.filter(F.col("ranks") != F.array(*map(F.lit, range(1, 11)))).isEmpty()
    assert lists.filter("score not between 0 and 1").isEmpty()


def test_labels_of_a_fold_do_not_reach_its_members(spark):
    """Scores made up for the test: flipping the labels of fold 0 changes other folds' lists only."""
    rng = random.Random(1)
    rows = [(m, g, *[rng.random() for _ in recommend.RANK_FEATURES]) for m in range(60) for g in range(15)]
    names = ["member_id", "goods_id", *recommend.RANK_FEATURES]
    table = member_folds(spark.createDataFrame(rows, names))
    bought = (F.col(recommend.RANK_FEATURES[2]) > 0.6).cast("double")

    def lists(label):
        got = recommend.rank_by_folds(table, table.filter("goods_id < 8").withColumn("label", label), "linear", 5)
        return {(r.member_id, r["rank"]): (r.goods_id, r.score) for r in got.collect()}

    before = lists(bought)
    after = lists(F.when(F.col("fold") == 0, 1 - bought).otherwise(bought))
    own = {r.member_id for r in table.filter("fold = 0").select("member_id").distinct().collect()}
    assert own and {k: v for k, v in before.items() if k[0] in own} == {k: v for k, v in after.items() if k[0] in own}
    assert before != after
    assert len(recommend.rank_by_folds(table, table.limit(0).withColumn("label", bought), "linear", 5).collect()) == 300


def test_later_events_do_not_count(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/behavior_log.parquet")
    cutoff = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    early = log.filter(F.col("event_time") < F.lit(cutoff))
    a, b = (sorted(map(tuple, recommend.pair_counts(x, cutoff).collect())) for x in (log, early))
    assert a == b and a
