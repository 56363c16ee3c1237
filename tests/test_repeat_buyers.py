"""Repeat buyers: quality, and nothing from after the cutoff in any score."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from minecart.functions.time import ts_lit
from minecart.plans import repeat_buyers
from tests.conftest import data_root


def test_scores_tell_who_returns(spark, scratch_dir):
    base = os.path.join(data_root(), "sf0.1")
    assert repeat_buyers.run_repeat_buyers(spark, base, scratch_dir) >= 0.65
    rows = spark.read.parquet(f"{scratch_dir}/repeat_buyers")
    assert rows.filter("score between 0 and 1").count() == rows.dropDuplicates(["member_id", "shop_id"]).count() == rows.count() > 1000


def test_later_changes_alter_no_score(spark, sf001, scratch_dir):
    """The tables as they were on 1 May give the scores that today's tables give."""
    then = ts_lit(repeat_buyers.CUTOFF)
    for name, time in (("trades", "updated_at"), ("behavior_log", "received_at"), ("members", "registered_at")):
        spark.read.parquet(f"{sf001}/{name}.parquet").filter(F.col(time) < then).write.parquet(f"{scratch_dir}/{name}.parquet")
    os.symlink(f"{sf001}/goods.parquet", f"{scratch_dir}/goods.parquet")
    now, past = ({(r.member_id, r.shop_id): round(r.score, 9) for r in repeat_buyers.repeat_buyer_prediction(spark, base).collect()}
                 for base in (sf001, scratch_dir))
    assert now == past and now
    scores = spark.read.parquet(f"{sf001}/samples.parquet").selectExpr("member_id", "goods_id as shop_id", "0.5d as score")
    assert repeat_buyers.prediction_auc(scores, repeat_buyers.Tables(spark, scratch_dir), repeat_buyers.CUTOFF) is None
