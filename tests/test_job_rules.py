"""Rules of single jobs that SQL over the raw tables doesn't state."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from minecart.plans import behavior, models, recommend, trades
from minecart.sources.events import valid_events


def test_trades_without_an_amount_count(spark, scratch_dir):
    """Trades made up for the test: one member has a paid trade without an amount, another has only such a one."""
    at = dt.datetime(2026, 4, 1)
    rows = [(1, 1, 7, Decimal("5.00")), (2, 2, 7, None), (3, 3, 8, None)]
    feed = [(t, lsn, "I", m, 1, 1, Decimal("5.00"), None, pay, "paid", None, at, at) for t, lsn, m, pay in rows]
    spark.createDataFrame(feed, "trade_id long, lsn long, op string, member_id long, goods_id long, qty int, "
                          "unit_price decimal(10,2), coupon_amount decimal(10,2), pay_amount decimal(12,2), status string, "
                          "ship_city string, created_at timestamp, updated_at timestamp"
                          ).write.parquet(f"{scratch_dir}/trades.parquet")
    got = trades.member_lifetime_value(spark, scratch_dir).collect()
    assert [(r.member_id, r.n_paid, r.paid_total) for r in got] == [(7, 2, Decimal("5.00"))]


def test_every_sampled_member_gets_ten_goods(spark, sf001):
    """Lists are complete and hit more purchases than the ten goods with most members."""
    lists = recommend.als_recommend(spark, sf001).cache()
    samples = spark.read.parquet(f"{sf001}/samples.parquet")
    assert lists.groupBy("member_id").agg(F.countDistinct("goods_id").alias("n")).filter("n = 10").count() == \
        samples.select("member_id").distinct().count()
    bought = samples.filter("label = 1").select("member_id", "goods_id").distinct()
    top = (valid_events(spark.read.parquet(f"{sf001}/behavior_log.parquet")).groupBy("goods_id")
           .agg(F.countDistinct("member_id").alias("n")).orderBy(F.desc("n"), "goods_id").limit(10))
    assert bought.join(lists, ["member_id", "goods_id"]).count() > bought.join(top, "goods_id").count()


def test_clusters_do_not_depend_on_the_shuffle(spark, sf0001):
    first = {r.member_id: r.cluster for r in models.member_clusters(spark, sf0001).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert {r.member_id: r.cluster for r in models.member_clusters(spark, sf0001).collect()} == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forecast_beyond_a_week(spark, sf0001):
    days = models.gmv_forecast(spark, sf0001, horizon=14).groupBy("root_category_id").count().collect()
    assert days and all(r["count"] == 14 for r in days)


def test_recent_window_reaches_the_scan(spark, sf0001):
    plan = behavior.goods_popularity(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time,2026-05-25" in plan
