"""Which first-time buyers of a shop will buy there again within a month.

Everything is taken as it was known at a cutoff: trades in the state of their
last change before it, events received before it, members registered before
it.  The model learns from the buyers of the month before, whose outcome was
known by the cutoff, so it could have served on that day.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.functions.time import days_before, hours_between, instant, ts_lit
from minecart.plans.models import classifier, positive_probability
from minecart.plans.samples import auc_with_ties
from minecart.session import settled
from minecart.sources.events import ACTIONS, coded_events
from minecart.sources.tables import Tables
from minecart.sources.trades import PAID_STATUSES, latest_changes

CUTOFF = datetime(2026, 5, 1)
MONTH = 30

_LOGS = ["n_trades", "spend", "items", "m_trades", "m_shops", "m_spend", "s_buyers", "s_trades", *[f"n_{a}" for a in ACTIONS],
         "m_events", "days_since_visit"]
FEATURES = [*_LOGS, "days_since", "s_repeat", "level"]


def paid_as_of(changes: DataFrame, when: datetime) -> DataFrame:
    """Trades that were paid at an instant: the last change before it counts, whatever came later."""
    state = latest_changes(changes.filter(F.col("updated_at") < ts_lit(when)))
    return state.filter((F.col("op") != "D") & F.col("status").isin(PAID_STATUSES))


def shop_visits(log: DataFrame, shops: DataFrame, cutoff: datetime) -> DataFrame:
    """Events per member and shop in the month before ``cutoff``, as far as they had arrived by then."""
    events = coded_events(log.filter(F.col("received_at") < ts_lit(cutoff)), days_before(cutoff, MONTH), cutoff)
    counts = [F.count_if(F.col("code") == i + 1).alias(f"n_{a}") for i, a in enumerate(ACTIONS)]
    per_goods = events.groupBy("member_id", "goods_id").agg(*counts, F.max("event_time").alias("visited"))
    return (per_goods.join(shops, "goods_id").groupBy("member_id", "shop_id")
            .agg(*[F.sum(f"n_{a}").alias(f"n_{a}") for a in ACTIONS], F.max("visited").alias("visited")))


def first_time_buyers(t: Tables, cutoff: datetime) -> DataFrame:
    """Members and shops whose first paid trade lies in the month before ``cutoff``, with FEATURES."""
    shops = t.goods.select("goods_id", "shop_id")
    pairs = settled(paid_as_of(t.trades, cutoff).filter(F.col("created_at") < ts_lit(cutoff)).join(shops, "goods_id")
                    .groupBy("member_id", "shop_id")
                    .agg(F.count("*").alias("n_trades"), F.sum("pay_amount").cast("double").alias("spend"), F.sum("qty").alias("items"),
                         F.min("created_at").alias("first"), F.max("created_at").alias("last")))
    members = pairs.groupBy("member_id").agg(F.sum("n_trades").alias("m_trades"), F.count("*").alias("m_shops"), F.sum("spend").alias("m_spend"))
    repeat = F.avg((F.col("n_trades") > 1).cast("double"))
    by_shop = pairs.groupBy("shop_id").agg(F.count("*").alias("s_buyers"), F.sum("n_trades").alias("s_trades"), repeat.alias("s_repeat"))
    visits = settled(shop_visits(t.behavior_log, shops, cutoff))
    events = visits.groupBy("member_id").agg(F.expr("sum(n_pv + n_fav + n_cart + n_buy)").alias("m_events"))
    level = t.members.filter(F.col("registered_at") < ts_lit(cutoff)).select("member_id", "level")
    rows = (pairs.filter(F.col("first") >= ts_lit(days_before(cutoff, MONTH)))
            .join(members, "member_id").join(by_shop, "shop_id").join(visits, ["member_id", "shop_id"], "left")
            .join(events, "member_id", "left").join(level, "member_id", "left")
            .withColumn("days_since", hours_between(ts_lit(cutoff), F.col("last")) / 24)
            # Members who didn't visit the shop in the month count as if they last did before it.
            .withColumn("days_since_visit", F.coalesce(hours_between(ts_lit(cutoff), F.col("visited")) / 24, F.lit(float(2 * MONTH)))))
    return rows.select("member_id", "shop_id", *[F.log1p(F.coalesce(F.greatest(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c)
                                                 for c in _LOGS],
                       "days_since", "s_repeat", F.coalesce(F.col("level").cast("double"), F.lit(0.0)).alias("level"))


def with_outcome(buyers: DataFrame, paid: DataFrame, shops: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``label``: 1 if the member has one of the ``paid`` trades at the shop created in the month from ``cutoff``."""
    month = (F.col("created_at") >= ts_lit(cutoff)) & (F.col("created_at") < ts_lit(instant(cutoff) + timedelta(days=MONTH)))
    again = paid.filter(month).join(shops, "goods_id").select("member_id", "shop_id").distinct().withColumn("again", F.lit(1.0))
    return buyers.join(again, ["member_id", "shop_id"], "left").withColumn("label", F.coalesce("again", F.lit(0.0))).drop("again")


def predict_repeat_buyers(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, family: str = "linear") -> DataFrame:
    """(member_id, shop_id, score): the chance that a first-time buyer of the last month buys there again in the next.

    All scores are 0 if there was no first-time buyer to learn from.
    """
    t = Tables(spark, base)
    before = days_before(cutoff, MONTH)
    train = settled(with_outcome(first_time_buyers(t, before), paid_as_of(t.trades, cutoff), t.goods.select("goods_id", "shop_id"), before))
    buyers = first_time_buyers(t, cutoff)
    if train.isEmpty():
        return buyers.select("member_id", "shop_id", F.lit(0.0).alias("score"))
    scored = classifier(family, features=FEATURES).fit(train).transform(buyers)
    return scored.select("member_id", "shop_id", positive_probability(scored).alias("score"))


def repeat_buyer_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Scores of April's first-time buyers for May."""
    return predict_repeat_buyers(spark, base)


def prediction_auc(scores: DataFrame, t: Tables, cutoff: datetime) -> float | None:
    """Area under the ROC curve by the trades' last states; None while the month from ``cutoff`` isn't over."""
    end = instant(cutoff) + timedelta(days=MONTH)
    if t.trades.filter(F.col("updated_at") >= ts_lit(end)).isEmpty():
        return None
    final = latest_changes(t.trades).filter((F.col("op") != "D") & F.col("status").isin(PAID_STATUSES))
    return auc_with_ties(with_outcome(scores, final, t.goods.select("goods_id", "shop_id"), cutoff)).first()["auc"]


def run_repeat_buyers(spark: SparkSession, base: str, out: str, cutoff: datetime = CUTOFF) -> float | None:
    """Write ``<out>/repeat_buyers``, a new Parquet table, and return its AUC if the outcome is known."""
    table = os.path.join(out, "repeat_buyers")
    predict_repeat_buyers(spark, base, cutoff).write.parquet(table)
    return prediction_auc(spark.read.parquet(table), Tables(spark, base), cutoff)
