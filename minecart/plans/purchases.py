"""Purchases over time: the last price before each event, what led to a purchase, and how long buyers take to return."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.functions.time import CUTOFF, ts_lit
from minecart.operators.asof import latest_before
from minecart.operators.intervals import interval_sums
from minecart.session import settled
from minecart.sources.events import valid_events
from minecart.sources.tables import Tables
from minecart.sources.trades import paid_trades

_MICROS_PER_DAY = 86_400_000_000

# Days before a purchase in which an entry point can earn credit for it.
CREDIT_DAYS = 7


def price_at_event(spark: SparkSession, base: str) -> DataFrame:
    """Every event with the trade in which its goods last sold before it.

    Returns (log_id, goods_id, event_time, trade_id, last_price, sold_at), null
    where the goods had not sold yet.  Trades count as they were created, so
    no later change shows.  Events without a goods id keep their row.
    """
    t = Tables(spark, base)
    created = F.struct("goods_id", "unit_price", "created_at")
    sales = t.trades.groupBy("trade_id").agg(F.min_by(created, "lsn").alias("s")).select("trade_id", "s.*")
    events = valid_events(t.behavior_log).select("log_id", "goods_id", "event_time")
    return (latest_before(events, sales, "goods_id", "event_time", "created_at", "trade_id")
            .select("log_id", "goods_id", "event_time", "fact.trade_id", F.col("fact.unit_price").alias("last_price"),
                    F.col("fact.created_at").alias("sold_at")))


def time_to_repurchase(spark: SparkSession, base: str, end: datetime = CUTOFF) -> DataFrame:
    """Share of buyers of a category who have not bought in it again, by days since the purchase.

    Every purchase starts a wait until the member's next one in the category.
    Waits still open at ``end`` count for as long as they have lasted
    (Kaplan-Meier), so recent buyers don't look like lost ones.  Returns
    (category_id, days, at_risk, n_repeat, still_waiting), one row for each
    length at which a wait ended.
    """
    t = Tables(spark, base)
    bought = (paid_trades(t.trades).filter(F.col("created_at") < ts_lit(end)).select("trade_id", "member_id", "goods_id", "created_at")
              .join(t.goods.select("goods_id", "category_id"), "goods_id"))
    following = F.lead("created_at").over(Window.partitionBy("member_id", "category_id").orderBy("created_at", "trade_id"))
    waits = bought.select("category_id", "created_at", following.alias("next"))
    length = F.unix_micros(F.coalesce("next", ts_lit(end))) - F.unix_micros("created_at")
    by_length = (waits.groupBy("category_id", F.floor(length / F.lit(_MICROS_PER_DAY)).cast("int").alias("days"))
                 .agg(F.count("*").alias("n"), F.count("next").alias("n_repeat")))
    longest = Window.partitionBy("category_id").orderBy(F.desc("days"))
    shortest = Window.partitionBy("category_id").orderBy("days")
    return (by_length.withColumn("at_risk", F.sum("n").over(longest)).filter("n_repeat > 0")
            .select("category_id", "days", "at_risk", "n_repeat",
                    F.product(1 - F.col("n_repeat") / F.col("at_risk")).over(shortest).alias("still_waiting")))


def entry_points(log: DataFrame) -> DataFrame:
    """Events that tell where the member came from: (log_id, member_id, event_time, ref).

    ``ref`` is the text field of that name in the JSON payload, trimmed and in
    lower case.  Payloads that aren't JSON objects and other types don't count.
    """
    field = "try_variant_get(payload, '$.ref', 'variant')"
    return (valid_events(log).select("log_id", "member_id", "event_time", F.try_parse_json("extra").alias("payload"))
            .filter(F.expr(f"schema_of_variant({field})") == "STRING")
            .withColumn("ref", F.lower(F.trim(F.expr("variant_get(payload, '$.ref', 'string')"))))
            .filter("ref != '' AND member_id IS NOT NULL").drop("payload"))


def purchase_attribution(spark: SparkSession, base: str, days: int = CREDIT_DAYS) -> DataFrame:
    """Paid GMV credited to the entry points that buyers used in the ``days`` before a trade.

    Returns (ref, n_last, last_gmv, linear_gmv).  The first two give a trade
    to its last entry point, the third divides it equally among all.  Trades
    without any go to the ref ''.  Trades and events of a member never meet
    as pairs: running totals over time tell how many lie in each span.
    """
    t = Tables(spark, base)
    span = days * _MICROS_PER_DAY
    pay = F.coalesce("pay_amount", F.lit(0)).cast("decimal(12,2)").alias("pay")
    trades = settled(paid_trades(t.trades).select("trade_id", "member_id", "created_at", pay, F.unix_micros("created_at").alias("at")))
    touches = settled(entry_points(t.behavior_log).withColumn("at", F.unix_micros("event_time")))

    last = latest_before(trades, touches, "member_id", "created_at", "event_time", "log_id")
    recent = F.col("fact.event_time") >= F.col("created_at") - F.lit(timedelta(days=days))
    by_last = (last.groupBy(F.when(recent, F.col("fact.ref")).otherwise("").alias("ref"))
               .agg(F.count("*").alias("n_last"), F.sum("pay").alias("last_gmv")))

    counted = interval_sums(trades, touches.withColumn("n", F.lit(1)), "member_id", F.col("at") - span, F.col("at"), "at", ["n"],
                            by=["trade_id", "member_id", "at", "pay"])
    shares = counted.filter("n > 0").withColumn("share", (F.col("pay") / F.col("n")).cast("decimal(28,12)"))
    # A touch earns a share of every trade created after it, up to the end of its span.
    earned = interval_sums(touches, shares.select("member_id", "at", "share", F.lit(1).alias("n")), "member_id",
                           F.col("at") + 1, F.col("at") + span + 1, "at", ["share", "n"], by=["ref"]).filter("n > 0")
    linear = (earned.select("ref", F.col("share").cast("double").alias("linear_gmv"))
              .union(by_last.filter("ref = ''").select("ref", F.col("last_gmv").cast("double"))))
    return (linear.join(by_last, "ref", "left")
            .select("ref", F.coalesce("n_last", F.lit(0)).cast("bigint").alias("n_last"),
                    F.coalesce("last_gmv", F.lit(0)).cast("decimal(22,2)").alias("last_gmv"), "linear_gmv"))
