"""Jobs over the trade change feed: current state, GMV, member value, labels."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minecart.functions.time import CUTOFF, LOG_START, days_before, instant, seconds_between, ts_lit, utc_date
from minecart.operators.ranking import (global_dense_rank, global_row_number, ntile_of, top_n_per_group,
                                        with_totals)
from minecart.operators.tree import ancestor_closure, roots
from minecart.sources.events import valid_events
from minecart.sources.tables import Tables
from minecart.sources.trade_table import apply_changes, read_trades
from minecart.sources.trades import (PAID_STATUSES, TRADE_COLUMNS, current_trades, norm_status,
                                     paid_trades)

MONEY = T.DecimalType(22, 2)
def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)

LABEL_CUTOFF = datetime(2026, 5, 18)


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), _zero_money()).cast(MONEY)


# ---------------------------------------------------------------- current state

def merge_trade_changes(spark: SparkSession, base: str) -> DataFrame:
    """One row per live trade: the highest-lsn change of each trade unless it is
    a delete; status normalized and ``last_lsn`` its lsn."""
    return current_trades(Tables(spark, base).trades)


def run_merge_trade_changes(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Upsert the change feed into the table ``<out>/trades`` and return its live trades.

    The table is created on the first run.  Later runs may bring new changes,
    old ones again, or both; see ``minecart.sources.trade_table``.
    """
    path = os.path.join(out, "trades")
    apply_changes(path, Tables(spark, base).trades)
    return read_trades(spark, path)


def trade_history(spark: SparkSession, base: str) -> DataFrame:
    """Every past state of each trade with its period of validity.

    A state holds from ``valid_from`` up to ``valid_to``, null meaning until
    now, so features as of a cutoff see no later payment, refund or deletion.
    Changes follow their ``lsn``; one stamped earlier than its predecessor
    takes effect with it.  A delete ends the last state and has no row.
    """
    order = Window.partitionBy("trade_id").orderBy("lsn")
    return (Tables(spark, base).trades
            .select("trade_id", "lsn", "op", "member_id", "goods_id", norm_status().alias("status"), "pay_amount",
                    "created_at", "updated_at")
            .dropDuplicates(["trade_id", "lsn"])
            .withColumn("valid_from", F.max("updated_at").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .filter("op <> 'D'").drop("op", "updated_at"))


def write_trade_history(spark: SparkSession, base: str, out: str) -> None:
    """Write the trade history as a new Parquet table."""
    trade_history(spark, base).write.parquet(out)


# ---------------------------------------------------------------- member value

def member_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """Per member with a priced current trade: paid and refunded counts and sums."""
    tr = current_trades(Tables(spark, base).trades)
    paid = F.col("status").isin(PAID_STATUSES)
    refunded = F.col("status") == "refunded"
    return tr.groupBy("member_id").agg(
        F.sum(F.when(paid, 1).otherwise(0)).cast("bigint").alias("n_paid"),
        F.coalesce(F.sum(F.when(paid, F.col("pay_amount"))), _zero_money()).cast(MONEY).alias("paid_total"),
        F.sum(F.when(refunded, 1).otherwise(0)).cast("bigint").alias("n_refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("pay_amount"))), _zero_money()).cast(MONEY).alias("refunded_total"),
        F.count("pay_amount").alias("_priced")).filter("_priced > 0").drop("_priced")


def history_features(spark: SparkSession, base: str, cutoff: datetime = LABEL_CUTOFF) -> DataFrame:
    """Per member, from current trades created before ``cutoff``: days since the
    last trade's UTC date, trade count and total paid amount."""
    c = instant(cutoff)
    tr = current_trades(Tables(spark, base).trades).filter(F.col("created_at") < ts_lit(c))
    return tr.groupBy("member_id").agg(
        F.datediff(F.lit(c.date()), utc_date(F.max("created_at"))).alias("recency_days"),
        F.count(F.lit(1)).alias("n_trades"),
        _money_sum("pay_amount").alias("total_pay"))


def horizon_labels(spark: SparkSession, base: str, cutoff: datetime = LABEL_CUTOFF, days: int = 7) -> DataFrame:
    """Members active before ``cutoff``, labelled 1 when they have a paid
    current trade created in [cutoff, cutoff + days)."""
    t = Tables(spark, base)
    c = instant(cutoff)
    population = valid_events(t.behavior_log).filter(F.col("event_time") < ts_lit(c)).select("member_id").distinct()
    buyers = (paid_trades(t.trades)
              .filter((F.col("created_at") >= ts_lit(c)) & (F.col("created_at") < ts_lit(c + timedelta(days=days))))
              .select("member_id").distinct().withColumn("label", F.lit(1)))
    return (population.join(buyers, "member_id", "left")
            .select("member_id", F.coalesce("label", F.lit(0)).cast("int").alias("label")))


def rfm_segments(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Recency, frequency and monetary value per buying member, with quintile
    scores 1..5 (5 best) over all buying members."""
    c = instant(cutoff)
    tr = paid_trades(Tables(spark, base).trades).filter(F.col("created_at") < ts_lit(c))
    per = tr.groupBy("member_id").agg(
        F.datediff(F.lit(c.date()), utc_date(F.max("created_at"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("pay_amount").cast(MONEY).alias("monetary"))
    n_members = per.agg(F.count(F.lit(1)).alias("_total"))
    scored = per
    for score, order in (("r_score", [F.col("recency_days").desc(), F.col("member_id")]),
                         ("f_score", [F.col("frequency").asc(), F.col("member_id")]),
                         ("m_score", [F.col("monetary").asc_nulls_first(), F.col("member_id")])):
        numbered = with_totals(global_row_number(scored, order, "_rn"), n_members)
        scored = numbered.withColumn(score, ntile_of(F.col("_rn"), F.col("_total"), 5)).drop("_rn", "_total")
    return scored.select("member_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


# ---------------------------------------------------------------- GMV

def _paid_with_goods(spark: SparkSession, base: str, how: str = "inner") -> DataFrame:
    t = Tables(spark, base)
    return paid_trades(t.trades).join(t.goods.select("goods_id", "category_id", "shop_id"), "goods_id", how)


def gmv_daily_category(spark: SparkSession, base: str) -> DataFrame:
    """Paid GMV and trade count per UTC creation day and goods category; trades
    of unknown goods form one group with a null category."""
    tr = _paid_with_goods(spark, base, "left")
    return (tr.groupBy(utc_date("created_at").alias("day"), "category_id")
            .agg(F.sum("pay_amount").cast(MONEY).alias("gmv"), F.count(F.lit(1)).alias("n_trades")))


def moving_average_gmv(spark: SparkSession, base: str, start: datetime = LOG_START,
                       end: datetime = CUTOFF) -> DataFrame:
    """Daily paid GMV per category over [start, end) with empty days as zero,
    and its seven-day trailing mean (null for the first six days)."""
    first, last = instant(start).date(), (instant(end) - timedelta(days=1)).date()
    daily = (_paid_with_goods(spark, base)
             .groupBy("category_id", utc_date("created_at").alias("day"))
             .agg(F.sum("pay_amount").alias("gmv")))
    cats = daily.select("category_id").distinct()
    days = cats.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    grid = (days.join(daily, ["category_id", "day"], "left")
            .withColumn("gmv", F.coalesce("gmv", _zero_money()).cast(MONEY)))
    w = Window.partitionBy("category_id").orderBy("day").rowsBetween(-6, 0)
    dn = F.datediff("day", F.lit(first))
    return grid.withColumn("ma7", F.when(dn >= 6, F.avg(F.col("gmv").cast("double")).over(w)))


def gmv_anomaly(spark: SparkSession, base: str, start: datetime = LOG_START, end: datetime = CUTOFF,
                lookback: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Days whose total paid GMV is more than ``z_limit`` sample standard
    deviations away from the mean of the previous ``lookback`` days."""
    first, last = instant(start).date(), (instant(end) - timedelta(days=1)).date()
    tr = paid_trades(Tables(spark, base).trades)
    daily = tr.groupBy(utc_date("created_at").alias("day")).agg(F.sum("pay_amount").alias("gmv"))
    cal = (tr.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")))
    series = cal.join(daily, "day", "left").withColumn("gmv", F.coalesce("gmv", _zero_money()).cast(MONEY))
    # The calendar has one row per day of the window: a few hundred rows at most.
    w = Window.orderBy("day").rowsBetween(-lookback, -1)
    g = F.col("gmv").cast("double")
    out = (series.withColumn("_mean", F.avg(g).over(w)).withColumn("_sd", F.stddev_samp(g).over(w))
           .filter(F.datediff("day", F.lit(first)) >= lookback))
    z = F.when(F.col("_sd") != 0, (g - F.col("_mean")) / F.col("_sd"))
    return out.select("day", "gmv", z.alias("z"), F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("flagged"))


def shop_sales_rank(spark: SparkSession, base: str) -> DataFrame:
    """Shops by paid GMV: GMV, trades, distinct buyers and dense rank."""
    per = (_paid_with_goods(spark, base).groupBy("shop_id")
           .agg(F.sum("pay_amount").cast(MONEY).alias("gmv"), F.count(F.lit(1)).alias("n_trades"),
                F.countDistinct("member_id").alias("n_buyers")))
    return global_dense_rank(per, "gmv", "rank").select(
        "shop_id", "gmv", "n_trades", "n_buyers", F.col("rank").cast("int"))


def top_goods_per_category(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Ten best-selling goods by paid quantity in each category."""
    per = (_paid_with_goods(spark, base).groupBy("category_id", "goods_id")
           .agg(F.sum("qty").cast("bigint").alias("qty_sold")))
    return (top_n_per_group(per, "category_id", [F.col("qty_sold").desc(), F.col("goods_id").asc()], n)
            .select("category_id", "rank", "goods_id", "qty_sold"))


def repeat_purchase_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per category: buyers with a paid trade, those with two or more, and the share."""
    per = _paid_with_goods(spark, base).groupBy("category_id", "member_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("n_buyers"),
                 F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("bigint").alias("n_repeat"))
            .withColumn("rate", F.col("n_repeat") / F.col("n_buyers")))


def refund_rate_goods(spark: SparkSession, base: str) -> DataFrame:
    """Per goods, among trades ever paid (any change paid, shipped, finished or
    refunded; trades whose latest change is a delete left out): how many are
    now refunded."""
    ch = Tables(spark, base).trades.withColumn("status", norm_status())
    ever = PAID_STATUSES + ["refunded"]
    payload = F.struct(F.col("lsn"), F.col("op"), F.col("status"), F.col("goods_id"))
    per = (ch.groupBy("trade_id")
           .agg(F.max_by(payload, F.col("lsn")).alias("w"),
                F.max(F.col("status").isin(ever)).alias("ever_paid"))
           .filter((F.col("w.op") != "D") & F.col("ever_paid")))
    return (per.groupBy(F.col("w.goods_id").alias("goods_id"))
            .agg(F.count(F.lit(1)).alias("n_paid"),
                 F.sum(F.when(F.col("w.status") == "refunded", 1).otherwise(0)).cast("bigint").alias("n_refunded"))
            .withColumn("rate", F.col("n_refunded") / F.col("n_paid")))


def trade_status_durations(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC creation day: trades that were paid, and the lower-median
    seconds from creation to payment and from payment to shipping."""
    ch = Tables(spark, base).trades.withColumn("status", norm_status())
    per = (ch.groupBy("trade_id")
           .agg(F.min("created_at").alias("created_at"),
                F.min(F.when(F.col("status") == "paid", F.col("updated_at"))).alias("paid_at"),
                F.min(F.when(F.col("status") == "shipped", F.col("updated_at"))).alias("shipped_at"))
           .filter(F.col("paid_at").isNotNull())
           .select(utc_date("created_at").alias("day"),
                   seconds_between(F.col("paid_at"), F.col("created_at")).alias("pay_s"),
                   seconds_between(F.col("shipped_at"), F.col("paid_at")).alias("ship_s")))
    # percentile_disc returns the lower middle value of an even count.
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_paid"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY pay_s)").cast("bigint").alias("median_pay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ship_s)").cast("bigint").alias("median_ship"))


# ---------------------------------------------------------------- category tree

def category_rollup_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Paid GMV and trade count per category including all its descendants."""
    t = Tables(spark, base)
    closure = ancestor_closure(t.categories)
    direct = (_paid_with_goods(spark, base).groupBy("category_id")
              .agg(F.sum("pay_amount").alias("gmv"), F.count(F.lit(1)).alias("n")))
    rolled = (direct.join(closure, direct["category_id"] == closure["node"])
              .groupBy(F.col("ancestor").alias("category_id"))
              .agg(F.sum("gmv").alias("gmv"), F.sum("n").alias("n_trades")))
    return (t.categories.select("category_id").distinct().join(rolled, "category_id", "left")
            .select("category_id", F.coalesce("gmv", _zero_money()).cast(MONEY).alias("gmv"),
                    F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades")))


def category_path(spark: SparkSession, base: str) -> DataFrame:
    """Root, depth and root-to-node id path of every category; all null when the
    parent chain reaches a missing category."""
    cats = Tables(spark, base).categories
    closure = ancestor_closure(cats)
    r = roots(closure)
    path = (closure.join(r.select("node"), "node")
            .groupBy("node")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col("distance"), F.col("ancestor"))),
                                                       asc=False), lambda s: s["ancestor"].cast("string")),
                              "/").alias("path")))
    return (cats.select("category_id").join(r, cats["category_id"] == r["node"], "left")
            .join(path, "node", "left")
            .select("category_id", F.col("root").cast("int").alias("root_id"),
                    F.col("depth").cast("int").alias("depth"), "path"))


# ---------------------------------------------------------------- metrics

def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE and R squared of predicting a member's May 2026 paid spend by
    their April spend, over members who spent in either month."""
    tr = paid_trades(Tables(spark, base).trades)
    d = utc_date("created_at")
    apr = (d >= F.lit(date(2026, 4, 1))) & (d < F.lit(date(2026, 5, 1)))
    may = (d >= F.lit(date(2026, 5, 1))) & (d < F.lit(date(2026, 6, 1)))
    per = (tr.filter(apr | may).groupBy("member_id")
           .agg(F.coalesce(F.sum(F.when(apr, F.col("pay_amount"))), _zero_money()).cast("double").alias("pred"),
                F.coalesce(F.sum(F.when(may, F.col("pay_amount"))), _zero_money()).cast("double").alias("actual"))
           .filter((F.col("pred") > 0) | (F.col("actual") > 0)))
    return regression_summary(per, "actual", "pred")


def regression_summary(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, rmse, mae and r2; the label mean is attached first so the squared
    deviations are summed directly rather than from raw moments."""
    y = F.col(label)
    mean = df.agg(F.avg(y).alias("_mean"))
    err = F.col(prediction) - y
    dev = y - F.col("_mean")
    s = with_totals(df, mean).agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                                  F.sum(F.abs(err)).alias("sae"), F.sum(dev * dev).alias("sst"))
    return s.select("n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), (F.col("sae") / F.col("n")).alias("mae"),
                    F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))
