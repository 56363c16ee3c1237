"""Jobs over the client behaviour log: traffic, funnels, sessions, windows.

Every job starts from ``valid_events``: events in the log window with a
known action, one row per log_id.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.functions.text import clean_label
from minecart.functions.time import (CUTOFF, LOG_START, days_before, hours_between, instant,
                                     ts_lit, utc_date, utc_hour, week_start)
from minecart.operators.ranking import global_dense_rank, top_n_per_group, with_totals
from minecart.operators.sessions import assign_sessions, summarize_sessions
from minecart.sources.events import clean_events, quarantined_events, valid_events
from minecart.sources.tables import Tables

_MICROS_PER_SECOND = 1_000_000


def _events(spark: SparkSession, base: str, start: datetime = LOG_START) -> DataFrame:
    return valid_events(Tables(spark, base).behavior_log, start=start)


# ---------------------------------------------------------------- ingest

def ingest_behavior_log(spark: SparkSession, base: str) -> DataFrame:
    """The clean event table: one row per distinct valid log_id.

    Normalized action and platform, UTC event date, dwell time kept only in
    0..86,400,000 ms, and a ``late`` flag for arrivals over an hour late.
    """
    return clean_events(Tables(spark, base).behavior_log)


def write_clean_events(spark: SparkSession, base: str, out: str) -> dict[str, int]:
    """Ingest the raw log into ``<out>/events`` and ``<out>/quarantine``.

    The clean table is partitioned by event_date and written with dynamic
    partition overwrite, so a re-run replaces exactly the dates in its input
    and never duplicates rows.  Returns row counts of both outputs.
    """
    raw = Tables(spark, base).behavior_log
    clean = clean_events(raw)
    (clean.repartition("event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(os.path.join(out, "events")))
    bad = quarantined_events(raw)
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    written = spark.read.parquet(os.path.join(out, "events"))
    return {"clean_rows": written.count(),
            "quarantined_rows": spark.read.parquet(os.path.join(out, "quarantine")).count()}


# ---------------------------------------------------------------- traffic

def daily_active_members(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active members per UTC day and platform, plus platform 'all'."""
    ev = (_events(spark, base)
          .select(utc_date("event_time").alias("event_date"), "platform", "member_id")
          .distinct())
    per_platform = ev.groupBy("event_date", "platform").agg(F.count(F.lit(1)).alias("n_members"))
    total = (ev.groupBy("event_date").agg(F.countDistinct("member_id").alias("n_members"))
             .select("event_date", F.lit("all").alias("platform"), "n_members"))
    return per_platform.unionByName(total)


def funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members who viewed, carted and bought per UTC day, with rates."""
    ev = (_events(spark, base).filter(F.col("action").isin("pv", "cart", "buy"))
          .select(utc_date("event_time").alias("event_date"), "action", "member_id")
          .distinct())

    def n(action):
        return F.sum(F.when(F.col("action") == action, 1).otherwise(0)).cast("bigint")

    out = ev.groupBy("event_date").agg(n("pv").alias("pv_members"), n("cart").alias("cart_members"),
                                       n("buy").alias("buy_members"))
    pv = F.col("pv_members")
    return (out.withColumn("cart_rate", F.when(pv > 0, F.col("cart_members") / pv))
            .withColumn("buy_rate", F.when(pv > 0, F.col("buy_members") / pv)))


def hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Event and distinct member counts by platform and UTC hour of day."""
    return (_events(spark, base)
            .groupBy("platform", utc_hour("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("member_id").alias("n_members")))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC event date, how many events arrived within a minute, an hour,
    a day, later, or before their own event time."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    s = _MICROS_PER_SECOND

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    d = F.col("_delay")
    return (_events(spark, base).withColumn("_delay", delay)
            .groupBy(utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 n((d >= 0) & (d <= 60 * s)).alias("n_1m"),
                 n((d > 60 * s) & (d <= 3600 * s)).alias("n_1h"),
                 n((d > 3600 * s) & (d <= 86400 * s)).alias("n_1d"),
                 n(d > 86400 * s).alias("n_over"),
                 n(d < 0).alias("n_negative")))


def bot_detection(spark: SparkSession, base: str, max_daily: int = 1000,
                  min_events: int = 500, min_no_device_share: float = 0.9) -> DataFrame:
    """Crawler-like members: over ``max_daily`` events on one UTC day, or at
    least ``min_events`` events of which a ``min_no_device_share`` share has
    no device id.  Two-stage aggregation, so a hot member is combined map-side.
    """
    daily = (_events(spark, base)
             .groupBy("member_id", utc_date("event_time").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(F.col("device_id").isNull(), 1).otherwise(0)).alias("n_nodev")))
    per = (daily.groupBy("member_id")
           .agg(F.sum("n").cast("bigint").alias("n_events"), F.max("n").cast("bigint").alias("max_daily"),
                (F.sum("n_nodev") / F.sum("n")).alias("no_device_share")))
    flagged = (F.col("max_daily") > max_daily) | (
        (F.col("n_events") >= min_events) & (F.col("no_device_share") >= min_no_device_share))
    return per.filter(flagged)


def time_split(spark: SparkSession, base: str, cutoff: datetime = datetime(2026, 5, 18),
               gap_days: int = 2) -> DataFrame:
    """Train events end ``gap_days`` before ``cutoff``; validation starts at it.

    Events inside the gap belong to neither side, so no training row sits
    right next to the validation period.
    """
    c = instant(cutoff)
    train_end = c - timedelta(days=gap_days)
    t = F.col("event_time")
    split = F.when(t < ts_lit(train_end), F.lit("train")).when(t >= ts_lit(c), F.lit("valid"))
    return (_events(spark, base).select("log_id", split.alias("split"))
            .filter(F.col("split").isNotNull()))


def duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repeated deliveries and repeated keys in the event log and trade feed.

    Per table: all rows, distinct whole rows, distinct keys, keys on more than
    one row, and keys whose rows disagree in some column.
    """
    t = Tables(spark, base)

    def audit(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(*keys).agg(F.sum("_copies").alias("_rows"),
                                              F.count(F.lit(1)).alias("_versions"))
        return per_key.agg(
            F.lit(name).alias("table_name"),
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.sum("_versions").cast("bigint").alias("n_distinct_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).cast("bigint").alias("n_repeated_keys"),
            F.sum(F.when(F.col("_versions") > 1, 1).otherwise(0)).cast("bigint").alias("n_conflicting_keys"))

    return audit("behavior_log", t.behavior_log, ["log_id"]).unionByName(
        audit("trades", t.trades, ["trade_id", "lsn"]))


# ---------------------------------------------------------------- keywords and cohorts

def search_keyword_top(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Top ``n`` search keywords per Monday-start UTC week.

    The keyword is the text field ``kw`` of the JSON payload; payloads that are
    not JSON objects, and non-text keywords, are skipped.  Keywords are
    compared after NFKC, trimming, white space collapsing and lower-casing.
    """
    v = F.try_parse_json(F.col("extra"))
    kw_v = F.expr("variant_get(_v, '$.kw', 'variant')")
    ev = (_events(spark, base).select("event_time", "extra")
          .filter(F.col("extra").isNotNull())
          .withColumn("_v", v)
          .filter(F.expr("schema_of_variant(_v)").startswith("OBJECT"))
          .withColumn("_kw", kw_v)
          .filter(F.expr("schema_of_variant(_kw)") == "STRING")
          .select(week_start(utc_date("event_time")).alias("week_start"),
                  F.expr("variant_get(_kw, '$', 'string')").alias("_raw")))
    counts = (ev.withColumn("keyword", clean_label("_raw"))
              .filter(F.col("keyword").isNotNull())
              .groupBy("week_start", "keyword").agg(F.count(F.lit(1)).alias("n")))
    return (top_n_per_group(counts, "week_start", [F.col("n").desc(), F.col("keyword").asc()], n)
            .select("week_start", "rank", "keyword", "n"))


def retention_cohorts(spark: SparkSession, base: str, start: datetime = LOG_START,
                      end: datetime = CUTOFF) -> DataFrame:
    """Weekly retention of members who registered inside [start, end).

    Cohorts are Monday-start UTC weeks of registration; week_n counts weeks
    after the cohort week while that week starts before ``end``.
    """
    t = Tables(spark, base)
    last_day = (instant(end) - timedelta(days=1)).date()
    cohorts = (t.members.filter((F.col("registered_at") >= ts_lit(start)) & (F.col("registered_at") < ts_lit(end)))
               .select("member_id", week_start(utc_date("registered_at")).alias("cohort_week")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("n_members"))
    grid = sizes.withColumn(
        "week_n", F.explode(F.sequence(F.lit(0), F.floor(F.datediff(F.lit(last_day), "cohort_week") / 7).cast("int"))))
    active_weeks = (valid_events(t.behavior_log, start, end)
                    .select("member_id", week_start(utc_date("event_time")).alias("w")).distinct())
    active = (cohorts.join(active_weeks, "member_id")
              .withColumn("week_n", (F.datediff("w", "cohort_week") / 7).cast("int"))
              .filter(F.col("w") >= F.col("cohort_week"))
              .groupBy("cohort_week", "week_n").agg(F.count(F.lit(1)).alias("n_active")))
    return (grid.join(active, ["cohort_week", "week_n"], "left")
            .select("cohort_week", "week_n", "n_members",
                    F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"))
            .withColumn("rate", F.col("n_active") / F.col("n_members")))


# ---------------------------------------------------------------- sessions

def sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Valid events with ``session_start`` (30-minute inactivity sessions)."""
    return assign_sessions(_events(spark, base), gap_minutes)


def sessionize(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """One row per member session: start, end, events, distinct goods, any buy."""
    return summarize_sessions(sessions(spark, base, gap_minutes))


def action_transitions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Counts and probabilities of consecutive action pairs within sessions.

    The previous action is taken per (member, session), ordered by event time
    then log_id.
    """
    s = sessions(spark, base, gap_minutes)
    w = Window.partitionBy("member_id", "session_start").orderBy("event_time", "log_id")
    pairs = (s.select(F.lag("action").over(w).alias("from_action"), F.col("action").alias("to_action"))
             .filter(F.col("from_action").isNotNull())
             .groupBy("from_action", "to_action").agg(F.count(F.lit(1)).alias("n")))
    return pairs.withColumn("prob", F.col("n") / F.sum("n").over(Window.partitionBy("from_action")))


# ---------------------------------------------------------------- windows and series

def member_action_windows(spark: SparkSession, base: str, cutoff: datetime = CUTOFF,
                          windows: tuple[int, ...] = (1, 3, 7, 14, 30)) -> DataFrame:
    """Per member, action and trailing window of N days before ``cutoff``:
    event count and distinct goods.

    Events are first reduced to (member, action, goods, day) counts, then each
    day is fanned out to the windows that contain it, so the fan-out is at
    most ``len(windows)`` per reduced row.
    """
    longest = max(windows)
    day0 = instant(cutoff).date()
    ev = (_events(spark, base, days_before(cutoff, longest)).filter(F.col("event_time") < ts_lit(cutoff))
          .groupBy("member_id", "action", "goods_id", utc_date("event_time").alias("d"))
          .agg(F.count(F.lit(1)).alias("c")))
    ago = F.datediff(F.lit(day0), F.col("d"))
    fan = F.filter(F.array(*[F.lit(n) for n in windows]), lambda n: ago <= n)
    return (ev.withColumn("window_days", F.explode(fan))
            .groupBy("member_id", "action", "window_days")
            .agg(F.sum("c").cast("bigint").alias("n_events"), F.countDistinct("goods_id").alias("n_goods")))


def lag_features(spark: SparkSession, base: str, start: datetime = LOG_START) -> DataFrame:
    """Daily page views per goods with yesterday's and last week's values and
    the trailing seven-day mean; missing days count as zero.

    Range frames over the day number read the sparse daily series directly,
    so no dense goods-by-day grid is built.
    """
    first = instant(start).date()
    daily = (_events(spark, base).filter(F.col("action") == "pv")
             .groupBy("goods_id", utc_date("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("pv"))
             .withColumn("_dn", F.datediff("day", F.lit(first))))
    w = Window.partitionBy("goods_id").orderBy("_dn")

    def window_sum(lo, hi):
        return F.coalesce(F.sum("pv").over(w.rangeBetween(lo, hi)), F.lit(0)).cast("bigint")

    dn = F.col("_dn")
    return daily.select(
        "goods_id", "day", "pv",
        F.when(dn >= 1, window_sum(-1, -1)).alias("lag1"),
        F.when(dn >= 7, window_sum(-7, -7)).alias("lag7"),
        F.when(dn >= 7, window_sum(-7, -1) / 7.0).alias("mean7"))


# ---------------------------------------------------------------- goods and members

def goods_popularity(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, days: int = 7) -> DataFrame:
    """Goods seen in the last ``days`` days before ``cutoff``: views, carts,
    buys, distinct members, and the dense rank by views."""
    ev = _events(spark, base, days_before(cutoff, days))

    def n(action):
        return F.sum(F.when(F.col("action") == action, 1).otherwise(0)).cast("bigint")

    per = ev.groupBy("goods_id").agg(n("pv").alias("n_pv"), n("cart").alias("n_cart"),
                                     n("buy").alias("n_buy"), F.countDistinct("member_id").alias("n_members"))
    return global_dense_rank(per, "n_pv", "pv_rank").select(
        "goods_id", "n_pv", "n_cart", "n_buy", "n_members", F.col("pv_rank").cast("int"))


def goods_conversion_rates(spark: SparkSession, base: str, strength: float = 20.0) -> DataFrame:
    """View-to-buy rate per goods, shrunk toward the overall rate:
    (n_buy + strength * prior) / (n_pv + strength)."""
    ev = _events(spark, base).filter(F.col("action").isin("pv", "buy"))
    per = ev.groupBy("goods_id").agg(
        F.sum(F.when(F.col("action") == "pv", 1).otherwise(0)).cast("bigint").alias("n_pv"),
        F.sum(F.when(F.col("action") == "buy", 1).otherwise(0)).cast("bigint").alias("n_buy"))
    totals = per.agg((F.sum("n_buy") / F.sum("n_pv")).alias("_prior"))
    return (with_totals(per, totals)
            .withColumn("cvr", (F.col("n_buy") + strength * F.col("_prior")) / (F.col("n_pv") + strength))
            .drop("_prior"))


def category_preference(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Each member's top ``n`` categories by number of events, with the share
    of the member's events on known goods."""
    t = Tables(spark, base)
    ev = _events(spark, base).join(t.goods.select("goods_id", "category_id"), "goods_id")
    per = ev.groupBy("member_id", "category_id").agg(F.count(F.lit(1)).alias("n_events"))
    per = per.withColumn("share", F.col("n_events") / F.sum("n_events").over(Window.partitionBy("member_id")))
    return (top_n_per_group(per, "member_id", [F.col("n_events").desc(), F.col("category_id").asc()], n)
            .select("member_id", "category_id", "rank", "n_events", "share"))


def pair_hours_since(last_time: str = "last_time", cutoff: datetime = CUTOFF):
    """Fractional hours from a pair's last event to the cutoff."""
    return hours_between(ts_lit(cutoff), F.col(last_time))


# ---------------------------------------------------------------- sketches

def approx_distinct_members(spark: SparkSession, base: str, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct members per goods from mergeable HyperLogLog sketches
    of 2^``lg_registers`` registers; no exact distinct set is ever shuffled.

    The sketch of a goods with few members is a short list, so memory follows
    the members seen and not the number of goods times all registers.
    """
    return (_events(spark, base).groupBy("goods_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_registers)).alias("n_members")))


def approx_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page-view dwell time
    (0 to 86,400,000 ms) per platform, from mergeable quantile summaries."""
    pv = _events(spark, base).filter((F.col("action") == "pv") & F.col("stay_ms").between(0, 86_400_000))
    q = F.percentile_approx("stay_ms", [0.5, 0.9, 0.99], accuracy)
    return (pv.groupBy("platform").agg(q.alias("_q"))
            .select("platform", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def heavy_hitters(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Goods holding at least ``share`` of all events.

    Per-goods counts come from a hash aggregation with map-side combining, so
    a hot goods costs one partial row per task; the result is exact, which
    is within any approximate error allowance.
    """
    per = _events(spark, base).groupBy("goods_id").agg(F.count(F.lit(1)).alias("n_events"))
    total = per.agg(F.sum("n_events").alias("_total"))
    return (with_totals(per, total).filter(F.col("n_events") >= share * F.col("_total"))
            .select("goods_id", "n_events"))
