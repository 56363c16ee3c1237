"""Candidate generation and item graphs: co-occurrence, item-CF,
popularity fallbacks, PageRank of goods and device rings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.functions.time import CUTOFF, days_before, ts_lit
from minecart.operators.graph import connected_components, pagerank
from minecart.operators.pairs import shared_groups
from minecart.operators.ranking import top_n_per_group, with_totals
from minecart.operators.sessions import assign_sessions
from minecart.sources.events import event_times, valid_events
from minecart.sources.tables import Tables

SESSION = ["member_id", "session_start"]


def session_goods(log: DataFrame, cutoff: datetime = CUTOFF, gap_minutes: int = 30) -> DataFrame:
    """(member_id, session_start, goods_id) of all valid events before ``cutoff``; goods seen again repeat."""
    sessions = assign_sessions(event_times(log, end=cutoff), gap_minutes, order_col="goods_id")
    return sessions.select("member_id", "session_start", "goods_id")


def item_cooccurrence(spark: SparkSession, base: str, min_sessions: int = 2) -> DataFrame:
    """Goods pairs that share at least ``min_sessions`` sessions."""
    pairs = shared_groups(session_goods(Tables(spark, base).behavior_log), SESSION, "goods_id", min_sessions)
    return pairs.select(F.col("a").alias("goods_a"), F.col("b").alias("goods_b"), F.col("n").alias("n_sessions"))


def similar_goods(sg: DataFrame, top: int = 20, min_sessions: int = 2) -> DataFrame:
    """Top ``top`` goods per goods by session cosine n(a,b) / sqrt(n(a) n(b))."""
    pairs = shared_groups(sg, SESSION, "goods_id", min_sessions)
    ways = F.array(*[F.struct(F.col(x).alias("goods_id"), F.col(y).alias("similar_goods_id")) for x, y in ("ab", "ba")])
    sim = (pairs.select((F.col("n") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("sim"), F.explode(ways).alias("way"))
           .select("way.*", "sim"))
    return (top_n_per_group(sim, "goods_id", [F.col("sim").desc(), F.col("similar_goods_id").asc()], top)
            .select("goods_id", "rank", "similar_goods_id", "sim"))


def itemcf_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Twenty most similar goods per goods by session co-occurrence cosine."""
    return similar_goods(session_goods(Tables(spark, base).behavior_log))


def itemcf_candidates(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, days: int = 7,
                      top: int = 50) -> DataFrame:
    """Per sampled member, goods similar to those touched in the last ``days``
    days, scored by summed similarity; touched goods are excluded."""
    t = Tables(spark, base)
    sim = similar_goods(session_goods(t.behavior_log))
    members = t.samples.select("member_id").distinct()
    touched = (event_times(t.behavior_log)
               .filter((F.col("event_time") >= ts_lit(days_before(cutoff, days))) & (F.col("event_time") < ts_lit(cutoff)))
               .select("member_id", "goods_id").distinct().join(members, "member_id"))
    return like_touched(touched, sim, top)


def like_touched(touched: DataFrame, sim: DataFrame, top: int) -> DataFrame:
    """Per member of ``touched`` (member_id, goods_id) the ``top`` other goods with the highest summed similarity."""
    scored = (touched.join(sim, "goods_id")
              .groupBy("member_id", F.col("similar_goods_id").alias("goods_id")).agg(F.sum("sim").alias("score"))
              .join(touched, ["member_id", "goods_id"], "left_anti"))
    return (top_n_per_group(scored, "member_id", [F.col("score").desc(), F.col("goods_id").asc()], top)
            .select("member_id", "rank", "goods_id", "score"))


def itemcf_recall(spark: SparkSession, base: str) -> DataFrame:
    """Fifty item-CF candidates per sampled member from last week's goods."""
    return itemcf_candidates(spark, base)


def recall_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of positive train pairs recovered by the item-CF candidate lists,
    and the mean list length over sampled members."""
    t = Tables(spark, base)
    cands = itemcf_candidates(spark, base)
    pos = (t.samples.filter((F.col("split") == "train") & (F.col("label") == 1))
           .select("member_id", "goods_id").distinct())
    hits = pos.join(cands.select("member_id", "goods_id", F.lit(1).alias("_hit")), ["member_id", "goods_id"], "left")
    h = hits.agg(F.count(F.lit(1)).alias("n_pos_pairs"), F.coalesce(F.sum("_hit"), F.lit(0)).cast("bigint").alias("n_hit"))
    lens = (t.samples.select("member_id").distinct()
            .join(cands.groupBy("member_id").agg(F.count(F.lit(1)).alias("_len")), "member_id", "left")
            .agg(F.avg(F.coalesce("_len", F.lit(0))).alias("mean_list")))
    return with_totals(h, lens).select("n_pos_pairs", "n_hit",
                                       F.when(F.col("n_pos_pairs") > 0, F.col("n_hit") / F.col("n_pos_pairs")).alias("hit_rate"),
                                       "mean_list")


def popular_recall(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, days: int = 7, top: int = 20) -> DataFrame:
    """Per category, the ``top`` goods with most distinct viewers in the last
    ``days`` days, ties by goods id."""
    t = Tables(spark, base)
    pv = (valid_events(t.behavior_log, start=days_before(cutoff, days)).filter(F.col("action") == "pv")
          .groupBy("goods_id").agg(F.countDistinct("member_id").alias("n_members")))
    per = pv.join(t.goods.select("goods_id", "category_id"), "goods_id")
    return (top_n_per_group(per, "category_id", [F.col("n_members").desc(), F.col("goods_id").asc()], top)
            .select("category_id", "rank", "goods_id", "n_members"))


def goods_pagerank(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """PageRank of goods on the graph of consecutive views within sessions:
    an edge a -> b weighted by how often b directly follows a."""
    ev = valid_events(Tables(spark, base).behavior_log)
    s = assign_sessions(ev, gap_minutes)
    w = Window.partitionBy("member_id", "session_start").orderBy("event_time", "log_id")
    edges = (s.select(F.lag("goods_id").over(w).alias("src"), F.col("goods_id").alias("dst"))
             .filter(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    return pagerank(edges).select(F.col("node").alias("goods_id"), F.col("rank").alias("rank_score"))


def device_rings(spark: SparkSession, base: str) -> DataFrame:
    """Members linked through shared non-null devices, as connected components
    of two or more members: ring id (smallest member id), size and devices."""
    ev = valid_events(Tables(spark, base).behavior_log)
    md = ev.filter(F.col("device_id").isNotNull()).select("member_id", "device_id").distinct()
    # Link each member to the smallest member on each of its devices: a star
    # per device instead of all member pairs on the device.
    hub = md.groupBy("device_id").agg(F.min("member_id").alias("_hub"))
    edges = md.join(hub, "device_id").select(F.col("member_id").alias("u"), F.col("_hub").alias("v"))
    comp = connected_components(edges)
    ring = comp.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size")).filter(F.col("ring_size") >= 2)
    devices = (md.join(comp, md["member_id"] == comp["vertex"]).groupBy("component")
               .agg(F.countDistinct("device_id").alias("n_devices")))
    return (comp.join(ring, "component").join(devices, "component")
            .select(F.col("vertex").alias("member_id"), F.col("component").alias("ring_id"), "ring_size", "n_devices"))
