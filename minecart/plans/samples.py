"""Jobs over the competition sample list: features, folds, encoders, metrics.

Features are computed strictly before the cutoff (2026-06-01 by default):
nothing from the hidden label week can leak into a training row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.functions.hashing import hash_bucket, seeded_hash
from minecart.functions.time import CUTOFF, days_before, hours_between, ts_lit, utc_date
from minecart.operators.ranking import running_totals, global_row_number, with_totals
from minecart.session import settled
from minecart.sources.events import ACTIONS, coded_events, valid_events
from minecart.sources.tables import Tables

N_FOLDS = 5
# First Monday with a whole week of events before it.
FIRST_CUTOFF = date(2026, 3, 9)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _since(days: int, cutoff: datetime) -> Column:
    return F.col("event_time") >= ts_lit(days_before(cutoff, days))


def train_rows(samples: DataFrame) -> DataFrame:
    """Train samples with a label."""
    return samples.filter((F.col("split") == "train") & F.col("label").isNotNull())


def member_folds(df: DataFrame, n: int = N_FOLDS, seed: int = 42) -> DataFrame:
    """Add ``fold``: a repeatable bucket of the member id, so one member's
    samples always share a fold."""
    return df.withColumn("fold", hash_bucket("member_id", n, seed))


# ---------------------------------------------------------------- features

def pair_history(events: DataFrame, pairs: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Per (member_id, goods_id) of ``pairs``: action counts before ``cutoff``,
    first and last event time, and hours from the last event to the cutoff.

    Events are aggregated per pair before meeting the pair list, so the join
    carries one row per pair, not one per event.
    """
    ev = events.filter(F.col("event_time") < ts_lit(cutoff))
    per = ev.groupBy("member_id", "goods_id").agg(
        *[_count_if(F.col("action") == a).alias(f"n_{a}") for a in ("pv", "fav", "cart", "buy")],
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    j = pairs.join(per, ["member_id", "goods_id"], "left")
    return j.select("member_id", "goods_id",
                    *[F.coalesce(f"n_{a}", F.lit(0)).cast("bigint").alias(f"n_{a}") for a in ("pv", "fav", "cart", "buy")],
                    "first_time", "last_time",
                    hours_between(ts_lit(cutoff), F.col("last_time")).alias("hours_since"))


def pair_features(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Interaction history of every distinct (member, goods) pair in samples."""
    t = Tables(spark, base)
    pairs = t.samples.select("member_id", "goods_id").distinct()
    return pair_history(valid_events(t.behavior_log), pairs, cutoff)


FEATURE_COLUMNS = ["m_pv_7d", "m_cart_7d", "m_buy_30d", "g_pv_7d", "g_buy_30d", "p_pv_30d", "p_fav_30d",
                   "p_cart_30d", "p_hours_since", "level", "price"]


def sample_features(samples: DataFrame, log: DataFrame, members: DataFrame, goods: DataFrame,
                    cutoff: datetime = CUTOFF) -> DataFrame:
    """Join samples with member, goods and member-goods behaviour features
    computed from the raw log's valid events strictly before ``cutoff``.

    Member and goods windows: pv and cart over 7 days, buy over 30 days;
    pair counts over 30 days; hours since the pair's last event; member level;
    goods price when valid.  Counts are 0, never null.  The log is read and
    de-duplicated once, into one row per pair; member and goods counts are sums
    of those, so the hot flash-sale goods contributes one row to the goods join
    however many events it has.
    """
    def count(action: str, days: int) -> Column:
        is_action = F.col("code") == ACTIONS.index(action) + 1
        return _count_if(is_action & _since(days, cutoff)).alias(f"{action}_{days}d")

    pairs = settled(coded_events(log, end=min(cutoff, CUTOFF)).groupBy("member_id", "goods_id").agg(
        count("pv", 7), count("cart", 7), count("buy", 30), count("pv", 30), count("fav", 30), count("cart", 30),
        F.max("event_time").alias("_last")))
    m = pairs.groupBy("member_id").agg(*[F.sum(c).alias(f"m_{c}") for c in ("pv_7d", "cart_7d", "buy_30d")])
    g = pairs.groupBy("goods_id").agg(*[F.sum(c).alias(f"g_{c}") for c in ("pv_7d", "buy_30d")])
    p = pairs.select("member_id", "goods_id", "_last", *[F.col(c).alias(f"p_{c}") for c in ("pv_30d", "fav_30d", "cart_30d")])
    price = F.when((F.col("price") > 0) & (F.col("price") < 1_000_000), F.col("price"))
    out = (samples.select("sample_id", "member_id", "goods_id", "split", "label")
           .join(m, "member_id", "left").join(g, "goods_id", "left")
           .join(p, ["member_id", "goods_id"], "left")
           .join(members.select("member_id", "level"), "member_id", "left")
           .join(goods.select("goods_id", price.alias("price")), "goods_id", "left"))
    counts = ["m_pv_7d", "m_cart_7d", "m_buy_30d", "g_pv_7d", "g_buy_30d", "p_pv_30d", "p_fav_30d", "p_cart_30d"]
    return out.select("sample_id", "member_id", "goods_id", "split", "label",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                      hours_between(ts_lit(cutoff), F.col("_last")).alias("p_hours_since"),
                      "level", "price")


def training_features(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """``sample_features`` over the raw tables of a data folder."""
    t = Tables(spark, base)
    return sample_features(t.samples, t.behavior_log, t.members, t.goods, cutoff)


def build_training_set(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """One feature row per sample (train and test) with label and split."""
    return training_features(spark, base, cutoff).select(
        "sample_id", "split", "label", *[c for c in FEATURE_COLUMNS if c not in ("level", "price")], "level", "price")


def write_training_set(spark: SparkSession, base: str, out: str, cutoff: datetime = CUTOFF) -> int:
    """Write the feature table to ``out`` partitioned by split; returns its row count."""
    build_training_set(spark, base, cutoff).write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).count()


# ---------------------------------------------------------------- folds and sampling

def assign_folds(spark: SparkSession, base: str, n: int = N_FOLDS, seed: int = 42) -> DataFrame:
    """Five repeatable folds of train samples, grouped by member."""
    s = Tables(spark, base).samples.filter(F.col("split") == "train")
    return member_folds(s, n, seed).select("sample_id", "member_id", "fold")


def stratified_folds(spark: SparkSession, base: str, n: int = N_FOLDS, seed: int = 42) -> DataFrame:
    """Folds in which each label's count differs by at most one between folds.

    Rows are put in a fixed order (label, hash of sample id, sample id) and
    dealt round-robin within each label; the order depends only on the data,
    so every run and partitioning gives the same folds.
    """
    s = train_rows(Tables(spark, base).samples).select("sample_id", "label")
    numbered = global_row_number(s, [F.col("label"), seeded_hash("sample_id", seed), F.col("sample_id")], "_rn")
    starts = s.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    first_rn = running_totals(starts, [F.col("label")], ["_n"]).select(
        "label", (F.col("cum__n") - F.col("_n")).alias("_before"))
    return (numbered.join(F.broadcast(first_rn), "label")
            .select("sample_id", "label", F.pmod(F.col("_rn") - F.col("_before") - 1, F.lit(n)).cast("int").alias("fold")))


def negative_downsample(spark: SparkSession, base: str, keep_per_mille: int = 100, seed: int = 42) -> DataFrame:
    """All positives with weight 1 and a repeatable tenth of negatives with
    weight 10, chosen by a hash of the sample id."""
    s = train_rows(Tables(spark, base).samples)
    keep_neg = F.pmod(seeded_hash("sample_id", seed), F.lit(1000)) < keep_per_mille
    w = 1000.0 / keep_per_mille
    return (s.filter((F.col("label") == 1) | ((F.col("label") == 0) & keep_neg))
            .select("sample_id", "label", F.when(F.col("label") == 1, 1.0).otherwise(w).alias("weight")))


def label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Member-goods pairs with both a positive and a negative train sample."""
    s = train_rows(Tables(spark, base).samples)
    return (s.groupBy("member_id", "goods_id")
            .agg(F.count(F.lit(1)).alias("n_samples"), _count_if(F.col("label") == 1).alias("n_pos"))
            .filter((F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n_samples"))))


# ---------------------------------------------------------------- encoders

def count_encode(spark: SparkSession, base: str) -> DataFrame:
    """How many train samples share each sample's goods; 0 when unseen."""
    s = Tables(spark, base).samples
    counts = s.filter(F.col("split") == "train").groupBy("goods_id").agg(F.count(F.lit(1)).alias("_c"))
    return (s.join(counts, "goods_id", "left")
            .select("sample_id", "goods_id", F.coalesce("_c", F.lit(0)).cast("bigint").alias("goods_count")))


def target_encode_oof(spark: SparkSession, base: str, strength: float = 10.0, n: int = N_FOLDS,
                      seed: int = 42) -> DataFrame:
    """Smoothed goods target encoding, (s + m * prior) / (n + m).

    A train row in fold k is encoded from train rows outside fold k only
    (totals minus the fold's own sums), so its own label and its fold's labels
    never reach it; test rows use all train rows.
    """
    s = Tables(spark, base).samples
    tr = member_folds(train_rows(s), n, seed)
    g_tot = tr.groupBy("goods_id").agg(F.count(F.lit(1)).alias("gn"), F.sum("label").alias("gs"))
    g_fold = tr.groupBy("goods_id", "fold").agg(F.count(F.lit(1)).alias("fn"), F.sum("label").alias("fs"))
    f_tot = tr.groupBy("fold").agg(F.count(F.lit(1)).alias("kn"), F.sum("label").alias("ks"))
    all_tot = tr.agg(F.count(F.lit(1)).alias("an"), F.sum("label").alias("as_"))

    train_part = (with_totals(tr.join(g_tot, "goods_id").join(g_fold, ["goods_id", "fold"]).join(f_tot, "fold"),
                              all_tot)
                  .select("sample_id", "split",
                          ((F.col("gs") - F.col("fs") + strength * (F.col("as_") - F.col("ks")) / (F.col("an") - F.col("kn")))
                           / (F.col("gn") - F.col("fn") + strength)).alias("te_goods")))
    test = s.filter(F.col("split") == "test")
    test_part = (with_totals(test.join(g_tot, "goods_id", "left"), all_tot)
                 .select("sample_id", "split",
                         ((F.coalesce("gs", F.lit(0)) + strength * F.col("as_") / F.col("an"))
                          / (F.coalesce("gn", F.lit(0)) + strength)).alias("te_goods")))
    return train_part.unionByName(test_part)


def group_mean_score(spark: SparkSession, base: str) -> DataFrame:
    """Score test samples by their goods' mean train label, falling back to
    the overall mean train label for unseen goods."""
    s = Tables(spark, base).samples
    tr = train_rows(s)
    g = tr.groupBy("goods_id").agg(F.avg("label").alias("_g"))
    overall = tr.agg(F.avg("label").alias("_all"))
    test = s.filter(F.col("split") == "test").join(g, "goods_id", "left")
    return with_totals(test, overall).select(
        "sample_id", F.coalesce("_g", "_all").cast("double").alias("prediction"), F.col("_g").isNotNull().alias("seen"))


def _feature_bins(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Samples with member level as text ('missing' when the member is
    unknown) and the pair's pv and cart counts before the cutoff."""
    t = Tables(spark, base)
    ev = valid_events(t.behavior_log).filter(F.col("event_time") < ts_lit(cutoff))
    a = F.col("action")
    pair = ev.groupBy("member_id", "goods_id").agg(_count_if(a == "pv").alias("pv"), _count_if(a == "cart").alias("cart"))
    return (t.samples.join(pair, ["member_id", "goods_id"], "left")
            .join(t.members.select("member_id", "level"), "member_id", "left")
            .select("sample_id", "split", "label",
                    F.coalesce(F.col("level").cast("string"), F.lit("missing")).alias("level"),
                    F.coalesce("pv", F.lit(0)).alias("pv"), F.coalesce("cart", F.lit(0)).alias("cart")))


def woe_iv(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Weight of evidence per bin and information value per feature (member
    level, and pair cart count binned 0, 1, 2+), with +0.5 smoothing."""
    s = _feature_bins(spark, base, cutoff).filter((F.col("split") == "train") & F.col("label").isNotNull())
    cart_bin = F.when(F.col("cart") >= 2, F.lit("2+")).otherwise(F.col("cart").cast("string"))
    longf = s.select("label", F.explode(F.array(
        F.struct(F.lit("level").alias("feature"), F.col("level").alias("bin")),
        F.struct(F.lit("pair_cart").alias("feature"), cart_bin.alias("bin")))).alias("fb")).select("label", "fb.*")
    per = longf.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"), _count_if(F.col("label") == 1).alias("n_pos"))
    per = per.withColumn("n_neg", F.col("n") - F.col("n_pos"))
    tot = per.groupBy("feature").agg(F.sum("n_pos").alias("_all_pos"), F.sum("n_neg").alias("_all_neg"))
    j = per.join(tot, "feature")
    dp = (F.col("n_pos") + 0.5) / F.col("_all_pos")
    dn = (F.col("n_neg") + 0.5) / F.col("_all_neg")
    j = j.withColumn("woe", F.log(dp / dn)).withColumn("_part", (dp - dn) * F.log(dp / dn))
    iv = j.groupBy("feature").agg(F.sum("_part").alias("iv"))
    return j.join(iv, "feature").select("feature", "bin", "n", "n_pos", "woe", "iv")


def psi_drift(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, floor: float = 1e-4) -> DataFrame:
    """Population stability index between train and test samples for member
    level and pair page views (binned 0, 1, 2, 3-5, 6+)."""
    s = _feature_bins(spark, base, cutoff)
    pv = F.col("pv")
    pv_bin = (F.when(pv == 0, "0").when(pv == 1, "1").when(pv == 2, "2").when(pv <= 5, "3-5").otherwise("6+"))
    longf = s.select("split", F.explode(F.array(
        F.struct(F.lit("level").alias("feature"), F.col("level").alias("bin")),
        F.struct(F.lit("pair_pv").alias("feature"), pv_bin.alias("bin")))).alias("fb")).select("split", "fb.*")
    per = longf.groupBy("feature", "bin").agg(_count_if(F.col("split") == "train").alias("_bin_train"),
                                              _count_if(F.col("split") == "test").alias("_bin_test"))
    tot = longf.groupBy("feature").agg(_count_if(F.col("split") == "train").alias("_all_train"),
                                       _count_if(F.col("split") == "test").alias("_all_test"))
    j = per.join(tot, "feature")
    a = F.greatest(F.col("_bin_train") / F.col("_all_train"), F.lit(floor))
    e = F.greatest(F.col("_bin_test") / F.col("_all_test"), F.lit(floor))
    return j.groupBy("feature").agg(F.sum((a - e) * F.log(a / e)).alias("psi"))


# ---------------------------------------------------------------- stand-in scores and metrics

def _train_with_pairs(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    t = Tables(spark, base)
    tr = train_rows(t.samples)
    return tr.join(pair_history(valid_events(t.behavior_log), tr.select("member_id", "goods_id").distinct(), cutoff),
                   ["member_id", "goods_id"], "left")


def recency_score(hours: Column) -> Column:
    """1 / (1 + hours since the pair's last event); 0 without an event."""
    return F.coalesce(1.0 / (1.0 + hours), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support, precision, recall and F1 of classes 0 and 1; ratios with a
    zero denominator are null."""
    y, p = F.col(label), F.col(prediction)
    cm = df.agg(_count_if((y == 1) & (p == 1)).alias("tp"), _count_if((y == 0) & (p == 1)).alias("fp"),
                _count_if((y == 1) & (p == 0)).alias("fn"), _count_if((y == 0) & (p == 0)).alias("tn"))

    def row(cls, correct, predicted_other, missed):
        c, po, m = F.col(correct), F.col(predicted_other), F.col(missed)
        prec = F.when(c + po > 0, c / (c + po))
        rec = F.when(c + m > 0, c / (c + m))
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec))
        return cm.select(F.lit(cls).alias("class"), (c + m).alias("support"), prec.alias("precision"),
                         rec.alias("recall"), f1.alias("f1"))

    return row(0, "tn", "fn", "fp").unionByName(row(1, "tp", "fp", "fn"))


def classification_metrics(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Per-class precision, recall and F1 of the rule 'the pair was carted in
    the 30 days before the cutoff' against train labels."""
    t = Tables(spark, base)
    tr = train_rows(t.samples)
    carted = (valid_events(t.behavior_log, start=days_before(cutoff, 30))
              .filter((F.col("action") == "cart") & (F.col("event_time") < ts_lit(cutoff)))
              .select("member_id", "goods_id").distinct().withColumn("prediction", F.lit(1)))
    rows = tr.join(carted, ["member_id", "goods_id"], "left").withColumn("prediction", F.coalesce("prediction", F.lit(0)))
    return classification_report(rows)


def auc_with_ties(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row (auc): the chance a random positive scores above a random
    negative, ties counting one half; null when a class is absent.

    Rows are reduced to one per distinct score, and the count of negatives
    below each score comes from a distributed running sum.
    """
    per = df.groupBy(F.col(score).alias("_s")).agg(_count_if(F.col(label) == 1).alias("_pos"),
                                                   _count_if(F.col(label) == 0).alias("_neg"))
    cum = running_totals(per, [F.col("_s").asc()], ["_neg"])
    below = F.col("cum__neg") - F.col("_neg")
    agg = cum.agg(F.sum(F.col("_pos") * (below + 0.5 * F.col("_neg"))).alias("_u"),
                  F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return agg.select(F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_u") / (F.col("_P") * F.col("_N"))).alias("auc"))


def log_loss(y: Column, p: Column, eps: float = 1e-15) -> Column:
    """Aggregate mean log loss with p clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q)))


def probability_metrics(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """ROC AUC and log loss of the recency score against train labels."""
    rows = _train_with_pairs(spark, base, cutoff).select("label", recency_score(F.col("hours_since")).alias("score"))
    basic = rows.agg(F.count(F.lit(1)).alias("n"), _count_if(F.col("label") == 1).alias("n_pos"),
                     log_loss(F.col("label"), F.col("score")).alias("logloss"))
    return with_totals(basic, auc_with_ties(rows)).select("n", "n_pos", "auc", "logloss")


def best_f1_threshold(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """The score threshold t (predict 1 when score >= t) with the highest F1
    of class 1, among equal F1 the largest t; candidate thresholds are the
    distinct scores."""
    per = df.groupBy(F.col(score).alias("threshold")).agg(_count_if(F.col(label) == 1).alias("_pos"),
                                                          _count_if(F.col(label) == 0).alias("_neg"))
    cum = running_totals(per, [F.col("threshold").desc()], ["_pos", "_neg"])
    P = F.col("_P")
    j = with_totals(cum, per.agg(F.sum("_pos").alias("_P")))
    tp, fp = F.col("cum__pos"), F.col("cum__neg")
    j = j.select("threshold", F.when(tp + fp + P > 0, 2 * tp / (tp + fp + P)).alias("f1"),
                 F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                 F.when(P > 0, tp / P).alias("recall"))
    best = j.agg(F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                          F.struct(F.coalesce("f1", F.lit(-1.0)), F.col("threshold"))).alias("b"))
    return best.select("b.threshold", "b.f1", "b.precision", "b.recall")


def f1_threshold_search(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Best F1 threshold for the recency score on train labels."""
    rows = _train_with_pairs(spark, base, cutoff).select("label", recency_score(F.col("hours_since")).alias("score"))
    return best_f1_threshold(rows)


def blend(spark: SparkSession, base: str, cutoff: datetime = CUTOFF,
          weights: tuple[float, float, float] = (0.5, 0.3, 0.2), strength: float = 20.0) -> DataFrame:
    """Weighted blend of three scores for each test sample: the goods' mean
    train label, the goods' smoothed conversion rate and the pair's recency
    score; missing parts drop out and the weights are renormalized."""
    t = Tables(spark, base)
    s = t.samples
    ev = valid_events(t.behavior_log)
    g_mean = train_rows(s).groupBy("goods_id").agg(F.avg("label").alias("_a"))
    a = F.col("action")
    g = ev.groupBy("goods_id").agg(_count_if(a == "pv").alias("_pv"), _count_if(a == "buy").alias("_buy"))
    prior = g.agg((F.sum("_buy") / F.sum("_pv")).alias("_prior"))
    cvr = with_totals(g, prior).select("goods_id", ((F.col("_buy") + strength * F.col("_prior"))
                                                    / (F.col("_pv") + strength)).alias("_b"))
    test = s.filter(F.col("split") == "test")
    hist = pair_history(ev, test.select("member_id", "goods_id").distinct(), cutoff)
    j = (test.join(g_mean, "goods_id", "left").join(cvr, "goods_id", "left")
         .join(hist.select("member_id", "goods_id", "hours_since"), ["member_id", "goods_id"], "left")
         .withColumn("_c", recency_score(F.col("hours_since"))))
    wa, wb, wc = weights
    num = (F.coalesce(wa * F.col("_a"), F.lit(0.0)) + F.coalesce(wb * F.col("_b"), F.lit(0.0)) + wc * F.col("_c"))
    den = (F.when(F.col("_a").isNotNull(), wa).otherwise(0.0) + F.when(F.col("_b").isNotNull(), wb).otherwise(0.0) + wc)
    return j.select("sample_id", (num / den).alias("blended"))


# ---------------------------------------------------------------- samples from the log

def sliding_window_samples(spark: SparkSession, base: str) -> DataFrame:
    """Labelled member-goods pairs for every Monday from 2026-03-09 to the end of the log.

    Features come from the week before the cutoff, the label from the week
    after it: 1 if the member then buys the goods, null for the last cutoff.
    Weeks don't overlap, so each event is counted once and the label is read
    from the pair's next week.
    """
    def count(action: str) -> Column:
        return _count_if(F.col("code") == ACTIONS.index(action) + 1).alias(f"n_{action}")

    pairs = (coded_events(Tables(spark, base).behavior_log)
             .withColumn("cutoff", F.next_day(utc_date(F.col("event_time")), "Mon"))
             .groupBy("cutoff", "member_id", "goods_id")
             .agg(*[count(a) for a in ("pv", "fav", "cart", "buy")], F.max("event_time").alias("last"))
             .transform(settled))
    members = pairs.groupBy("cutoff", "member_id").agg(F.expr("sum(n_pv + n_fav + n_cart + n_buy)").alias("m_events"))
    goods = pairs.groupBy("cutoff", "goods_id").agg(F.count("*").alias("g_members"))
    bought = (pairs.filter("n_buy > 0")
              .select(F.date_sub("cutoff", 7).alias("cutoff"), "member_id", "goods_id", F.lit(1).alias("bought")))
    since = (F.unix_date("cutoff") * F.lit(86_400_000_000) - F.unix_micros("last")) / F.lit(3_600_000_000)
    last = F.lit(CUTOFF.date())
    return (pairs.filter(F.col("cutoff") >= F.lit(FIRST_CUTOFF))
            .join(bought, ["cutoff", "member_id", "goods_id"], "left")
            .join(members, ["cutoff", "member_id"], "left").join(goods, ["cutoff", "goods_id"], "left")
            .select("cutoff", "member_id", "goods_id", "n_pv", "n_fav", "n_cart", "n_buy", since.alias("hours_since"),
                    "m_events", "g_members",
                    F.when(F.col("cutoff") < last, F.coalesce("bought", F.lit(0))).alias("label")))


def write_sliding_window_samples(spark: SparkSession, base: str, out: str) -> None:
    """Write the samples as a new Parquet table with one folder per cutoff."""
    sliding_window_samples(spark, base).write.partitionBy("cutoff").parquet(out)
