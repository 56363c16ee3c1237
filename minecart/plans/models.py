"""Model jobs: purchase classifiers, out-of-fold scores, stacking, drift
checks, spend regression, member segments and the GMV forecast.

All training runs in ``pyspark.ml``: features are assembled into vectors by
Spark, fitted estimators are distributed, and scores come back as columns of
the scored DataFrame.  Model inputs are aggregated tables (one row per
sample, member or category-day), so their size follows the number of
entities, not the number of events; the per-entity aggregation is the heavy
part and stays in the SQL engine.

Folds are member buckets (``member_folds``), so a member's samples are never
split between fitting and scoring.  Every estimator has a fixed seed, which
makes the same input and settings give the same output.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minecart.functions.time import CUTOFF, LOG_START, instant, ts_lit, utc_date
from minecart.operators.ranking import with_totals
from minecart.operators.tree import ancestor_closure, roots
from minecart.plans.samples import N_FOLDS, auc_with_ties, member_folds, sample_features, train_rows
from minecart.session import settled
from minecart.sources.events import valid_events
from minecart.sources.tables import Tables
from minecart.sources.trades import current_trades, paid_trades

SEED = 42

COUNT_FEATURES = ["m_pv_7d", "m_cart_7d", "m_buy_30d", "g_pv_7d", "g_buy_30d", "p_pv_30d", "p_fav_30d",
                  "p_cart_30d"]
MODEL_FEATURES = [*COUNT_FEATURES, "p_hours_since", "p_never", "level", "price", "price_missing"]

# Flags for missing values, with the feature that each belongs to.
MISSING_FLAGS = {"p_never": "p_hours_since", "price_missing": "price"}

# Hours from the start of the event log to the cutoff: the value used for
# "hours since the pair's last event" when the pair has no event.
_NO_EVENT_HOURS = (CUTOFF - LOG_START).total_seconds() / 3600


def model_columns(features: DataFrame) -> DataFrame:
    """Numeric model inputs from ``sample_features``: log counts, recency with
    a flag for pairs without events, level, log price with a missing flag.
    Nulls become explicit values, so no row is dropped by the assembler."""
    cols = [F.log1p(F.col(c).cast("double")).alias(c) for c in COUNT_FEATURES]
    hours = F.col("p_hours_since").cast("double")
    cols += [F.log1p(F.coalesce(hours, F.lit(_NO_EVENT_HOURS))).alias("p_hours_since"),
             hours.isNull().cast("double").alias("p_never"),
             F.coalesce(F.col("level").cast("double"), F.lit(0.0)).alias("level"),
             F.log1p(F.coalesce(F.col("price"), F.lit(0.0))).alias("price"),
             F.col("price").isNull().cast("double").alias("price_missing")]
    return features.select("sample_id", "member_id", "goods_id", "split",
                           F.col("label").cast("double").alias("label"), *cols)


def sample_model_table(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """All samples with model inputs and their member fold."""
    t = Tables(spark, base)
    feats = sample_features(t.samples, t.behavior_log, t.members, t.goods, cutoff)
    return member_folds(model_columns(feats))


def classifier(family: str = "gbt", label: str = "label", features: list[str] | None = None,
               **params) -> Pipeline:
    """A fitted-on-demand classifier pipeline over the named feature columns.

    ``family`` is ``linear`` (standardized logistic regression), ``forest``
    (random forest) or ``gbt`` (gradient-boosted trees).
    """
    cols = features or MODEL_FEATURES
    stages = [VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="keep")]
    if family == "linear":
        stages.append(StandardScaler(inputCol="_raw", outputCol="_x"))
        est = LogisticRegression(featuresCol="_x", labelCol=label, maxIter=100,
                                 regParam=params.get("regParam", 0.01), elasticNetParam=0.0)
    elif family == "forest":
        stages[0].setOutputCol("_x")
        est = RandomForestClassifier(featuresCol="_x", labelCol=label, seed=SEED,
                                     numTrees=params.get("numTrees", 100), maxDepth=params.get("maxDepth", 6))
    elif family == "gbt":
        stages[0].setOutputCol("_x")
        est = GBTClassifier(featuresCol="_x", labelCol=label, seed=SEED,
                            maxIter=params.get("maxIter", 40), maxDepth=params.get("maxDepth", 4),
                            stepSize=params.get("stepSize", 0.1))
    else:
        raise ValueError(f"unknown model family {family!r}")
    est.setProbabilityCol("_prob").setRawPredictionCol("_rawpred").setPredictionCol("_pred")
    return Pipeline(stages=[*stages, est])


def positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("_prob"))[1]


def _scores(model, rows: DataFrame, name: str = "score") -> DataFrame:
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, positive_probability(scored).alias(name))


def _persisted(df: DataFrame) -> DataFrame:
    """Keep a table that several fits read; it is recomputed from its
    lineage if an executor holding part of it is lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


#: Samples in a part, about, from which learning takes longer than starting its task.
PART_ROWS = 200_000


def _gathered(samples: DataFrame, fits: int = 1) -> DataFrame:
    """Keep samples to learn from in one part per core, or fewer where ``fits`` models learn side by side.

    Boosted trees take hundreds of short jobs, each with a task for every part
    whose result goes to the driver, so small parts cost more than the learning.
    """
    parts = samples.sparkSession.sparkContext.defaultParallelism
    kept = _persisted(samples.repartition(parts, "member_id").sortWithinPartitions("sample_id"))
    if fits == 1:
        return kept
    return kept.coalesce(min(parts, max(-(-parts // fits), -(-kept.count() // PART_ROWS))))


# ---------------------------------------------------------------- purchase classifier

def classify(spark: SparkSession, base: str, family: str = "gbt", cutoff: datetime = CUTOFF) -> DataFrame:
    """Probability of purchase for every test sample from a classifier of
    the chosen family trained on labelled train samples."""
    table = sample_model_table(spark, base, cutoff)
    model = classifier(family).fit(_gathered(train_rows(table)))
    test = table.filter(F.col("split") == "test")
    return (_scores(model, test, "probability")
            .select("sample_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("predicted")))


def holdout_auc(table: DataFrame, family: str = "gbt", holdout_fold: int = 0, **params) -> float | None:
    """AUC on one member fold (a fifth of train members) of a model fitted on the rest."""
    train = train_rows(table)
    model = classifier(family, **params).fit(train.filter(F.col("fold") != holdout_fold))
    scored = _scores(model, train.filter(F.col("fold") == holdout_fold))
    return auc_with_ties(scored).first()["auc"]


def out_of_fold_scores(table: DataFrame, family: str = "gbt", label: str = "label",
                       features: list[str] | None = None, name: str = "oof_score", **params) -> DataFrame:
    """Score every row of ``table`` by a model fitted on the other folds.

    One distributed fit per fold, all side by side; a row's score never
    depends on the labels of its own fold.
    """
    @inheritable_thread_target(table.sparkSession)
    def scored(k: int) -> DataFrame:
        model = classifier(family, label, features, **params).fit(table.filter(F.col("fold") != k))
        return _scores(model, table.filter(F.col("fold") == k), name)

    with ThreadPool(N_FOLDS) as pool:
        parts = pool.map(scored, range(N_FOLDS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold_predict(spark: SparkSession, base: str, family: str = "gbt",
                        cutoff: datetime = CUTOFF) -> DataFrame:
    """Out-of-fold purchase score of every labelled train sample."""
    train = _gathered(train_rows(sample_model_table(spark, base, cutoff)))
    return out_of_fold_scores(train, family).select("sample_id", "fold", "oof_score")


STACK_BASES = ("linear", "gbt")


def stacking(spark: SparkSession, base: str, bases: tuple[str, ...] = STACK_BASES,
             cutoff: datetime = CUTOFF) -> DataFrame:
    """Test-sample scores from a logistic meta model over base-model scores.

    The meta model learns only from out-of-fold scores of the train samples;
    test samples carry the scores of base models fitted on all train samples.
    """
    table = sample_model_table(spark, base, cutoff)
    train = _gathered(train_rows(table), N_FOLDS)
    test = table.filter(F.col("split") == "test")
    oof = train.select("sample_id", "fold", "label")
    for fam in bases:
        scores = out_of_fold_scores(train, fam, name=f"s_{fam}").select("sample_id", f"s_{fam}")
        oof = oof.join(scores, "sample_id")
        full = classifier(fam).fit(train)
        test = _scores(full, test, f"s_{fam}")
    meta_inputs = [f"s_{fam}" for fam in bases]
    meta = classifier("linear", features=meta_inputs, regParam=0.0).fit(oof)
    return _scores(meta, test.select("sample_id", *meta_inputs)).select("sample_id", "score")


def stacking_check(spark: SparkSession, base: str, bases: tuple[str, ...] = STACK_BASES,
                   holdout_fold: int = 0, cutoff: datetime = CUTOFF) -> dict[str, float | None]:
    """AUC of each base model and of the meta model on a fold the meta model
    did not see; the base scores there are out-of-fold scores."""
    train = _gathered(train_rows(sample_model_table(spark, base, cutoff)), N_FOLDS)
    oof = train.select("sample_id", "fold", "label")
    for fam in bases:
        oof = oof.join(out_of_fold_scores(train, fam, name=f"s_{fam}").select("sample_id", f"s_{fam}"),
                       "sample_id")
    oof = _persisted(oof)
    meta_inputs = [f"s_{fam}" for fam in bases]
    meta = classifier("linear", features=meta_inputs, regParam=0.0).fit(oof.filter(F.col("fold") != holdout_fold))
    held = oof.filter(F.col("fold") == holdout_fold)
    result = {fam: auc_with_ties(held, score=f"s_{fam}").first()["auc"] for fam in bases}
    result["meta"] = auc_with_ties(_scores(meta, held)).first()["auc"]
    return result


# ---------------------------------------------------------------- diagnostics

def _importances(model, features: list[str]) -> list[tuple[str, float]]:
    weights = model.stages[-1].featureImportances.toArray()
    return sorted(zip(features, (float(w) for w in weights)), key=lambda fw: (-fw[1], fw[0]))


def adversarial_validation(spark: SparkSession, base: str, cutoff: datetime = CUTOFF, **params) -> DataFrame:
    """How well boosted trees tell test samples from train samples.

    Target 1 for test rows; out-of-fold scores over the five member folds
    give the AUC, and the feature with the largest importance in a fit on
    all samples is reported as the main source of drift.  ``params`` are
    settings of the trees.
    """
    table = _gathered(sample_model_table(spark, base, cutoff)
                      .withColumn("is_test", (F.col("split") == "test").cast("double")), N_FOLDS)
    oof = out_of_fold_scores(table, "gbt", label="is_test", name="score", **params)
    auc = auc_with_ties(oof, label="is_test").first()["auc"]
    weights: dict[str, float] = {}
    for name, weight in _importances(classifier("gbt", label="is_test", **params).fit(table), MODEL_FEATURES):
        weights[MISSING_FLAGS.get(name, name)] = weights.get(MISSING_FLAGS.get(name, name), 0.0) + weight
    top = min(weights, key=lambda name: (-weights[name], name))
    counts = table.agg(F.sum(1 - F.col("is_test")).cast("bigint").alias("n_train"),
                       F.sum("is_test").cast("bigint").alias("n_test"))
    return counts.select("n_train", "n_test", F.lit(auc).cast("double").alias("auc"),
                         F.lit(top).alias("top_feature"))


def feature_importance(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Features of the purchase classifier ranked by boosted-tree importance
    (share of impurity reduction, summing to one)."""
    table = _gathered(train_rows(sample_model_table(spark, base, cutoff)))
    ranked = _importances(classifier("gbt").fit(table), MODEL_FEATURES)
    rows = [(name, weight, i + 1) for i, (name, weight) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


SEARCH_GRID = (
    ("linear", {"regParam": 0.001}),
    ("linear", {"regParam": 0.1}),
    ("gbt", {"maxDepth": 3, "maxIter": 30}),
    ("gbt", {"maxDepth": 5, "maxIter": 30}),
    ("forest", {"maxDepth": 6, "numTrees": 60}),
)


def hyperparameter_search(spark: SparkSession, base: str, grid=SEARCH_GRID,
                          cutoff: datetime = CUTOFF) -> DataFrame:
    """Cross-validated AUC of each model setting over the member folds.

    Each setting is scored by the AUC of its out-of-fold scores over all
    labelled train samples; the best setting has rank 1.
    """
    train = _gathered(train_rows(sample_model_table(spark, base, cutoff)), N_FOLDS)
    rows = []
    for family, params in grid:
        oof = out_of_fold_scores(train, family, name="score", **params)
        auc = auc_with_ties(oof).first()["auc"]
        setting = ", ".join(f"{k}={v}" for k, v in sorted(params.items()))
        rows.append((family, setting, auc))
    ranked = sorted(rows, key=lambda r: (-(r[2] or 0.0), r[0], r[1]))
    out = [(f, s, a, i + 1, i == 0) for i, (f, s, a) in enumerate(ranked)]
    return spark.createDataFrame(out, "family string, params string, cv_auc double, rank int, best boolean")


# ---------------------------------------------------------------- submission

def purchase_submission(spark: SparkSession, base: str, cutoff: datetime = CUTOFF,
                        family: str = "gbt") -> DataFrame:
    """Purchase score of every test sample from a classifier trained on all
    labelled train samples, with member trade history added to the sample
    features.  Test labels are never read."""
    return _submission_scores(_submission_table(spark, base, cutoff), family)


def _submission_table(spark: SparkSession, base: str, cutoff: datetime) -> DataFrame:
    t = Tables(spark, base)
    c = instant(cutoff)
    paid = paid_trades(t.trades).filter(F.col("created_at") < ts_lit(c))
    history = paid.groupBy("member_id").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("m_paid_trades"),
        F.log1p(F.sum("pay_amount").cast("double")).alias("m_paid_spend"))
    table = sample_model_table(spark, base, cutoff).join(history, "member_id", "left")
    return table.fillna(0.0, ["m_paid_trades", "m_paid_spend"])


SUBMISSION_FEATURES = [*MODEL_FEATURES, "m_paid_trades", "m_paid_spend"]


def _submission_scores(table: DataFrame, family: str) -> DataFrame:
    model = classifier(family, features=SUBMISSION_FEATURES).fit(_gathered(train_rows(table)))
    test = table.filter(F.col("split") == "test").select(
        "sample_id", *SUBMISSION_FEATURES)
    return _scores(model, test).select("sample_id", "score")


def run_purchase_submission(spark: SparkSession, base: str, out: str, cutoff: datetime = CUTOFF,
                            family: str = "gbt", holdout_fold: int = 0) -> dict:
    """Write ``<out>/submission.csv`` (header ``sample_id,score``) and
    ``<out>/holdout_report.csv``, and return the latter's row; see ``submission_report``."""
    table = _persisted(_submission_table(spark, base, cutoff))
    scores = _submission_scores(table, family)
    (scores.write.mode("overwrite").option("header", True)
     .csv(os.path.join(out, "submission.csv")))
    report = submission_report(table, family, holdout_fold)
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out, "holdout_report.csv"))
    table.unpersist()
    return report.first().asDict()


def submission_report(table: DataFrame, family: str = "gbt", holdout_fold: int = 0) -> DataFrame:
    """One row on how the submission's classifier does on members that a second fit never saw.

    Returns (n_train, n_holdout, n_positive, auc); ``auc`` is null when there
    is nothing to learn from or the held-out samples lack a class.
    """
    labelled = train_rows(table)
    train, held = labelled.filter(F.col("fold") != holdout_fold), labelled.filter(F.col("fold") == holdout_fold)
    counts = labelled.agg(F.count_if(F.col("fold") != holdout_fold).alias("n_train"),
                          F.count_if(F.col("fold") == holdout_fold).alias("n_holdout"),
                          F.count_if((F.col("fold") == holdout_fold) & (F.col("label") == 1)).alias("n_positive"))
    if train.isEmpty():
        return counts.withColumn("auc", F.lit(None).cast("double"))
    scores = _scores(classifier(family, features=SUBMISSION_FEATURES).fit(_gathered(train)), held)
    return settled(with_totals(counts, auc_with_ties(scores)))


def purchase_prediction_submission(spark: SparkSession, base: str) -> DataFrame:
    return purchase_submission(spark, base)


def purchase_prediction_submission_report(spark: SparkSession, base: str) -> DataFrame:
    """``submission_report`` of the submission for the week after the log ends."""
    return submission_report(settled(_submission_table(spark, base, CUTOFF)))


# ---------------------------------------------------------------- spend regression

MAY = datetime(2026, 5, 1)
JUNE = datetime(2026, 6, 1)
SPEND_FEATURES = ["n_pv", "n_fav", "n_cart", "n_buy", "active_days", "n_paid", "paid_spend",
                  "days_since_paid", "level"]


def member_spend_table(spark: SparkSession, base: str, start: datetime = MAY,
                       end: datetime = JUNE) -> DataFrame:
    """Per member active before ``start``: behaviour and paid-trade features
    from before ``start`` and the paid spend of trades created in [start, end)."""
    t = Tables(spark, base)
    s, e = instant(start), instant(end)
    ev = valid_events(t.behavior_log).filter(F.col("event_time") < ts_lit(s))
    a = F.col("action")
    behaviour = ev.groupBy("member_id").agg(
        *[F.sum((a == x).cast("long")).alias(f"n_{x}") for x in ("pv", "fav", "cart", "buy")],
        F.countDistinct(utc_date("event_time")).alias("active_days"))
    paid = paid_trades(t.trades)
    before = paid.filter(F.col("created_at") < ts_lit(s)).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_paid"), F.sum("pay_amount").cast("double").alias("paid_spend"),
        F.datediff(F.lit(s.date()), utc_date(F.max("created_at"))).alias("days_since_paid"))
    target = (paid.filter((F.col("created_at") >= ts_lit(s)) & (F.col("created_at") < ts_lit(e)))
              .groupBy("member_id").agg(F.sum("pay_amount").cast("double").alias("target")))
    traded = current_trades(t.trades).filter(F.col("created_at") < ts_lit(s)).select("member_id")
    active = behaviour.select("member_id").unionByName(traded).distinct()
    table = (active.join(behaviour, "member_id", "left").join(before, "member_id", "left")
             .join(target, "member_id", "left")
             .join(t.members.select("member_id", "level"), "member_id", "left"))
    logs = [F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c)
            for c in ("n_pv", "n_fav", "n_cart", "n_buy", "active_days", "n_paid", "paid_spend")]
    return member_folds(table.select(
        "member_id", *logs,
        F.coalesce(F.col("days_since_paid").cast("double"), F.lit(365.0)).alias("days_since_paid"),
        F.coalesce(F.col("level").cast("double"), F.lit(0.0)).alias("level"),
        F.coalesce(F.col("target"), F.lit(0.0)).alias("target")))


def spend_regressor() -> Pipeline:
    """Random forest of shallow trees with at least 20 members per leaf.

    Spend is heavy-tailed: a few large buyers dominate squared error, and
    leaves that small would fit them alone.  Averaging many trees with large
    leaves keeps predictions near group means, which beats boosted trees on
    held-out members.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=SPEND_FEATURES, outputCol="_x", handleInvalid="keep"),
        RandomForestRegressor(featuresCol="_x", labelCol="target", predictionCol="_pred", seed=SEED,
                              numTrees=100, maxDepth=5, minInstancesPerNode=20)])


def regress(spark: SparkSession, base: str) -> DataFrame:
    """Predicted May paid spend of every member active before May, never below zero."""
    table = member_spend_table(spark, base)
    model = spend_regressor().fit(table)
    return model.transform(table).select("member_id", F.greatest(F.col("_pred"), F.lit(0.0)).alias("prediction"))


def regress_holdout(spark: SparkSession, base: str, holdout_fold: int = 0) -> DataFrame:
    """One row on a fifth of the members that the regressor didn't learn from.

    Returns (n_train, n_holdout, rmse_model, rmse_mean): the error of the
    regressor and that of the mean training target.  Errors are null when a
    part is empty.
    """
    table = settled(member_spend_table(spark, base))
    train, held = table.filter(F.col("fold") != holdout_fold), table.filter(F.col("fold") == holdout_fold)
    n_train, mean = train.agg(F.count("*"), F.avg("target")).first()
    if n_train:
        held = spend_regressor().fit(train).transform(held).withColumn("_p", F.greatest("_pred", F.lit(0.0)))
    else:
        held = held.withColumn("_p", F.lit(None).cast("double"))
    return held.agg(F.lit(n_train).cast("bigint").alias("n_train"), F.count("*").alias("n_holdout"),
                    F.sqrt(F.avg((F.col("_p") - F.col("target")) ** 2)).alias("rmse_model"),
                    F.sqrt(F.avg((F.lit(mean).cast("double") - F.col("target")) ** 2)).alias("rmse_mean"))


# ---------------------------------------------------------------- member segments

SEGMENT_PARTITIONS = 64
SEGMENT_FEATURES = ["n_pv", "n_fav", "n_cart", "n_buy", "active_days", "n_paid", "paid_spend", "level"]


def member_clusters(spark: SparkSession, base: str, k: int = 8, cutoff: datetime = CUTOFF) -> DataFrame:
    """k-means segments of members with events before ``cutoff``.

    Counts and spend are log-scaled and every feature standardized, so no
    single unit dominates the squared distance.
    """
    t = Tables(spark, base)
    c = instant(cutoff)
    ev = valid_events(t.behavior_log).filter(F.col("event_time") < ts_lit(c))
    a = F.col("action")
    behaviour = ev.groupBy("member_id").agg(
        *[F.sum((a == x).cast("long")).alias(f"n_{x}") for x in ("pv", "fav", "cart", "buy")],
        F.countDistinct(utc_date("event_time")).alias("active_days"))
    paid = (paid_trades(t.trades).filter(F.col("created_at") < ts_lit(c)).groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("n_paid"), F.sum("pay_amount").cast("double").alias("paid_spend")))
    table = (behaviour.join(paid, "member_id", "left")
             .join(t.members.select("member_id", "level"), "member_id", "left"))
    table = table.select("member_id", *[F.log1p(F.coalesce(F.col(x).cast("double"), F.lit(0.0))).alias(x)
                                        for x in SEGMENT_FEATURES[:-1]],
                         F.coalesce(F.col("level").cast("double"), F.lit(0.0)).alias("level"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=SEED, maxIter=50)])
    # A fixed number of sorted partitions gives k-means the same start however
    # the session shuffles; clusters are numbered by their centres.
    table = _persisted(table.repartition(SEGMENT_PARTITIONS, "member_id").sortWithinPartitions("member_id"))
    model = pipeline.fit(table)
    centres = [tuple(c) for c in model.stages[-1].clusterCenters()]
    number = F.array(*[F.lit(sorted(centres).index(c)) for c in centres])
    return model.transform(table).select("member_id", F.get(number, F.col("cluster")).cast("int").alias("cluster"))


# ---------------------------------------------------------------- GMV forecast

HORIZON = 7
FORECAST_FEATURES = ["mean_28", "mean_7", "same_weekday", "horizon"]


def root_daily_gmv(spark: SparkSession, base: str, end: datetime = CUTOFF) -> DataFrame:
    """Paid GMV per root category and UTC day before ``end``, empty days as zero.

    Trades whose category chain does not reach a root are left out.  The
    day grid runs from each root's first paid day to the day before ``end``.
    """
    t = Tables(spark, base)
    root_of = roots(ancestor_closure(t.categories)).select(
        F.col("node").alias("category_id"), F.col("root").cast("int").alias("root_category_id"))
    paid = (paid_trades(t.trades).filter(F.col("created_at") < ts_lit(instant(end)))
            .join(t.goods.select("goods_id", "category_id"), "goods_id")
            .join(F.broadcast(root_of), "category_id"))
    daily = paid.groupBy("root_category_id", utc_date("created_at").alias("day")).agg(
        F.sum("pay_amount").cast("double").alias("gmv"))
    last_day = instant(end).date() - timedelta(days=1)
    grid = (daily.groupBy("root_category_id").agg(F.min("day").alias("first"))
            .select("root_category_id", F.explode(F.sequence("first", F.lit(last_day))).alias("day")))
    return grid.join(daily, ["root_category_id", "day"], "left").fillna(0.0, ["gmv"])


def _origin_features(daily: DataFrame) -> DataFrame:
    """Per root and forecast origin (a day whose GMV is known): trailing
    28- and 7-day means ending at the origin and the last seven days' values."""
    w = Window.partitionBy("root_category_id").orderBy("day")
    feats = daily.select(
        "root_category_id", F.col("day").alias("origin"),
        F.avg("gmv").over(w.rowsBetween(-27, 0)).alias("mean_28"),
        F.avg("gmv").over(w.rowsBetween(-6, 0)).alias("mean_7"),
        F.array(*[F.lag("gmv", 6 - i).over(w) for i in range(7)]).alias("last_7"))
    return feats


def _horizon_rows(origins: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per origin and step h = 1..horizon; ``same_weekday`` is the last
    value of the target's weekday that is known at the origin."""
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    rows = origins.select("*", h)
    same = F.coalesce(F.element_at("last_7", F.pmod(F.col("horizon") - 1, F.lit(7)) + 1), F.col("mean_7"))
    return rows.select("root_category_id", "origin", F.date_add("origin", F.col("horizon")).alias("day"),
                       "mean_28", "mean_7", same.alias("same_weekday"), F.col("horizon").cast("double"))


def _forecaster() -> Pipeline:
    """Ridge regression solved in one pass over the (root, origin, step)
    rows; the normal equations are only as wide as the feature list."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="gmv", predictionCol="_pred", regParam=0.1,
                         elasticNetParam=0.0, solver="normal")])


def _fit_forecast(daily: DataFrame, until: date, horizon: int):
    """Fit on origins whose targets all fall before ``until``."""
    rows = _horizon_rows(_origin_features(daily), horizon)
    train = (rows.join(daily, ["root_category_id", "day"])
             .filter(F.col("day") < F.lit(until)))
    return _forecaster().fit(_persisted(train))


def forecast_from(daily: DataFrame, origin: date, horizon: int = HORIZON) -> DataFrame:
    """Forecasts for the ``horizon`` days after ``origin`` from a model fitted
    on days up to ``origin``."""
    known = daily.filter(F.col("day") <= F.lit(origin))
    model = _fit_forecast(known, origin + timedelta(days=1), horizon)
    at_origin = _horizon_rows(_origin_features(known).filter(F.col("origin") == F.lit(origin)), horizon)
    return model.transform(at_origin).select(
        "root_category_id", "day", F.greatest(F.col("_pred"), F.lit(0.0)).alias("forecast"))


def gmv_forecast(spark: SparkSession, base: str, end: datetime = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Daily paid GMV forecast per root category for the ``horizon`` days from ``end``."""
    daily = _persisted(root_daily_gmv(spark, base, end))
    return forecast_from(daily, instant(end).date() - timedelta(days=1), horizon)


def gmv_forecast_backtest(spark: SparkSession, base: str, end: datetime = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """One row on the last ``horizon`` days of the data, summed over days and root categories.

    Returns (actual_gmv, model_error, mean_error): paid GMV, and the total
    absolute error of a forecast fitted on the days before and of each
    root's mean over the 28 days before.
    """
    daily = settled(root_daily_gmv(spark, base, end))
    origin = instant(end).date() - timedelta(days=horizon + 1)
    known = F.col("day") <= F.lit(origin)
    month = daily.filter(known & (F.col("day") > F.lit(origin - timedelta(days=28))))
    means = month.groupBy("root_category_id").agg((F.sum("gmv") / 28).alias("mean"))
    tested = daily.filter(~known).join(means, "root_category_id", "left")
    if daily.filter(known).isEmpty():
        tested = tested.withColumn("forecast", F.lit(0.0))
    else:
        tested = tested.join(forecast_from(daily, origin, horizon), ["root_category_id", "day"], "left")

    def error(name: str) -> Column:
        return F.coalesce(F.sum(F.abs(F.coalesce(name, F.lit(0.0)) - F.col("gmv"))), F.lit(0.0))

    return tested.agg(F.coalesce(F.sum("gmv"), F.lit(0.0)).cast("decimal(22,2)").alias("actual_gmv"),
                      error("forecast").alias("model_error"), error("mean").alias("mean_error"))


def run_gmv_forecast(spark: SparkSession, base: str, out: str, horizon: int = HORIZON,
                     end: datetime = CUTOFF) -> dict:
    """Write ``<out>/gmv_forecast`` (Parquet) and return the row of ``gmv_forecast_backtest``."""
    gmv_forecast(spark, base, end, horizon).write.mode("overwrite").parquet(os.path.join(out, "gmv_forecast"))
    return gmv_forecast_backtest(spark, base, end, horizon).first().asDict()
