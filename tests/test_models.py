"""Model jobs: output shape, quality on held-out members, and their laws."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from minecart.plans import models
from minecart.plans.samples import FEATURE_COLUMNS, train_rows
from tests.conftest import duck


def test_classify_scores_every_test_sample(spark, sf001):
    out = models.classify(spark, sf001, family="linear")
    rows = out.collect()
    n_test = spark.read.parquet(os.path.join(sf001, "samples.parquet")).filter("split = 'test'").count()
    assert len(rows) == n_test == len({r.sample_id for r in rows})
    assert all(0.0 <= r.probability <= 1.0 and r.predicted == int(r.probability >= 0.5) for r in rows)


def test_classifier_beats_quality_bar_on_held_out_members(spark, sf001):
    table = models.sample_model_table(spark, sf001)
    positives = train_rows(table).filter((F.col("fold") == 0) & (F.col("label") == 1)).count()
    auc = models.holdout_auc(table, "linear")
    if positives >= 100:
        assert auc >= 0.65
    assert auc is not None and auc > 0.5


def test_out_of_fold_score_ignores_labels_of_its_fold(spark, sf001):
    train = train_rows(models.sample_model_table(spark, sf001)).cache()
    flipped = train.withColumn("label", F.when(F.col("fold") == 2, 1.0 - F.col("label")).otherwise(F.col("label")))
    a = models.out_of_fold_scores(train, "linear").filter("fold = 2").select("sample_id", "oof_score")
    b = models.out_of_fold_scores(flipped, "linear").filter("fold = 2").select("sample_id", "oof_score")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == train.filter("fold = 2").count()


def test_regressor_beats_training_mean(spark, sf001):
    report = models.regress_holdout(spark, sf001).first()
    assert report.rmse_model < report.rmse_mean and report.n_train > report.n_holdout > 0
    assert models.regress(spark, sf001).filter("prediction < 0").count() == 0


def test_member_clusters_repeatable(spark, sf001):
    a = sorted(models.member_clusters(spark, sf001).collect())
    b = sorted(models.member_clusters(spark, sf001).collect())
    assert a == b
    assert {r.cluster for r in a} <= set(range(8))
    assert len(a) == len({r.member_id for r in a})


def test_gmv_forecast_shape_and_backtest(spark, sf001):
    fc = models.gmv_forecast(spark, sf001)
    rows = fc.collect()
    roots = {r.root_category_id for r in rows}
    assert len(rows) == 7 * len(roots)
    assert all(r.forecast >= 0 for r in rows)


def test_gmv_forecast_is_written_with_its_backtest(spark, sf001, scratch_dir):
    report = models.run_gmv_forecast(spark, sf001, scratch_dir)
    assert 0 < report["model_error"] <= 1.1 * report["mean_error"]
    last_week = duck(sf001).sql("""
        WITH RECURSIVE up(category_id, parent_id, root) AS (
          SELECT category_id, parent_id, category_id FROM categories WHERE parent_id IS NULL
          UNION ALL SELECT c.category_id, c.parent_id, up.root FROM categories c JOIN up ON c.parent_id = up.category_id),
        last AS (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
        SELECT sum(pay_amount) FROM last JOIN goods USING (goods_id) JOIN up USING (category_id)
        WHERE op <> 'D' AND lower(trim(status)) IN ('paid', 'shipped', 'finished')
          AND created_at >= TIMESTAMPTZ '2026-05-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'""").fetchall()[0][0]
    assert report["actual_gmv"] == last_week
    assert spark.read.parquet(f"{scratch_dir}/gmv_forecast").count() > 0


def test_submission_file_and_report(spark, sf001, scratch_dir):
    report = models.run_purchase_submission(spark, sf001, scratch_dir, family="linear")
    parts = glob.glob(os.path.join(scratch_dir, "submission.csv", "part-*.csv"))
    rows = []
    for p in parts:
        with open(p) as f:
            r = list(csv.reader(f))
            if r:
                assert r[0] == ["sample_id", "score"]
                rows += r[1:]
    n_test = spark.read.parquet(os.path.join(sf001, "samples.parquet")).filter("split = 'test'").count()
    assert len(rows) == n_test == len({r[0] for r in rows})
    labelled = spark.read.parquet(os.path.join(sf001, "samples.parquet")).filter("split = 'train' and label is not null")
    assert report["n_train"] + report["n_holdout"] == labelled.count() and report["n_positive"] > 0
    assert report["auc"] >= 0.65


def test_feature_importance_sums_to_one(spark, sf001):
    rows = models.feature_importance(spark, sf001).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_stacking_is_no_worse_than_its_parts(spark, sf001):
    found = models.stacking_check(spark, sf001, bases=("linear", "forest"))
    assert found["meta"] >= max(found["linear"], found["forest"]) - 0.02


def test_drift_report_names_a_sample_feature(spark, sf0001):
    row = models.adversarial_validation(spark, sf0001, maxIter=2).first()
    assert row.top_feature in FEATURE_COLUMNS and 0 <= row.auc <= 1
