"""Walk-forward validation: quality, pairwise AUC and no look ahead."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from minecart.plans import validation
from minecart.plans.samples import sliding_window_samples


def test_weekly_models(spark, sf001, scratch_dir):
    report = validation.run_walk_forward(spark, sf001, os.path.join(scratch_dir, "all")).orderBy("cutoff").collect()
    scores = spark.read.parquet(f"{scratch_dir}/all/scores").collect()
    assert [r.cutoff for r in report] == validation.CUTOFFS
    assert sum(r.n_scored for r in report) == len(scores)
    assert all(b.n_train == a.n_train + a.n_scored for a, b in zip(report, report[1:]))
    for r in report:
        pos, neg = ([s.score for s in scores if s.cutoff == r.cutoff and s.label == y] for y in (1, 0))
        assert len(pos) == r.n_positive
        if pos and r.auc is not None:
            assert r.auc == pytest.approx(sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg))
    rated = [r for r in report if r.auc is not None]
    assert sum(r.auc * r.n_positive for r in rated) / sum(r.n_positive for r in rated) >= 0.65


def test_later_events_alter_no_score(spark, sf001, scratch_dir):
    cutoff = date(2026, 4, 6)
    log = spark.read.parquet(f"{sf001}/behavior_log.parquet")
    log.filter(F.col("event_time") < F.lit(datetime(2026, 4, 6, tzinfo=timezone.utc))).write.parquet(f"{scratch_dir}/behavior_log.parquet")
    then, now = ({(r.member_id, r.goods_id): r.score for r in validation.walk_forward_scores(
        sliding_window_samples(spark, base), [cutoff]).collect()} for base in (scratch_dir, sf001))
    assert then.keys() == now.keys() and then
    assert all(then[k] == pytest.approx(now[k], abs=1e-8) for k in then)


def test_weeks_without_samples(spark):
    samples = spark.createDataFrame([], "cutoff date, member_id long, goods_id long, label int, " + ", ".join(f"{c} long" for c in validation.FEATURES))
    report = validation.weekly_report(validation.walk_forward_scores(samples), samples).collect()
    assert len(report) == 11 and all(tuple(r)[1:] == (0, 0, 0, None) for r in report)
