"""How tables reach the model fits, and sketches and ranks that must stay small."""

from __future__ import annotations

import pytest

from minecart.operators.graph import pagerank
from minecart.plans import behavior, models


def test_models_learn_from_one_part_per_core(spark, sf0001, monkeypatch):
    parts, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    scores = models.out_of_fold_predict(spark, sf0001, "linear")
    assert parts == [spark.sparkContext.defaultParallelism] * models.N_FOLDS
    assert scores.filter("oof_score between 0 and 1").count() == scores.select("sample_id").distinct().count() > 0


def test_settings_compared_side_by_side_share_the_cores(spark, sf0001, monkeypatch):
    parts, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: parts.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    found = models.hyperparameter_search(spark, sf0001, grid=[("linear", {"regParam": 0.1})]).collect()
    assert parts == [-(-spark.sparkContext.defaultParallelism // models.N_FOLDS)] * models.N_FOLDS
    assert len(found) == 1 and 0 <= found[0].cv_auc <= 1


def test_distinct_members_use_sketches_that_grow_with_them(spark, sf0001):
    plan = behavior.approx_distinct_members(spark, sf0001)._jdf.queryExecution().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_pagerank_solves_its_equation(spark):
    """A small graph made up for the test; node 4 has no way out."""
    edges = [(1, 2, 3.0), (1, 3, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 2.0)]
    rank = {r.node: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src long, dst long, w double")).collect()}
    assert sum(rank.values()) == pytest.approx(1)
    out = {a: sum(w for x, _, w in edges if x == a) for a in rank}
    for b, r in rank.items():
        flow = sum(rank[a] * w / out[a] for a, x, w in edges if x == b)
        assert r == pytest.approx(0.15 / 4 + 0.85 * (flow + rank[4] / 4), abs=1e-8)
