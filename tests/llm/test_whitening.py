"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from minecart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def check(got, rows):
    x = {i: np.floor(256 * np.asarray(v, np.float32).astype(float)).astype(int) for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(4, int((values > 1e-9 * values[0]).sum()))
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, k + 1) for i, _ in rows for k in range(count))
    signs = {}
    for r in got:
        k = r.component - 1
        expected = (x[r.vec_id] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        if abs(expected) > 1e-6:
            assert signs.setdefault(k, np.sign(expected * r.whitened)) * r.whitened == pytest.approx(expected, abs=1e-10)
        assert (r.n, r.deviation) == (n, sum(int(n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums)))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-10) and r.identity_error < 1e-10


def test_components_of_odd_rows(spark, scratch_dir):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(700, 24)) * np.linspace(3, 0.2, 24) @ np.linalg.qr(rng.normal(size=(24, 24)))[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[5].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * 24), (2003, [float("inf")] + [0.0] * 23), (2004, [None] + [0.0] * 23),
           (2005, [1.0])]
    spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    check(whitening.whitening_report(spark, scratch_dir).collect(), rows)


def test_few_dimensions_and_no_rows(spark, scratch_dir):
    rng = np.random.default_rng(4)
    rows = [(i, (v @ np.array([[1.0, 2, 0, 0, 1], [0, 1, 0, 3, 0]])).tolist()) for i, v in enumerate(rng.integers(-9, 9, (50, 2)))]
    spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).write.parquet(f"{scratch_dir}/a/embeddings.parquet")
    check(whitening.whitening_report(spark, f"{scratch_dir}/a").collect(), rows)
    for name, few in (("b", []), ("c", [(1, [0.5, 0.5], "x"), (2, [0.5, 0.5], "x")])):
        spark.createDataFrame(few, SCHEMA).write.parquet(f"{scratch_dir}/{name}/embeddings.parquet")
        assert whitening.whitening_report(spark, f"{scratch_dir}/{name}").collect() == []


def test_equal_variances_are_all_found():
    x = np.random.default_rng(5).normal(size=(200, 12))
    u, _, v_t = np.linalg.svd(x, full_matrices=False)
    values = np.array([5, 5, 5, 4, 4, 1, 1, 1, 1, 1, 0.5, 0])
    x = u * values @ v_t
    squares, found = whitening.leading_directions(lambda p: (x @ p) @ x, 12, 4)
    assert squares == pytest.approx([25, 25, 25, 16]) and found @ found.T == pytest.approx(np.eye(4), abs=1e-9)
