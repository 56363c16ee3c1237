"""Feature selection against a plain calculation on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from math import floor, frexp, log

import pytest

from minecart.plans.selection import order_features


def information(pairs) -> float:
    n, both, a, b = len(pairs), Counter(pairs), Counter(x for x, _ in pairs), Counter(y for _, y in pairs)
    return sum(k / n * log(k * n / (a[x] * b[y])) for (x, y), k in both.items())


def test_copies_come_last(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(800):
        a, b = rng.choice([None, 0.5, 1.0, 3.0, 9.0]), rng.randrange(5)
        label = int(rng.random() < 0.1 + 0.1 * (a or 0) / 3 + 0.1 * b)
        rows.append((a, a, b, rng.randrange(100), label))
    names = ["a", "copy", "b", "noise"]
    got = order_features(spark.createDataFrame(rows, "a double, copy double, b int, noise int, label int"), names).collect()
    binned = {f: [None if r[i] is None else frexp(floor(r[i]))[1] for r in rows] for i, f in enumerate(names)}
    labels = [r[-1] for r in rows]

    def given(f, g):
        total = 0.0
        for value in set(binned[g]):
            own = [(x, y) for x, y, z in zip(binned[f], labels, binned[g]) if z == value]
            total += len(own) / len(rows) * information(own)
        return total

    chosen = []
    for r in got:
        assert r.relevance == pytest.approx(information(list(zip(binned[r.feature], labels))), abs=2e-9)
        gains = {f: min((given(f, g) for g in chosen), default=information(list(zip(binned[f], labels)))) for f in names if f not in chosen}
        assert r.gain == pytest.approx(max(gains.values()), abs=2e-9) == pytest.approx(gains[r.feature], abs=2e-9)
        chosen.append(r.feature)
    last = {r.feature: r for r in got}["copy"]
    assert (last["rank"], last.gain, last.covered_by) == (4, 0.0, "a") and got[0].covered_by is None


def test_no_rows(spark):
    rows = order_features(spark.createDataFrame([], "a double, b double, label int"), ["b", "a"]).collect()
    assert [tuple(r) for r in rows] == [("a", 1, 0.0, 0.0, None), ("b", 2, 0.0, 0.0, "a")]
