"""Items that share groups, on groups made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from minecart.operators.pairs import shared_groups


def counted(groups: dict[int, set[int]], least: int) -> set[tuple[int, ...]]:
    held = Counter(i for g in groups.values() for i in g)
    pairs = Counter(p for g in groups.values() for p in combinations(sorted(g), 2))
    return {(a, b, held[a], held[b], n) for (a, b), n in pairs.items() if n >= least}


@pytest.mark.parametrize("large, least", [(1000, 2), (12, 2), (3, 2), (12, 3), (12, 1)])
def test_large_and_small_groups_count_alike(spark, large, least):
    rng = random.Random(3)
    groups = {g: set(rng.sample(range(80), rng.choice([1, 2, 4, 8, 20, 40]))) for g in range(150)}
    rows = spark.createDataFrame([(g, i) for g, held in groups.items() for i in held], "g long, i long")
    got = [tuple(r) for r in shared_groups(rows, ["g"], "i", least, large).select("a", "b", "n_a", "n_b", "n").collect()]
    assert len(got) == len(set(got)) and set(got) == counted(groups, least)


def test_a_huge_group_forms_no_pairs(spark):
    """One group of 60,000 items has 1.8 billion pairs; only those that a small group repeats are returned."""
    rows = spark.range(60_000).selectExpr("0 as g", "id as i").union(spark.createDataFrame([(1, 5), (1, 9), (1, 70_000), (2, 5)], "g long, i long"))
    assert [tuple(r) for r in shared_groups(rows, ["g"], "i").collect()] == [(5, 9, 3, 2, 2)]


def test_repeated_rows_count_once(spark):
    """Callers need not shuffle their rows to make them distinct."""
    rows = spark.createDataFrame([(1, 5), (1, 5), (1, 9), (2, 9), (2, 5), (2, 5), (3, 5)], "g long, i long")
    assert [tuple(r) for r in shared_groups(rows, ["g"], "i").collect()] == [(5, 9, 3, 2, 2)]
