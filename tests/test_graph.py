"""Connected components of graphs made up for the tests."""

from __future__ import annotations

import random

import pytest

from minecart.operators.graph import connected_components


def components(spark, edges, **options) -> dict:
    rows = connected_components(spark.createDataFrame(edges, "u long, v long"), **options).collect()
    assert len(rows) == len({r.vertex for r in rows})
    return {r.vertex: r.component for r in rows}


def searched(edges) -> dict:
    near: dict[int, set[int]] = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            v = waiting.pop()
            if v not in found:
                found[v] = start
                waiting += near[v]
    return found


def test_a_long_chain_ends_in_few_rounds(spark):
    ids = random.Random(1).sample(range(10**9), 10_000)
    assert set(components(spark, list(zip(ids, ids[1:])), max_rounds=20).values()) == {min(ids)}


def test_random_graphs_stars_and_loops(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [(5000, i) for i in range(1000, 1400)] + [(7777, 7777)]
    assert components(spark, edges + edges[:50]) == searched(edges)
    assert components(spark, []) == {}
    with pytest.raises(RuntimeError):
        components(spark, edges, max_rounds=1)
