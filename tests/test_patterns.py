"""Frequent patterns against brute force on small baskets and paths made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from minecart.plans import patterns


def test_rules_of_any_length_equal_brute_force(spark):
    rng = random.Random(1)
    # Every fifth basket holds twelve items, more than usual limits of length allow.
    baskets = [sorted(rng.sample(range(1, 15), rng.randint(1, 5))) if i % 5 else list(range(2, 14)) for i in range(60)] + [[]]
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(b, n))
    expected = {}
    for s, n in counts.items():
        if len(s) > 1 and n >= 5:
            for item in s:
                rest = tuple(x for x in s if x != item)
                expected[",".join(map(str, rest)), item] = (n, n / 60, n / counts[rest], n / counts[rest] / (counts[item,] / 60))
    got = patterns.association_rules(spark.createDataFrame([(b,) for b in baskets], "items array<int>")).collect()
    assert max(len(r.antecedent.split(",")) for r in got) == 11
    assert {(r.antecedent, r.consequent): pytest.approx(tuple(r)[2:]) for r in got} == expected and len(got) == len(expected)


def test_sequences_equal_brute_force(spark):
    rng = random.Random(2)
    paths = [[rng.randint(1, 4) for _ in range(rng.randint(1, 6))] for _ in range(80)] + [[1, 2] * 6] * 6 + [[]]
    counts = Counter(s for p in paths for s in {s for n in range(1, len(p) + 1) for s in combinations(p, n)})
    expected = {">".join(map(str, s)): (len(s), n, n / 86, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1 and n >= 5}
    got = patterns.frequent_sequences(spark.createDataFrame([(p,) for p in paths], "path array<int>")).collect()
    assert {r.sequence: pytest.approx(tuple(r)[1:]) for r in got} == expected
    assert max(r.length for r in got) == 12


def test_frequent_means_five_and_one_in_five_hundred():
    assert [patterns.least_count(n) for n in (1, 2500, 2501, 5000)] == [5, 5, 6, 10]


def test_nothing_bought(spark):
    assert patterns.association_rules(spark.createDataFrame([], "items array<int>")).collect() == []
    assert patterns.frequent_sequences(spark.createDataFrame([], "path array<int>")).collect() == []


def table(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


def test_baskets_come_from_paid_current_trades(spark, sf001):
    last = table(sf001, "trades").sort_values("lsn").drop_duplicates("trade_id", keep="last")
    paid = last[(last.op != "D") & last.status.str.strip().str.lower().isin(["paid", "shipped", "finished"])]
    baskets = paid.merge(table(sf001, "goods"), on="goods_id").groupby("member_id").category_id.agg(lambda c: sorted(set(c)))
    pairs = Counter(p for b in baskets for p in combinations(b, 2))
    need = patterns.least_count(len(baskets))
    expected = {(str(x), y): n for (a, b), n in pairs.items() if n >= need for x, y in ((a, b), (b, a))}
    got = patterns.category_association_rules(spark, sf001).filter("antecedent not like '%,%'").collect()
    assert {(r.antecedent, r.consequent): r.n_baskets for r in got} == expected and expected


def test_paths_follow_sessions(spark, sf0001):
    log = table(sf0001, "behavior_log").drop_duplicates("log_id")
    log = log[log.action.str.strip().str.lower().isin(["pv", "fav", "cart", "buy"])
              & (log.event_time >= pd.Timestamp("2026-03-01", tz=log.event_time.dt.tz)) & (log.event_time < pd.Timestamp("2026-06-01", tz=log.event_time.dt.tz))]
    category = dict(zip(*table(sf0001, "goods")[["goods_id", "category_id"]].values.T))
    expected = Counter()
    for member, events in log.sort_values(["event_time", "log_id"]).groupby("member_id"):
        path, last = [], None
        for time, goods in zip(events.event_time, events.goods_id):
            if last is not None and time - last > pd.Timedelta(minutes=30):
                expected[member, tuple(path)] += 1
                path = []
            last = time
            if goods in category and path[-1:] != [category[goods]]:
                path.append(category[goods])
        expected[member, tuple(path)] += 1
    got = Counter((r.member_id, tuple(r.path)) for r in patterns.session_paths(spark, sf0001).collect())
    assert got == Counter({k: n for k, n in expected.items() if k[1]})
