"""Jobs without a SQL statement against a plain calculation over the same tables."""

from __future__ import annotations

import html
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from minecart.plans import behavior, catalog, recall, samples


def table(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base}/{name}.parquet")


@pytest.fixture(scope="module")
def events(sf0001) -> pd.DataFrame:
    log = table(sf0001, "behavior_log").drop_duplicates("log_id")
    zone = log.event_time.dt.tz
    log["action"] = log.action.str.strip().str.lower()
    return log[log.action.isin(["pv", "fav", "cart", "buy"]) & (log.event_time >= pd.Timestamp("2026-03-01", tz=zone))
               & (log.event_time < pd.Timestamp("2026-06-01", tz=zone))]


def normal(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).split()).lower()


def test_device_rings(spark, sf0001, events):
    used = events.dropna(subset="device_id")[["member_id", "device_id"]].drop_duplicates()
    ring = {m: m for m in used.member_id}
    for _ in range(len(ring)):
        before = dict(ring)
        for members in used.groupby("device_id").member_id:
            least = min(ring[m] for m in members[1])
            ring |= dict.fromkeys(members[1], least)
        if ring == before:
            break
    sizes, devices = Counter(ring.values()), defaultdict(set)
    for member, device in used.values:
        devices[ring[member]].add(device)
    expected = {(m, r, sizes[r], len(devices[r])) for m, r in ring.items() if sizes[r] > 1}
    assert {tuple(r) for r in recall.device_rings(spark, sf0001).collect()} == expected and expected


def test_distinct_members_within_five_percent(spark, sf0001, events):
    exact = events.groupby("goods_id").member_id.nunique().to_dict()
    got = {r.goods_id: r.n_members for r in behavior.approx_distinct_members(spark, sf0001).collect()}
    assert got.keys() == exact.keys() and all(abs(n - exact[g]) <= max(2, 0.05 * exact[g]) for g, n in got.items())


def test_search_keywords(spark, sf0001, events):
    counts: dict = defaultdict(Counter)
    for time, extra in zip(events.event_time, events.extra):
        try:
            word = json.loads(extra)["kw"]
        except (TypeError, ValueError, KeyError):
            continue
        if isinstance(word, str) and normal(word):
            day = time.tz_convert("UTC") if time.tzinfo else time
            counts[(day - pd.Timedelta(days=day.weekday())).date()][normal(word)] += 1
    expected = {(week, i + 1, word, n) for week, c in counts.items()
                for i, (word, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10])}
    assert {tuple(r) for r in behavior.search_keyword_top(spark, sf0001).collect()} == expected


def test_city_codes(spark, sf0001):
    counts = Counter(None if pd.isna(c) or not normal(c) else normal(c) for c in table(sf0001, "members").city)
    order = sorted((c for c in counts if c), key=lambda c: (-counts[c], c))
    expected = {(c, counts[c], i + 1) for i, c in enumerate(order)} | ({(None, counts[None], 0)} if counts[None] else set())
    assert {tuple(r) for r in catalog.label_encode(spark, sf0001).collect()} == expected


def test_folds_and_bins_are_balanced(spark, sf001):
    folds = samples.stratified_folds(spark, sf001).toPandas().groupby(["label", "fold"]).size().unstack()
    assert folds.shape == (2, 5) and all(row.max() - row.min() <= 1 for _, row in folds.iterrows())
    bins = catalog.quantile_binning(spark, sf001).toPandas()
    assert bins["bin"].value_counts(normalize=True).between(0.09, 0.11).all() and bins["bin"].nunique() == 10
    assert bins.sort_values("price")["bin"].is_monotonic_increasing and bins.groupby("price")["bin"].nunique().max() == 1
