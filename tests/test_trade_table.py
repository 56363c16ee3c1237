"""The maintained trade table: batches, replays, deletes and older changes."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from minecart.plans import trades
from minecart.sources.tables import SCHEMAS
from minecart.sources.trade_table import apply_changes, read_trades


def change(trade: int, lsn: int, op: str, status: str = "paid") -> tuple:
    """A change row made up for the test."""
    at = dt.datetime(2026, 4, 1)
    return (trade, lsn, op, 7, 8, 1, Decimal("5.00"), None, Decimal("5.00"), status, None, at, at)


def state(spark, path) -> dict:
    return {r.trade_id: (r.last_lsn, r.status) for r in read_trades(spark, path).collect()}


def test_upserts_deletes_and_late_changes(spark, scratch_dir):
    path = f"{scratch_dir}/trades"
    assert state(spark, path) == {}

    def apply(*rows) -> int:
        return apply_changes(path, spark.createDataFrame(list(rows), SCHEMAS["trades"]), buckets=16)

    assert apply() == 0
    apply(*[change(i, 10 * i, "I", " Created ") for i in range(1, 60)])
    assert state(spark, path) == {i: (10 * i, "created") for i in range(1, 60)}
    assert apply(change(3, 31, "U"), change(3, 31, "U")) == 1, "only the touched bucket is rewritten"
    assert apply(change(4, 45, "D"), change(5, 55, "D"), change(5, 56, "U", "shipped")) <= 2
    expected = {i: (10 * i, "created") for i in range(1, 60)} | {3: (31, "paid"), 5: (56, "shipped")}
    del expected[4]
    assert state(spark, path) == expected
    apply(change(3, 30, "U", "closed"), change(4, 44, "U"), change(5, 55, "D"))
    assert state(spark, path) == expected, "older changes alter nothing, not even deleted trades"


def test_any_batches_give_the_same_table(spark, sf0001, scratch_dir):
    feed = spark.read.schema(SCHEMAS["trades"]).parquet(f"{sf0001}/trades.parquet")
    path = f"{scratch_dir}/trades"
    parts = [feed.filter(F.pmod(F.xxhash64("lsn"), F.lit(3)) == i) for i in random.Random(1).sample(range(3), 3)]
    for part in [*parts, parts[0]]:
        apply_changes(path, part, buckets=4)
    expected = sorted(map(tuple, trades.merge_trade_changes(spark, sf0001).collect()))
    assert sorted(map(tuple, read_trades(spark, path).collect())) == expected
    again = trades.run_merge_trade_changes(spark, sf0001, scratch_dir)
    assert sorted(map(tuple, again.collect())) == expected
