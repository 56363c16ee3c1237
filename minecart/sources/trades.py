"""Current state of trades from the change feed.

Each trade has an insert, several updates and perhaps a delete; rows arrive
out of order and some twice.  The change with the highest ``lsn`` wins, so
the state is a per-key arg-max: an aggregation with a map-side partial step,
independent of file order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses that mean the buyer paid and the trade was not refunded.
PAID_STATUSES = ["paid", "shipped", "finished"]

STATE_COLUMNS = ["member_id", "goods_id", "qty", "unit_price", "coupon_amount", "pay_amount",
                 "status", "ship_city", "created_at", "updated_at"]

TRADE_COLUMNS = ["trade_id", *STATE_COLUMNS, "last_lsn"]


def norm_status(col: str = "status") -> Column:
    return F.lower(F.trim(F.col(col)))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per trade_id the change with the highest lsn, deletes included.

    Columns: trade_id, op, the state columns (status normalized), last_lsn.
    Identical copies share (trade_id, lsn) and so collapse into one winner.
    """
    payload = F.struct(F.col("lsn"), F.col("op"), *[F.col(c) for c in STATE_COLUMNS])
    return (changes
            .groupBy("trade_id")
            .agg(F.max_by(payload, F.col("lsn")).alias("w"))
            .select("trade_id", F.col("w.op").alias("op"),
                    *[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS],
                    F.col("w.lsn").alias("last_lsn"))
            .withColumn("status", norm_status()))


def current_trades(changes: DataFrame) -> DataFrame:
    """Live trades: the latest change of each trade unless it is a delete."""
    return latest_changes(changes).filter(F.col("op") != "D").select(*TRADE_COLUMNS)


def paid_trades(changes: DataFrame) -> DataFrame:
    """Current trades whose status is paid, shipped or finished."""
    return current_trades(changes).filter(F.col("status").isin(PAID_STATUSES))
