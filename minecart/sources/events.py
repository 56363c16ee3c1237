"""Cleaning of the client behaviour log.

The collector delivers at least once, so an event may arrive twice as an
identical row; clients have bad clocks; the action field has case and padding
variants.  Every behaviour job starts from ``valid_events``: events whose
event time lies in the log window and whose normalized action is known, one
row per ``log_id``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minecart.functions.time import CUTOFF, LOG_START, ts_lit, utc_date

# The four client actions: page view, favourite, add to cart, buy.
ACTIONS = ["pv", "fav", "cart", "buy"]

# Valid dwell times run from 0 to one day, in milliseconds.
MAX_STAY_MS = 86_400_000

# An event is late when it reaches the server more than an hour after it happened.
LATE_AFTER_MICROS = 3_600_000_000


def norm_action(col: str = "action") -> Column:
    return F.lower(F.trim(F.col(col)))


def norm_platform(col: str = "platform") -> Column:
    return F.lower(F.trim(F.col(col)))


def in_window(start: datetime = LOG_START, end: datetime = CUTOFF, col: str = "event_time") -> Column:
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))


def valid_events(raw: DataFrame, start: datetime = LOG_START, end: datetime = CUTOFF) -> DataFrame:
    """Events in [start, end) with a known action, one row per log_id.

    ``action`` and ``platform`` come back normalized.  The window filter is
    pushed into the Parquet scan; the de-duplication is a hash aggregation on
    ``log_id`` with a map-side partial step, and Catalyst prunes every column
    the caller does not use out of it.
    """
    return (raw
            .filter(in_window(start, end) & norm_action().isin(ACTIONS))
            .withColumn("action", norm_action())
            .withColumn("platform", norm_platform())
            .dropDuplicates(["log_id"]))


def coded_events(raw: DataFrame, start: datetime = LOG_START, end: datetime = CUTOFF) -> DataFrame:
    """``valid_events`` for counting: ids, time and the action's place in ACTIONS, from 1.

    All columns have a fixed width, so the de-duplication needs no sort.
    """
    code = F.array_position(F.array(*map(F.lit, ACTIONS)), norm_action()).cast("int")
    return (raw.filter(in_window(start, end) & norm_action().isin(ACTIONS))
            .select("log_id", "member_id", "goods_id", "event_time", code.alias("code"))
            .dropDuplicates(["log_id"]))


def event_times(raw: DataFrame, start: datetime = LOG_START, end: datetime = CUTOFF) -> DataFrame:
    """(member_id, goods_id, event_time) of valid events for uses in which repeats change nothing.

    Repeated deliveries are identical rows, so they can stay and the log needs no shuffle.
    """
    return raw.filter(in_window(start, end) & norm_action().isin(ACTIONS)).select("member_id", "goods_id", "event_time")


def invalid_reason(start: datetime = LOG_START, end: datetime = CUTOFF) -> Column:
    """Why a raw event is rejected, or null when it is valid."""
    t = F.col("event_time")
    return (F.when(t.isNull(), F.lit("null_event_time"))
            .when((t < ts_lit(start)) | (t >= ts_lit(end)), F.lit("event_time_out_of_window"))
            .when(F.col("action").isNull(), F.lit("null_action"))
            .when(~norm_action().isin(ACTIONS), F.lit("unknown_action")))


CLEAN_COLUMNS = ["log_id", "member_id", "goods_id", "action", "event_time", "received_at",
                 "event_date", "platform", "device_id", "stay_ms", "late"]


def to_clean_rows(events: DataFrame) -> DataFrame:
    """Shape valid events into the clean event table's columns."""
    stay = F.col("stay_ms")
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > LATE_AFTER_MICROS
    return (events
            .withColumn("event_date", utc_date("event_time"))
            .withColumn("stay_ms", F.when((stay >= 0) & (stay <= MAX_STAY_MS), stay))
            .withColumn("late", late)
            .select(*CLEAN_COLUMNS))


def clean_events(raw: DataFrame, start: datetime = LOG_START, end: datetime = CUTOFF) -> DataFrame:
    """The clean event table: one row per distinct valid log_id."""
    return to_clean_rows(valid_events(raw, start, end))


def quarantined_events(raw: DataFrame, start: datetime = LOG_START, end: datetime = CUTOFF) -> DataFrame:
    """Raw rows that fail validation, with a ``reason`` column."""
    return (raw.withColumn("reason", invalid_reason(start, end))
            .filter(F.col("reason").isNotNull()))
