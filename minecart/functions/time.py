"""UTC calendar helpers that do not depend on the session time zone.

Raw times are instants.  Days, hours and weeks are computed from the epoch
offset, so a job gives the same dates whatever ``spark.sql.session.timeZone``
is set to, and every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

# The log window of the competition data and the start of the hidden label week.
LOG_START = datetime(2026, 3, 1, tzinfo=UTC)
CUTOFF = datetime(2026, 6, 1, tzinfo=UTC)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def instant(value: datetime | date | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime, a date or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return datetime(value.year, value.month, value.day, tzinfo=UTC)


def ts_lit(value: datetime | date | str) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(instant(value))


def days_before(value: datetime, days: int) -> datetime:
    return instant(value) - timedelta(days=days)


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_hour(col: str | Column) -> Column:
    """The UTC hour of day (0 to 23) of a timestamp."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.pmod(F.floor(micros / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    d = F.col(day) if isinstance(day, str) else day
    # dayofweek: Sunday = 1 ... Saturday = 7; Monday gives an offset of 0.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000))
