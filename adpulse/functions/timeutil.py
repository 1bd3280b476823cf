"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def day_start_micros(date: Column | str) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``date``."""
    return F.unix_date(_c(date)).cast("long") * MICROS_PER_DAY


def delay_hours(ts: Column | str, date: Column | str) -> Column:
    """Hours from 00:00 UTC of ``date`` to ``ts``."""
    return (F.unix_micros(_c(ts)) - day_start_micros(date)) / MICROS_PER_HOUR
