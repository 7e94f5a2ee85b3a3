"""Extract UTC hours and dates from timestamp columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _truncate_to_period(timestamp_col: str, period_micros: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {period_micros}))"


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_micros({_truncate_to_period(timestamp_col, MICROS_PER_HOUR)})"
    )


def utc_hour_of_day(timestamp_col: str) -> Column:
    return F.expr(
        f"int(pmod(unix_micros({timestamp_col}), {MICROS_PER_DAY}) DIV {MICROS_PER_HOUR})"
    )


def utc_day(timestamp_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int({_truncate_to_period(timestamp_col, MICROS_PER_DAY)} DIV {MICROS_PER_DAY}))"
    )
