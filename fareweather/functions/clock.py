"""UTC date and time functions for timestamp columns.

Spark's ``hour`` and ``date_trunc`` depend on the session time zone. These functions use epoch
seconds instead, so results are the same in every session.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

SUNDAY, SATURDAY = 1, 7

# Largest epoch offset that a Spark timestamp (64-bit microseconds) can represent.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def is_in_safe_timestamp_range(timestamp: Column | str) -> Column:
    """Return whether ``timestamp`` can be shifted by hours or days without overflowing."""
    return F.abs(unix_seconds(timestamp)) < MAX_EPOCH_SECONDS - 5 * SECONDS_PER_WEEK


def floor_time(timestamp: Column | str, step_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_seconds`` since the epoch."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, step_seconds))


def hour_start(timestamp: Column | str) -> Column:
    return floor_time(timestamp, SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_of_week(timestamp: Column | str) -> Column:
    """Return 1 (Sunday) to 7 (Saturday). The epoch was a Thursday, hence the four-day offset."""
    return (
        pmod(unix_seconds(timestamp) + 4 * SECONDS_PER_DAY, SECONDS_PER_WEEK)
        / SECONDS_PER_DAY
    ).cast("int") + SUNDAY


def is_weekend(timestamp: Column | str) -> Column:
    return day_of_week(timestamp).isin(SUNDAY, SATURDAY)


def time_slot(timestamp: Column | str) -> Column:
    """Return the hour of day, offset by 24 on weekends because their demand pattern differs."""
    return hour_of_day(timestamp) + 24 * is_weekend(timestamp).cast("int")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date, a cheaper grouping key than a string."""
    return trunc(utc_date(timestamp), "month")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def format_file_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, the format used in weather file names."""
    seconds_in_hour = pmod(unix_seconds(timestamp), SECONDS_PER_HOUR)
    return format_string(
        "%s_%02d%02d%02d",
        date_format(utc_date(timestamp), "yyyyMMdd"),
        hour_of_day(timestamp),
        floor(seconds_in_hour / SECONDS_PER_MINUTE),
        seconds_in_hour % SECONDS_PER_MINUTE,
    )


def to_epoch_seconds(day: date) -> int:
    """Return midnight UTC on ``day`` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def start_of_day(day: date) -> Column:
    return timestamp_seconds(lit(to_epoch_seconds(day)))


@dataclass(frozen=True)
class Period:
    """A range of whole UTC days from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, got {self.start}..{self.end}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a date range such as ``2022-01-01..2022-04-01``."""
        start, end = text.split("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @property
    def hours(self) -> int:
        return (self.end - self.start).days * 24

    def holds(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that Spark can push down to the scan."""
        return (col(column) >= start_of_day(self.start)) & (
            col(column) < start_of_day(self.end)
        )


# The two years that the trip and weather feeds are expected to cover.
FEED_PERIOD = Period(date(2022, 1, 1), date(2024, 1, 1))
