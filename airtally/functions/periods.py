"""Time ranges and date/time column expressions, all independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def holds(self, column: str = "pulled_at") -> Column:
        """Check whether the column is within the range. Supports predicate pushdown."""
        in_range = col(column).isNotNull()
        if self.start is not None:
            in_range &= col(column) >= lit(self.start)
        if self.end is not None:
            in_range &= col(column) < lit(self.end)
        return in_range

    def slices(self, count: int) -> list["TimeRange"]:
        """Split a bounded range into ``count`` equal subranges."""
        boundaries = (
            self.start + (self.end - self.start) * i / count for i in range(count + 1)
        )
        return [TimeRange(start, end) for start, end in pairwise(boundaries)]

    def __str__(self) -> str:
        return "..".join(
            bound.isoformat() if bound else "" for bound in (self.start, self.end)
        )


@dataclass(frozen=True)
class Period:
    """A numbered period of consecutive calendar days and its time range."""

    number: int
    first_day: date
    last_day: date
    span: TimeRange


def start_of_day(day: date, timezone: str = "UTC") -> datetime:
    """Return the start of the day in the given time zone as a UTC datetime."""
    return datetime.combine(day, time(), ZoneInfo(timezone)).astimezone(UTC)


def day_range(first_day: date, last_day: date, timezone: str = "UTC") -> TimeRange:
    """Return the range from ``first_day`` through ``last_day`` inclusive, accounting for DST."""
    return TimeRange(
        start_of_day(first_day, timezone), start_of_day(last_day + DAY, timezone)
    )


def enclosing_range(ranges: Iterable[TimeRange]) -> TimeRange:
    """Return the smallest range that contains all the given bounded ranges."""
    starts, ends = zip(*((time_range.start, time_range.end) for time_range in ranges))
    return TimeRange(min(starts), max(ends))


def split_time_at_days(days: Iterable[date]) -> list[TimeRange]:
    """Return ranges split at the start of each given UTC day. The first and last are unbounded."""
    boundaries = [None, *(start_of_day(day) for day in sorted(set(days))), None]
    return [TimeRange(start, end) for start, end in pairwise(boundaries)]


def period_number(periods: Iterable[Period], column: str = "pulled_at") -> Column:
    """Return the number of the period containing the timestamp, or null if there is none."""
    return coalesce(
        *(when(period.span.holds(column), period.number) for period in periods)
    )


def interval_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / (interval // SECOND))


def interval_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Round the timestamp down to a multiple of ``interval``."""
    return timestamp_seconds(
        interval_number(timestamp, interval) * (interval // SECOND)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(interval_number(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of the given day in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * (DAY // SECOND))


def local_weekday_and_hour(
    timestamp: Column | str, timezone: str
) -> tuple[Column, Column]:
    """Return the weekday (Monday = 1) and hour of day in the given time zone."""
    local_time = from_utc_timestamp(timestamp, timezone)
    hour = pmod(interval_number(local_time, HOUR), lit(DAY // HOUR))
    return weekday(utc_day(local_time)) + 1, hour.cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Direct subtraction would depend on the session time zone."""
    return unix_micros(end) - unix_micros(start)


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Check whether ``end`` is at most ``max_gap`` after ``start``; false if either is null."""
    return coalesce(micros_between(start, end) <= max_gap // MICROSECOND, lit(False))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift the timestamp by a fixed duration."""
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)
