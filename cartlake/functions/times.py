"""Event time parsing and calendar periods, always in UTC regardless of the session time zone."""

from datetime import date, datetime, timedelta, timezone
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    month,
    raise_error,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

OnError = Literal["null", "raise"]
Grain = Literal["weekday", "month"]

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = _DATE + r"[ T]\d\d:\d\d"
_SECOND = _MINUTE + r":\d\d(?:\.\d+)?"
_OFFSET = r" ?(?:Z|[+-]\d\d(?::?\d\d)?)"

# Period labels, in calendar order.
PERIOD_NAMES = {
    "weekday": "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split(),
    "month": "January February March April May June July August September October November December".split(),
}


def to_event_time(text: Column, on_error: OnError = "null") -> Column:
    """Parse an ISO date or datetime, ignoring padding and assuming UTC when there is no offset.

    Other input returns null, or fails the job if ``on_error`` is "raise". A plain cast would also accept
    a year alone, or a time of day, to which it assigns the current date.
    """
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    trimmed = btrim(text, lit(" \t"))

    def matches(pattern: str) -> Column:
        return trimmed.rlike(rf"\A{pattern}\z")

    normalized = (
        when(matches(_SECOND), concat(trimmed, lit("Z")))
        .when(matches(_SECOND + _OFFSET), trimmed)
        .when(matches(_DATE), concat(trimmed, lit("T00:00:00Z")))
        .when(matches(_MINUTE), concat(trimmed, lit(":00Z")))
        .when(matches(_MINUTE + _OFFSET), regexp_replace(trimmed, _MINUTE, "$0:00"))
    )
    time = normalized.try_cast("timestamp")
    if on_error == "null":
        return time
    parse_error = raise_error(concat(lit("unreadable event time: "), text))
    return when(text.isNotNull(), coalesce(time, parse_error))


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, Spark's timestamp resolution."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_slot(time: Column | str, width: timedelta) -> Column:
    """Return a timestamp's bucket index since the epoch. ``width`` must be a positive whole number of seconds."""
    if width.microseconds or width <= timedelta(0):
        raise ValueError(
            f"a slot must last a positive number of whole seconds, not {width}"
        )
    return floor(unix_seconds(time) / width.total_seconds())


def midnight(day: date) -> datetime:
    """Return the start of a day in UTC."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(time_slot(time, HOUR) * micros(HOUR))


def utc_day(time: Column | str) -> Column:
    """Return a timestamp's UTC date."""
    return date_from_unix_date(time_slot(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(time), "month")


def calendar_part(day: Column | str, by: Grain) -> Column:
    """Extract the weekday (Monday = 1) or month (January = 1) from a date."""
    if by not in PERIOD_NAMES:
        raise ValueError(f"by must be one of {list(PERIOD_NAMES)}, not {by!r}")
    return weekday(day) + 1 if by == "weekday" else month(day)


def period_name(period_no: Column, by: Grain) -> Column:
    """Return the English name for a weekday or month number."""
    return get(lit(PERIOD_NAMES[by]), period_no - 1)
