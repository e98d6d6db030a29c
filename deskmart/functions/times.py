"""Arithmetic on `timestamp_ntz` values, independent of the session time zone.

Durations are integer microseconds, so sums, ties and threshold comparisons are exact. They are
converted to fractional hours only for output.
"""

from datetime import datetime

from deskmart.functions.expressions import literal
from deskmart.vocabulary import WORKDAY_HOURS, WORKDAY_START_HOUR, WORKDAYS_PER_WEEK

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH_MONDAY = datetime(2001, 1, 1)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_time(text: str) -> str:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`; null for other formats and invalid dates such as 30 February."""
    return f"if({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"


def micros_between(start: str, end: str) -> str:
    """Return microseconds from `start` to `end`; negative if `end` is earlier, null if either is null."""
    return f"div({end} - {start}, INTERVAL 1 MICROSECOND)"


def to_hours(micros: str) -> str:
    """Convert microseconds to fractional hours."""
    return f"(double({micros}) / {HOUR})"


def hours_between(start: str, end: str) -> str:
    """Return fractional hours from `start` to `end`."""
    return to_hours(micros_between(start, end))


def days_between(start: str, end: str) -> str:
    """Return whole 24-hour days from `start` to `end`, truncated toward zero."""
    return f"int(div({end} - {start}, INTERVAL 1 DAY))"


def clock_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since `_EPOCH_MONDAY`."""
    return micros_between(literal(_EPOCH_MONDAY), timestamp)


def time_bucket(micros: str, width: int) -> str:
    """Return the fixed-width bucket index of a `clock_micros` value; negative values are also floored."""
    return f"div({micros} - pmod({micros}, {width}), {width})"


def month_number(timestamp: str) -> str:
    """Return the month of a timestamp or date as a yyyyMM integer, such as 202401; 0 for null."""
    return f"coalesce(year({timestamp}) * 100 + month({timestamp}), 0)"


def business_micros(micros: str) -> str:
    """Convert a `clock_micros` value to elapsed business microseconds, excluding off-hours and weekends."""
    workday_micros = WORKDAY_HOURS * HOUR
    workweek_micros = WORKDAYS_PER_WEEK * workday_micros
    elapsed_in_day = f"least(greatest(pmod({micros}, {DAY}) - {WORKDAY_START_HOUR * HOUR}, 0), {workday_micros})"
    elapsed_in_week = f"least(div(pmod({micros}, {WEEK}), {DAY}) * {workday_micros} + {elapsed_in_day}, {workweek_micros})"
    return f"({time_bucket(micros, WEEK)} * {workweek_micros} + {elapsed_in_week})"
