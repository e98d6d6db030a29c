"""The dashboard's three filters: time range, priority levels and categories."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from deskmart.functions.expressions import literal

DEFAULT_DAYS = 30
TREND_DAYS = 12 * 7


class TimeRange(NamedTuple):
    """Creation date range from `start` (inclusive) to `end` (exclusive); None means unbounded."""

    start: date | None = None
    end: date | None = None

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` is within the range."""
        conditions = [
            f"{date_expr} {op} {literal(bound)}"
            for op, bound in zip((">=", "<"), self)
            if bound
        ]
        return " AND ".join([f"{date_expr} IS NOT NULL", *conditions])


ALL_DATES = TimeRange()


def last_n_days(as_of: datetime, days: int = DEFAULT_DAYS) -> TimeRange:
    """Return the range covering the last `days` complete days before the date of `as_of`."""
    return TimeRange(as_of.date() - timedelta(days=days), as_of.date())


def filter_by_time_range(mart: DataFrame, time_range: TimeRange) -> DataFrame:
    """Filter the incident summary or the daily mart by creation date."""
    # The month predicates are logically redundant, but enable partition pruning on a stored mart.
    month_expr, (start, end) = "created_year * 100 + created_month", time_range
    if start:
        mart = mart.filter(
            f"created_date >= {literal(start)} AND {month_expr} >= {start:%Y%m}"
        )
    if end:
        mart = mart.filter(
            f"created_date < {literal(end)} AND {month_expr} <= {end:%Y%m}"
        )
    return mart


def selected(
    summary: DataFrame,
    priorities: Sequence[str] | None,
    categories: Sequence[str] | None,
) -> DataFrame:
    """Filter the summary by priority level and category; an empty or None filter matches all rows."""
    for column, values in (("priority_level", priorities), ("category", categories)):
        if values:
            summary = summary.filter(summary[column].isin(*values))
    return summary
