"""Order each ticket's changes by event time, regardless of late or duplicate delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskmart.functions.rules import is_open
from deskmart.operators.combine import max_row_per_group
from deskmart.operators.ordering import SPAN, in_spans, with_lag_and_lead
from deskmart.operators.skew import Transform, transform_by_skew

NUMBER = "inc_number"
VERSION = ("updated_at", "change_id")

HAS_NUMBER = f"({NUMBER} IS NOT NULL)"
IS_PENDING = f"(NOT is_deleted AND {is_open('inc_state')})"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ticket."""
    return max_row_per_group(changes.filter(HAS_NUMBER), [NUMBER], VERSION)


def transform_timelines(
    changes: DataFrame, columns: Sequence[str], transform: Transform
) -> DataFrame:
    """Apply `transform` to the ticket number, version and `columns` of deduplicated changes with a non-null number.

    `transform` may process each ticket's changes in order. Non-skewed tickets need a single shuffle,
    while the timeline of a hot key is split into spans that are distributed across tasks.
    """
    return transform_by_skew(
        changes.filter(HAS_NUMBER).selectExpr(NUMBER, *VERSION, *columns),
        [NUMBER],
        ordinary=lambda df: transform(df.distinct()),
        busy=lambda df: transform(in_spans(df.distinct(), [NUMBER], VERSION)).drop(
            SPAN
        ),
    )


def with_adjacent_changes(timelines: DataFrame, *columns: str) -> DataFrame:
    """Add `previous` and `next` structs holding `columns` from the ticket's adjacent changes."""
    return with_lag_and_lead(timelines, [NUMBER], VERSION, columns)
