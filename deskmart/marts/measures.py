"""Measures over staged rows, defined once to keep marts, reports and streams consistent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deskmart import vocabulary
from deskmart.functions import rules
from deskmart.functions.expressions import literal, is_in
from deskmart.functions.ratios import mean_hours, percentage
from deskmart.functions.times import micros_between, to_hours
from deskmart.operators.combine import derive, null_safe_join
from deskmart.operators.percentiles import Distributions


def count_equal(column: str, value: str) -> str:
    """Return an aggregate expression that counts the rows where `column` equals `value`."""
    return f"count_if({column} = {literal(value)})"


# Row-level expressions. Resolution time metrics cover only closed tickets, hence `CLOSED_DURATION`.
IS_CLOSED = rules.is_closed("current_state")
IS_OPEN = rules.is_open("current_state")
IS_FIRST_CONTACT = rules.is_first_contact("resolution_time_hours")
HAS_GROUP = "assignment_group IS NOT NULL"
DURATION = micros_between("created_at", "resolved_at")
CLOSED_DURATION = f"if({IS_CLOSED}, {DURATION}, NULL)"

# Aggregate expressions. A row is SLA-applicable if it has a resolution time to compare with a target.
CLOSED_COUNT = f"count_if({IS_CLOSED})"
CLOSED_AT_FIRST_CONTACT_COUNT = f"count_if({IS_CLOSED} AND {IS_FIRST_CONTACT})"
OPEN_COUNT = f"count_if({IS_OPEN})"
URGENT_COUNT = f"count_if({is_in('priority_level', vocabulary.URGENT_LEVELS)})"
SLA_MET_COUNT = count_equal("sla_status", vocabulary.MET)
SLA_APPLICABLE_COUNT = "count(resolution_time_hours)"
SLA_COMPLIANCE = percentage(SLA_MET_COUNT, SLA_APPLICABLE_COUNT)
MEAN_CLOSED_HOURS = mean_hours(CLOSED_DURATION)

PRIORITY_COUNTS = {
    f"{priority.level.lower()}_incidents": count_equal("priority_level", priority.level)
    for priority in vocabulary.PRIORITIES
}
CATEGORY_COUNTS = {
    f"{label.lower()}_incidents": count_equal("category", name)
    for label, name in vocabulary.MAIN_CATEGORIES.items()
}

MART_PERCENTILES = {
    "median_resolution_time_hours": 0.5,
    "p90_resolution_time_hours": 0.9,
}


def meets_min_group_size(ticket_count: str) -> str:
    """Return a predicate that checks whether a group has enough tickets for meaningful rates."""
    return f"({ticket_count} >= {vocabulary.MIN_GROUP_TICKETS})"


def hour_percentiles(
    durations: Distributions, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact duration percentiles per group, in hours."""
    return derive(
        durations.percentiles(quantiles), **{name: to_hours(name) for name in quantiles}
    )


def aggregate_with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    micros: str,
    quantiles: Mapping[str, float],
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Compute `agg_exprs` and `hour_percentiles` (null without durations) per group. Scans `rows` twice."""
    durations = Distributions(rows, keys, micros, **agg_exprs)
    return null_safe_join(
        durations.figures, hour_percentiles(durations, quantiles), keys, "left"
    )
