"""Ticket reassignment metrics: handoffs between groups, returns to earlier groups and expected handoffs."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.changes.timeline import (
    NUMBER,
    VERSION,
    transform_timelines,
    with_adjacent_changes,
)
from deskmart.functions.expressions import ROWS, struct_of
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.linear import solve_fixed_point
from deskmart.operators.skew import Transform
from deskmart.session import materialize
from deskmart.sources.inputs import read_changes

_HANDOFF_KEYS = ("from_group", "to_group")


def reassignment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the handoffs between each pair of groups, and how many returned a ticket to an earlier group.

    Every assignment of a ticket to a group after its first assignment there counts as a return.
    """

    def aggregate_transitions(assignments: DataFrame) -> DataFrame:
        transitions = aggregate(
            assignments,
            [NUMBER, *_HANDOFF_KEYS],
            trips=ROWS,
            first_trip=f"min({struct_of(*VERSION)})",
        )
        return derive(
            transitions,
            way_in=f"row_number() OVER (PARTITION BY {NUMBER}, to_group ORDER BY first_trip)",
        )

    return aggregate(
        _transform_assignments(
            read_changes(spark, data_dir), aggregate_transitions
        ).filter("from_group IS NOT NULL"),
        _HANDOFF_KEYS,
        handoff_count="sum(trips)",
        ticket_count=ROWS,
        return_count="sum(trips) - count_if(way_in = 1)",
    )


def expected_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total number of remaining handoffs for a ticket assigned to each group.

    Assuming historical transition probabilities hold, this is the expected number of steps in an
    absorbing Markov chain, with one linear equation per group that has at least one handoff.
    """
    assignments = _transform_assignments(
        read_changes(spark, data_dir), lambda df: df.select(*_HANDOFF_KEYS)
    )
    transitions = materialize(
        aggregate(assignments, ["from_group AS name", "to_group AS other"], trips=ROWS)
    )
    group_flows = transitions.selectExpr(
        "stack(2, other, trips, 0L, name, 0L, trips) AS (name, came, went)"
    )
    groups = materialize(
        aggregate(
            group_flows.filter("name IS NOT NULL"),
            ["name"],
            stays="sum(came)",
            handoffs="sum(went)",
        )
    )

    unknowns = groups.filter("handoffs > 0").selectExpr(
        "name", "handoffs / stays AS constant", "stays AS visits"
    )
    coefficients = transitions.join(groups, "name").selectExpr(
        "name", "other", "trips / stays AS weight"
    )
    return groups.join(
        solve_fixed_point(unknowns, coefficients), "name", "left"
    ).selectExpr(
        "name AS assignment_group",
        "stays AS stay_count",
        "handoffs AS handoff_count",
        "coalesce(value, 0) AS expected_handoffs",
    )


def _transform_assignments(changes: DataFrame, transform: Transform) -> DataFrame:
    """Apply `transform` to group assignment changes; `from_group` is null for a ticket's first assignment."""

    def transform_group_changes(timelines: DataFrame) -> DataFrame:
        with_previous_group = derive(
            with_adjacent_changes(timelines, "to_group"), from_group="previous.to_group"
        )
        return transform(with_previous_group.filter("NOT to_group <=> from_group"))

    assigned = changes.filter("NOT is_deleted AND inc_assignment_group IS NOT NULL")
    return transform_timelines(
        assigned, ["inc_assignment_group AS to_group"], transform_group_changes
    )
