"""Per-group service metrics that require ticket history: reopen rate and hold-adjusted SLA compliance.

A ticket's history starts from its state in the full extract. Conflicting rows there are deduplicated
by latest resolution time, then latest creation time, then greatest state and group.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart.changes.timeline import (
    HAS_NUMBER,
    NUMBER,
    transform_timelines,
    with_adjacent_changes,
)
from deskmart.defaults import AS_OF
from deskmart.functions.expressions import ROWS, literal
from deskmart.functions.ratios import mean_hours, percentage, total_micros
from deskmart.functions.rules import is_closed, is_open, target_hours
from deskmart.functions.times import HOUR, micros_between, to_hours
from deskmart.operators.combine import aggregate, derive, max_row_per_group
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize
from deskmart.sources.inputs import read_changes, read_input
from deskmart.sources.schemas import TIME_COLUMNS
from deskmart.vocabulary import ON_HOLD

_GROUP = "inc_assignment_group AS assignment_group"
_IS_ON_HOLD = f"state = {literal(ON_HOLD)}"


def reopen_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each group's closed tickets are reopened, which the closure rate alone does not show.

    A closure is a contiguous period in the Closed state, attributed to the group assigned at its start.
    Each ticket that is Closed in the full extract has one, dated by its resolution time; corrections
    do not start a new closure. A closure counts as reopened if the change that ends it has an open state.
    """

    def find_closures(timelines: DataFrame) -> DataFrame:
        state_changes = with_adjacent_changes(timelines, "state").filter(
            "NOT state <=> previous.state"
        )
        closed = with_adjacent_changes(state_changes, "state", "since").filter(
            is_closed("state")
        )
        duration = micros_between("since", "next.since")
        return closed.selectExpr(
            "assignment_group",
            f"{is_open('next.state')} AS reopened",
            f"{duration} AS lasted",
        )

    history = _build_state_history(
        derive(_initial_states(spark, data_dir), since="inc_resolved_at"),
        spark,
        data_dir,
    )
    return aggregate(
        transform_timelines(history, ["state", "since", _GROUP], find_closures),
        ["assignment_group"],
        closure_count=ROWS,
        reopened_count="count_if(reopened)",
        reopened_pct=percentage("count_if(reopened)", ROWS),
        avg_hours_to_reopening=mean_hours("if(reopened, lasted, NULL)"),
    )


def hold_adjusted_sla(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each group's SLA compliance, both including and excluding time on hold.

    The difference shows how many breaches are due to waiting on others. Only changed tickets whose
    latest change is closed with a resolution time are included, attributed to that change's group.
    Hold periods are clipped to the interval between creation and resolution. The full extract does
    not record when a hold began, so holds already in progress are counted from `as_of`.
    """
    is_sla_eligible = f"updated_at IS NOT NULL AND until IS NULL AND {is_closed('state')} AND took IS NOT NULL"

    def find_holds_and_closures(timelines: DataFrame) -> DataFrame:
        intervals = derive(
            with_adjacent_changes(timelines, "since"), until="next.since"
        ).drop("previous", "next")
        return derive(intervals, took=micros_between(*TIME_COLUMNS)).filter(
            f"{_IS_ON_HOLD} OR ({is_sla_eligible})"
        )

    initial_holds = derive(
        _initial_states(spark, data_dir).filter(_IS_ON_HOLD), since=literal(as_of)
    )
    columns = [
        "state",
        "since",
        _GROUP,
        *TIME_COLUMNS,
        f"{target_hours('inc_priority')} * {HOUR} AS allowed",
    ]
    periods = materialize(
        transform_timelines(
            _build_state_history(initial_holds, spark, data_dir),
            columns,
            find_holds_and_closures,
        )
    )

    closed = periods.filter(is_sla_eligible)
    holds = periods.filter(_IS_ON_HOLD).select(NUMBER, "since", "until")
    overlap_micros = micros_between(
        "greatest(since, inc_sys_created_on)", "least(until, inc_resolved_at)"
    )
    holds_with_bounds = lookup_join(
        holds, closed.select(NUMBER, *TIME_COLUMNS), [NUMBER]
    )
    hold_durations = aggregate(
        holds_with_bounds, [NUMBER], held=f"sum(greatest({overlap_micros}, 0))"
    )
    return aggregate(
        derive(closed.join(hold_durations, NUMBER, "left"), held="coalesce(held, 0)"),
        ["assignment_group"],
        closed_tickets=ROWS,
        held_tickets="count_if(held > 0)",
        hours_on_hold=to_hours(total_micros("held")),
        sla_compliance_pct=percentage("count_if(took <= allowed)", ROWS),
        adjusted_compliance_pct=percentage("count_if(took - held <= allowed)", ROWS),
    )


def _initial_states(spark: SparkSession, data_dir: str) -> DataFrame:
    full_extract = read_input(spark, data_dir, "raw_tickets").filter(HAS_NUMBER)
    states = full_extract.selectExpr(
        NUMBER, *TIME_COLUMNS, "inc_state AS state", "inc_assignment_group"
    )
    return materialize(
        max_row_per_group(states, [NUMBER], ["inc_resolved_at", "inc_sys_created_on"])
    )


def _build_state_history(
    initial_states: DataFrame, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Add `state` and its start time `since` to changes, then union the unversioned initial states, which sort first."""
    changes = derive(
        read_changes(spark, data_dir),
        state="if(is_deleted, NULL, inc_state)",
        since="updated_at",
    )
    return changes.unionByName(initial_states, allowMissingColumns=True)
