"""Ticket state, priority and assignment history (SCD Type 2), and time-in-state metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart.changes.timeline import (
    IS_PENDING,
    NUMBER,
    VERSION,
    transform_timelines,
    with_adjacent_changes,
)
from deskmart.defaults import CHANGES_UNTIL
from deskmart.functions.expressions import ROWS, literal, struct_of
from deskmart.functions.ratios import total_micros
from deskmart.functions.times import micros_between, to_hours
from deskmart.marts.measures import aggregate_with_percentiles
from deskmart.operators.combine import aggregate
from deskmart.operators.ordering import with_running_totals
from deskmart.session import materialize
from deskmart.sources.inputs import read_changes
from deskmart.sources.warehouse import Warehouse

HISTORY_TABLE = "ticket_history"
TRACKED_COLUMNS = ("inc_state", "inc_priority", "inc_assignment_group")


def ticket_history(changes: DataFrame) -> DataFrame:
    """Return one row per validity period of a ticket's state, priority and group; a deletion ends the period."""

    def build_validity_periods(timelines: DataFrame) -> DataFrame:
        status_changes = with_adjacent_changes(timelines, "status").filter(
            "NOT status <=> previous.status"
        )
        versions = with_adjacent_changes(status_changes, "updated_at").filter(
            "status IS NOT NULL"
        )
        return with_running_totals(
            versions, [NUMBER], VERSION, version_no="1"
        ).selectExpr(
            "change_id",
            NUMBER,
            "int(version_no) AS version_no",
            "status.*",
            "updated_at AS valid_from",
            "next.updated_at AS valid_to",
            "next IS NULL AS is_current",
        )

    return transform_timelines(
        changes,
        [f"if(is_deleted, NULL, {struct_of(*TRACKED_COLUMNS)}) AS status"],
        build_validity_periods,
    )


def ticket_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history table, which supports point-in-time queries on changed tickets."""
    return Warehouse(spark, output_dir).replace(
        HISTORY_TABLE, ticket_history(read_changes(spark, data_dir))
    )


def time_in_state(
    spark: SparkSession, data_dir: str, until: datetime = CHANGES_UNTIL
) -> DataFrame:
    """Compute the time tickets spend in each open state per assignment group, to identify bottlenecks."""
    keys = ["inc_assignment_group", "inc_state"]
    cutoff = literal(until)
    duration_micros = micros_between(
        "updated_at", f"coalesce(next.updated_at, {cutoff})"
    )

    def sum_wait_times(timelines: DataFrame) -> DataFrame:
        pending = with_adjacent_changes(timelines, "updated_at").filter(IS_PENDING)
        return aggregate(
            pending, [NUMBER, *keys], waited=f"sum({duration_micros})"
        ).drop(NUMBER)

    changes = read_changes(spark, data_dir).filter(f"updated_at < {cutoff}")
    wait_times = materialize(
        transform_timelines(changes, ["is_deleted", *keys], sum_wait_times)
    )
    metrics = {"ticket_count": ROWS, "total_hours": to_hours(total_micros("waited"))}
    return aggregate_with_percentiles(
        wait_times, keys, "waited", {"median_hours": 0.5}, **metrics
    )
