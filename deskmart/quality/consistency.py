"""Cross-table consistency checks: reconcile the models with each other and with the current SLA targets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart.defaults import AS_OF
from deskmart.functions.expressions import ROWS
from deskmart.functions.ratios import total
from deskmart.functions.rules import sla_status
from deskmart.marts.measures import HAS_GROUP, meets_min_group_size
from deskmart.marts.models import Models, build_or_load_models
from deskmart.marts.staging import IS_STAGEABLE, read_staged
from deskmart.operators.combine import aggregate, derive, cross_join_totals
from deskmart.sources.inputs import read_input, read_raw_tickets
from deskmart.sources.warehouse import Warehouse
from deskmart.vocabulary import CURRENT_POLICY


def reconcile_counts(raw: DataFrame, models: Models) -> DataFrame:
    """Return one row with each table's ticket count, the intentionally excluded counts and a consistency flag."""
    counts = cross_join_totals(
        [
            aggregate(
                raw, [], raw_rows=ROWS, dropped_rows=f"count_if(NOT {IS_STAGEABLE})"
            ),
            aggregate(models.staging, [], staging_rows=ROWS),
            aggregate(models.summary, [], summary_rows=ROWS),
            aggregate(models.daily, [], daily_total=total("total_incidents")),
            aggregate(models.groups, [], group_total=total("total_assigned_incidents")),
            aggregate(
                aggregate(models.staging, ["assignment_group"], tickets=ROWS),
                [],
                ungrouped_rows=total("tickets", where=f"NOT {HAS_GROUP}"),
                small_group_rows=total(
                    "tickets",
                    where=f"{HAS_GROUP} AND NOT {meets_min_group_size('tickets')}",
                ),
            ),
        ]
    )
    totals = (
        "staging_rows",
        "summary_rows",
        "daily_total",
        "group_total + ungrouped_rows + small_group_rows",
    )
    return derive(
        counts,
        is_consistent=" AND ".join(
            f"{expr} = raw_rows - dropped_rows" for expr in totals
        ),
    )


def incident_count_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    rebuild: bool = True,
) -> DataFrame:
    """Build the models and reconcile their counts to check that no ticket is dropped or duplicated.

    With `rebuild=False`, the existing marts in `output_dir` are counted instead, which detects stale marts.
    """
    raw = read_raw_tickets(spark, data_dir)
    return reconcile_counts(
        raw, build_or_load_models(raw, Warehouse(spark, output_dir), as_of, rebuild)
    )


def sla_logic_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged SLA statuses against the current policy to detect drift.

    Targets are whole hours, so rows are pre-aggregated by resolution hours, rounded up, before the join.
    """
    policies = read_input(spark, data_dir, "sla_policies")
    status_counts = aggregate(
        read_staged(spark, data_dir),
        [
            "priority AS inc_priority",
            "sla_status AS model_status",
            "ceil(resolution_time_hours) AS started_hours",
        ],
        tickets=ROWS,
    )
    return aggregate(
        derive(
            status_counts.join(
                policies.filter(policies["policy_name"] == CURRENT_POLICY),
                "inc_priority",
                "left",
            ),
            expected_status=sla_status("started_hours", "target_hours"),
        ),
        ["inc_priority", "model_status", "expected_status"],
        row_count="sum(tickets)",
        agrees="model_status = expected_status",
    )
