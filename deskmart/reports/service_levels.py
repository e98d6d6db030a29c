"""Detailed resolution time analysis and comparison of alternative SLA policies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from deskmart.defaults import AS_OF
from deskmart.functions.expressions import ROWS, array_of, literal
from deskmart.functions.ratios import percentage, total
from deskmart.functions.times import (
    HOUR,
    clock_micros,
    micros_between,
    to_hours,
    business_micros,
)
from deskmart.marts.measures import CLOSED_DURATION, CLOSED_COUNT, HAS_GROUP, IS_OPEN
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive, with_global_aggregates
from deskmart.operators.ordering import in_spans, with_running_totals
from deskmart.sources.inputs import read_input
from deskmart.vocabulary import CURRENT_POLICY, WORKDAY_HOURS

SURVIVAL_LIMIT_HOURS = (1, 4, 24, 72, 168, 720)


def working_hours_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resolved ticket's resolution time in business hours, excluding nights and weekends."""
    resolved = read_staged(spark, data_dir).filter("resolved_at IS NOT NULL")
    with_micros = derive(
        resolved, began=clock_micros("created_at"), ended=clock_micros("resolved_at")
    )
    working_hours = to_hours(f"{business_micros('ended')} - {business_micros('began')}")
    return with_micros.selectExpr(
        "incident_number",
        "created_at",
        "resolved_at",
        f"{to_hours('ended - began')} AS elapsed_hours",
        f"if(ended >= began, {working_hours}, NULL) AS working_hours",
        f"working_hours / {WORKDAY_HOURS} AS working_days",
    )


def sla_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's compliance under every SLA policy and count the tickets whose SLA status would change.

    Targets are whole hours, so tickets are pre-aggregated by resolution hours, rounded up, before the policy joins.
    """
    policies = read_input(spark, data_dir, "sla_policies").withColumnRenamed(
        "inc_priority", "priority"
    )
    current_policy = policies.filter(policies["policy_name"] == CURRENT_POLICY)
    resolved = read_staged(spark, data_dir).filter(
        f"{HAS_GROUP} AND resolved_at IS NOT NULL"
    )
    counts = aggregate(
        resolved,
        [
            "assignment_group",
            "priority",
            "ceil(resolution_time_hours) AS started_hours",
        ],
        tickets=ROWS,
    )
    joined = (
        with_global_aggregates(
            counts, policies, policy_names="collect_set(policy_name)"
        )
        .join(
            current_policy.selectExpr("priority", "target_hours AS target_in_force"),
            "priority",
            "left",
        )
        .selectExpr(
            *counts.columns, "target_in_force", "explode(policy_names) AS policy_name"
        )
        .join(policies, ["policy_name", "priority"], "left")
    )
    flagged = derive(
        joined,
        met="(started_hours <= target_hours) IS TRUE",
        met_today="(started_hours <= target_in_force) IS TRUE",
    )
    return aggregate(
        flagged,
        ["policy_name", "assignment_group"],
        applicable_count="sum(tickets)",
        met_count=total("tickets", where="met"),
        sla_compliance_pct=percentage(total("tickets", where="met"), "sum(tickets)"),
        newly_missed=total("tickets", where="met_today AND NOT met"),
        newly_met=total("tickets", where="met AND NOT met_today"),
    )


def resolution_survival_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the share of tickets still unresolved after each time limit, per priority level.

    Averages over closed tickets are biased low, because the slowest tickets are still open. The
    Kaplan-Meier estimator treats open tickets as right-censored at their age on `as_of`.
    """
    duration = f"if({IS_OPEN}, {micros_between('created_at', literal(as_of))}, {CLOSED_DURATION})"
    duration_cap = max(SURVIVAL_LIMIT_HOURS) * HOUR + 1
    risk_table = aggregate(
        read_staged(spark, data_dir),
        [
            "priority_level",
            f"least(coalesce({duration}, -1), {duration_cap}) AS waited",
        ],
        tickets=ROWS,
        resolved=CLOSED_COUNT,
    ).filter("waited >= 0")
    window_args = ["priority_level"], [desc("waited")]
    risk_table = with_running_totals(
        in_spans(risk_table, *window_args), *window_args, at_risk="tickets"
    )

    risk_table = derive(risk_table, log_survival="log1p(-resolved / at_risk)")
    within_limit = f"waited <= limit_hours * {HOUR}"
    all_resolved = f"bool_or({within_limit} AND resolved = at_risk)"
    return aggregate(
        derive(risk_table, limit_hours=f"explode({array_of(SURVIVAL_LIMIT_HOURS)})"),
        ["priority_level", "limit_hours"],
        resolved_count=total("resolved", where=within_limit),
        remaining_count=total("tickets", where=f"NOT {within_limit}"),
        unresolved_share=f"if({all_resolved}, 0, exp({total('log_survival', where=within_limit)}))",
    )
