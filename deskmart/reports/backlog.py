"""Reports on the current ticket backlog and its reconstructed history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskmart.defaults import AS_OF
from deskmart.functions.expressions import ROWS, bucket_label, literal, is_in
from deskmart.functions.rules import due_time
from deskmart.functions.times import days_between, hours_between
from deskmart.marts.measures import HAS_GROUP, IS_OPEN
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.ordering import with_row_number
from deskmart.vocabulary import AGE_DAYS_BUCKETS, PRIORITY_CODES

# A ticket's open period is known if it has a valid resolution timestamp or is still open.
_HAS_KNOWN_LIFETIME = (
    f"(resolved_at >= created_at OR resolved_at IS NULL AND {IS_OPEN})"
)


def group_backlog_by_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 365
) -> DataFrame:
    """Compute each group's daily opened and resolved counts and end-of-day backlog for the days before `as_of`.

    Each ticket expands to two events rather than one row per day open. The backlog is their running
    sum, forward-filled over days without events while it is positive.
    """
    end = literal(as_of.date())
    opening_date = literal(as_of.date() - timedelta(days=days + 1))
    tickets = read_staged(spark, data_dir).filter(
        f"{HAS_GROUP} AND {_HAS_KNOWN_LIFETIME}"
    )
    events = tickets.selectExpr(
        "assignment_group",
        "stack(2, created_date, 1, 0, date(resolved_at), 0, 1) AS (event_date, opened, resolved)",
    )
    # Roll all earlier events into the day before the reporting period to form the opening balance.
    counts = aggregate(
        events.filter(f"event_date < {end}"),
        ["assignment_group", f"greatest(event_date, {opening_date}) AS event_date"],
        opened="sum(opened)",
        resolved="sum(resolved)",
    )
    window = "OVER (PARTITION BY assignment_group ORDER BY event_date)"
    balances = derive(
        counts,
        backlog=f"sum(opened - resolved) {window}",
        next_date=f"lead(event_date) {window}",
    )
    last_date = f"if(backlog > 0, coalesce(next_date, {end}) - 1, event_date)"
    filled = derive(
        balances, report_date=f"explode(sequence(event_date, {last_date}))"
    ).filter(f"report_date > {opening_date}")
    count_exprs = (
        f"if(report_date = event_date, {name}, 0) AS {name}"
        for name in ("opened", "resolved")
    )
    return filled.selectExpr("assignment_group", "report_date", *count_exprs, "backlog")


def month_end_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, months: int = 12
) -> DataFrame:
    """Count open tickets by aging bucket at each recent month-end cutoff.

    A ticket is exploded only over the cutoffs at which it was open; most tickets span none.
    """
    latest_cutoff = literal(as_of.date().replace(day=1))
    tickets = derive(
        read_staged(spark, data_dir).filter(_HAS_KNOWN_LIFETIME),
        first_turn=f"greatest(last_day(created_date) + 1, add_months({latest_cutoff}, {1 - months}))",
        last_turn=f"least(date(resolved_at), {latest_cutoff})",
    )
    cutoffs = "if(first_turn <= last_turn, sequence(first_turn, last_turn, INTERVAL 1 MONTH), NULL)"
    age = days_between("created_at", "cast(cutoff_date AS timestamp_ntz)")
    return aggregate(
        derive(derive(tickets, cutoff_date=f"explode({cutoffs})"), age=age),
        ["cutoff_date", f"{bucket_label('age', AGE_DAYS_BUCKETS)} AS aging_bucket"],
        incident_count=ROWS,
        max_days_open="max(age)",
    )


def open_sla_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank each group's open tickets by SLA deadline to form a work queue."""
    open_tickets = read_staged(spark, data_dir).filter(
        f"{IS_OPEN} AND {is_in('priority', PRIORITY_CODES)}"
    )
    deadlines = aggregate(
        open_tickets,
        ["assignment_group", "incident_number"],
        due_at=f"min({due_time('priority', 'created_at')})",
    )
    flagged = derive(
        deadlines,
        hours_left=hours_between(literal(as_of), "due_at"),
        is_overdue="hours_left < 0",
    )
    return with_row_number(
        flagged, ["assignment_group"], ["due_at", "incident_number"], "queue_position"
    )
