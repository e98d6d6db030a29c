"""Recurring incidents: the same caller reports the same configuration item again soon after a fix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskmart.functions.expressions import ROWS
from deskmart.functions.ratios import percentage
from deskmart.functions.times import WEEK, clock_micros, time_bucket
from deskmart.marts.measures import HAS_GROUP, IS_CLOSED, IS_FIRST_CONTACT
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.skew import transform_by_skew, lookup_join
from deskmart.session import materialize

RECURRENCE_WINDOW = WEEK

_CASE_KEYS = ("caller_id", "configuration_item")
_RESULT_COLUMNS = ("assignment_group", "is_quick", "recurred")


def repeat_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's rate of fixes followed within a week by a new incident for the same caller and item."""
    is_fix = f"{IS_CLOSED} AND {HAS_GROUP} AND resolved_at >= created_at"
    tickets = read_staged(spark, data_dir).selectExpr(
        *_CASE_KEYS,
        "incident_number",
        "assignment_group",
        f"{clock_micros('created_at')} AS reported_at",
        f"if({is_fix}, {clock_micros('resolved_at')}, NULL) AS fixed_at",
        f"{IS_FIRST_CONTACT} AS is_quick",
    )
    tickets = tickets.filter(" AND ".join(f"{name} IS NOT NULL" for name in _CASE_KEYS))
    return aggregate(
        transform_by_skew(
            tickets, _CASE_KEYS, _detect_recurrence_ordered, _detect_recurrence_bucketed
        ),
        ["assignment_group"],
        fix_count=ROWS,
        recurred_count="count_if(recurred)",
        recurrence_pct=percentage("count_if(recurred)", ROWS),
        fcr_count="count_if(is_quick)",
        fcr_recurred_count="count_if(is_quick AND recurred)",
    )


def _detect_recurrence_ordered(tickets: DataFrame) -> DataFrame:
    """Detect recurrences with a reverse-chronological window over the report and fix events per caller and item.

    Only two later reports need checking per fix: the next one, and the first after it with a different incident number.
    """
    events = tickets.selectExpr(
        "*", "stack(2, true, reported_at, false, fixed_at) AS (is_report, moment)"
    )
    lookahead_window = (
        f"OVER (PARTITION BY {', '.join(_CASE_KEYS)} ORDER BY moment DESC, is_report, incident_number"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    report = "if(is_report, struct(incident_number, moment), NULL)"
    events = derive(
        events.filter("moment IS NOT NULL"),
        next=f"last({report}, true) {lookahead_window}",
    )
    other_report = (
        "if(is_report AND next.incident_number != incident_number, next, NULL)"
    )
    events = derive(events, next_other=f"last({other_report}, true) {lookahead_window}")
    return _flag_recurrences(events.filter("NOT is_report"), ["next", "next_other"])


def _detect_recurrence_bucketed(tickets: DataFrame) -> DataFrame:
    """Detect recurrences for skewed keys from four candidate reports per weekly bucket, avoiding a full per-key sort.

    The week after a fix spans the end of its bucket and the start of the next. If any report falls in
    that week, so does the last of that bucket or the first of the next. Either may be the fixed
    incident itself, so checking the last two and the first two incidents gives an exact result.
    """
    join_keys = [*_CASE_KEYS, "slot"]
    bucketed = derive(tickets, slot=time_bucket("reported_at", RECURRENCE_WINDOW))
    incidents = aggregate(
        bucketed,
        [*join_keys, "incident_number"],
        earliest="min(reported_at)",
        latest="max(reported_at)",
    )
    candidates = incidents.selectExpr(
        *_CASE_KEYS,
        "incident_number",
        "stack(2, slot, -1, latest, slot - 1, 1, earliest) AS (slot, direction, moment)",
    )
    # Spark applies the row_number limit within each task before the shuffle.
    rank_window = f"OVER (PARTITION BY {', '.join(join_keys)}, direction ORDER BY direction * moment, incident_number)"
    top_candidates = derive(candidates, nearness=f"row_number() {rank_window}").filter(
        "nearness <= 2"
    )
    candidate_lookup = aggregate(
        top_candidates,
        join_keys,
        witnesses="collect_list(struct(incident_number, moment))",
    )

    fixes = derive(
        tickets.filter("fixed_at IS NOT NULL"),
        slot=time_bucket("fixed_at", RECURRENCE_WINDOW),
    )
    joined = lookup_join(fixes, materialize(candidate_lookup), join_keys, "left")
    return _flag_recurrences(joined, [f"get(witnesses, {index})" for index in range(4)])


def _flag_recurrences(fixes: DataFrame, report_exprs: Sequence[str]) -> DataFrame:
    """Flag fixes for which any of `report_exprs` is a different incident within the recurrence window."""
    conditions = (
        f"{report}.incident_number != incident_number AND {report}.moment - fixed_at BETWEEN 1 AND {RECURRENCE_WINDOW}"
        for report in report_exprs
    )
    return derive(fixes, recurred=" OR ".join(conditions)).select(*_RESULT_COLUMNS)
