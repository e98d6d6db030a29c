"""Streaming alerts that late-arriving rows can raise, update or retract.

These alerts need more detail than running aggregates retain. Each micro-batch appends its events
to a narrow, time-partitioned log. Affected alerts are then recomputed from only the relevant
partitions and upserted into the alert table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.types import StructType

from deskmart.changes.timeline import (
    HAS_NUMBER,
    IS_PENDING,
    NUMBER,
    VERSION,
    transform_timelines,
    with_adjacent_changes,
)
from deskmart.defaults import CHANGES_UNTIL
from deskmart.functions.expressions import array_of, literal, is_in, struct_of
from deskmart.functions.rules import due_time
from deskmart.functions.times import month_number
from deskmart.marts.staging import IS_STAGEABLE
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize
from deskmart.sources.inputs import stream_input
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.versioned import VersionedTable
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.runner import run_available_batches, with_rocksdb_state_store
from deskmart.vocabulary import URGENT_CODES

SURGE_TABLE = "surge_alerts"
BREACH_TABLE = "sla_breach_alerts"

SURGE_MIN_INCIDENTS = 3
SURGE_WINDOW = "60 minutes"
SURGE_SLIDE = "15 minutes"

_URGENT_EVENT_LOG = "urgent_sightings"
_SURGE_SCHEMA = "business_service string, window_start timestamp_ntz, window_end timestamp_ntz, incident_count bigint"

_DEADLINE_LOG = "sla_deadlines"
_DEADLINE_FIELDS = ("inc_priority", "inc_assignment_group", "due_at")
_BREACH_SCHEMA = (
    "inc_number string, change_id bigint, inc_priority string, inc_assignment_group string,"
    " due_at timestamp_ntz, breached_at timestamp_ntz, judgement bigint, is_deleted boolean"
)
_CLOCK_METADATA_KEY = f"{BREACH_TABLE}.clock"
_EVALUATIONS_METADATA_KEY = f"{BREACH_TABLE}.judgements"


def stream_urgent_surge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of urgent incident surges per business service, using one-hour sliding windows."""
    warehouse = Warehouse(spark, output_dir)
    alerts = MonthlyTable(warehouse, SURGE_TABLE, filed_by="window_start")
    tickets = stream_input(spark, data_dir, "raw_tickets", files_per_batch)
    urgent_events = tickets.filter(
        f"{IS_STAGEABLE} AND {is_in('inc_priority', URGENT_CODES)}"
    ).selectExpr(
        "inc_business_service AS business_service",
        NUMBER,
        "inc_sys_created_on AS created_at",
        "unix_date(date(inc_sys_created_on)) AS day_number",
        f"{month_number('inc_sys_created_on')} AS month",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = warehouse.append(_URGENT_EVENT_LOG, batch_df, batch_id)
        new_days = [
            day for (day,) in new_events.select("day_number").distinct().collect()
        ]
        # A window can span midnight, so it may start on the day before an event it contains.
        start_days = {day - offset for day in new_days for offset in (0, 1)}
        scan_days = {day + offset for day in start_days for offset in (0, 1)}
        months_expr = f"transform({array_of(scan_days)}, day -> {month_number('date_from_unix_date(day)')})"
        candidate_events = warehouse.read(_URGENT_EVENT_LOG).filter(
            f"array_contains({months_expr}, month)"
        )
        surges = _detect_surges(candidate_events.filter(is_in("day_number", scan_days)))
        surges = materialize(
            surges.filter(is_in("unix_date(date(window_start))", start_days))
        )
        # Counts never decrease, so the recomputed alerts include all existing alerts for these windows.
        alerts.upsert(surges, surges.select("window_start").distinct())

    warehouse.create_log_if_absent(_URGENT_EVENT_LOG, urgent_events.schema, ["month"])
    alerts.create_if_absent(StructType.fromDDL(_SURGE_SCHEMA))
    run_available_batches(urgent_events, warehouse, SURGE_TABLE, write_batch)
    return alerts.read()


def stream_sla_breach_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    until: datetime = CHANGES_UNTIL,
) -> DataFrame:
    """Maintain one alert per ticket that was open past its SLA deadline at any time before `until`.

    `until` is the evaluation cutoff. Rerunning with a later cutoff raises alerts that became due in
    between, even for unchanged tickets. Streaming state tracks the extract dates of each ticket,
    so a micro-batch reads only those partitions of the log.
    """
    warehouse = Warehouse(spark, output_dir)
    alerts = VersionedTable(
        warehouse, BREACH_TABLE, NUMBER, ["judgement"], filed_by="breached_at"
    )
    changes = stream_input(
        with_rocksdb_state_store(spark), data_dir, "ticket_changes", files_per_batch
    ).filter(HAS_NUMBER)
    deadlines = derive(
        changes,
        due_at=f"if({IS_PENDING}, {due_time('inc_priority', 'inc_sys_created_on')}, NULL)",
    )
    deadlines = deadlines.select(NUMBER, *VERSION, *_DEADLINE_FIELDS, "extract_date")
    extracts_by_ticket = aggregate(
        deadlines, [NUMBER], extracts="collect_set(extract_date)"
    )

    def evaluate_alerts(tickets: DataFrame, deadline_log: DataFrame) -> None:
        breaches = _find_first_breaches(
            materialize(lookup_join(deadline_log, tickets, [NUMBER], "left_semi")),
            until,
        )
        evaluation_id = (warehouse.notes.load(_EVALUATIONS_METADATA_KEY) or 0) + 1
        warehouse.notes.save(_EVALUATIONS_METADATA_KEY, evaluation_id)
        alert_updates = tickets.join(breaches, NUMBER, "left")
        alerts.append(
            derive(
                alert_updates,
                judgement=f"{evaluation_id}L",
                is_deleted="breached_at IS NULL",
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        warehouse.append(
            _DEADLINE_LOG,
            batch_df.filter("extracts IS NULL").drop("extracts"),
            batch_id,
        )
        affected_tickets = batch_df.filter("extracts IS NOT NULL")
        dates = [
            date
            for (date,) in affected_tickets.selectExpr("explode(extracts)")
            .distinct()
            .collect()
        ]
        evaluate_alerts(
            affected_tickets.select(NUMBER),
            warehouse.read(_DEADLINE_LOG).filter(is_in("extract_date", dates)),
        )

    warehouse.create_log_if_absent(_DEADLINE_LOG, deadlines.schema, ["extract_date"])
    alerts.create_if_absent(StructType.fromDDL(_BREACH_SCHEMA))

    # Record every cutoff that stored alerts may have been evaluated against, including by interrupted runs.
    cutoffs = sorted(
        {*(warehouse.notes.load(_CLOCK_METADATA_KEY) or ()), until.isoformat()}
    )
    warehouse.notes.save(_CLOCK_METADATA_KEY, cutoffs)
    run_available_batches(
        deadlines.unionByName(extracts_by_ticket, allowMissingColumns=True),
        warehouse,
        BREACH_TABLE,
        write_batch,
        "update",
    )
    if len(cutoffs) > 1:
        earliest, latest = (
            literal(datetime.fromisoformat(cutoff))
            for cutoff in (cutoffs[0], cutoffs[-1])
        )
        is_due_between_cutoffs = f"due_at IS NOT NULL AND greatest(due_at, updated_at) BETWEEN {earliest} AND {latest}"
        deadline_log = warehouse.read(_DEADLINE_LOG)
        evaluate_alerts(
            materialize(
                deadline_log.filter(is_due_between_cutoffs).select(NUMBER).distinct()
            ),
            deadline_log,
        )
        warehouse.notes.save(_CLOCK_METADATA_KEY, [until.isoformat()])
    return alerts.read().filter("NOT is_deleted").drop("judgement", "is_deleted")


def _detect_surges(urgent_events: DataFrame) -> DataFrame:
    window_counts = aggregate(
        urgent_events.withColumn(
            "period", window("created_at", SURGE_WINDOW, SURGE_SLIDE)
        ),
        [
            "business_service",
            "period.start AS window_start",
            "period.end AS window_end",
        ],
        incident_count=f"count(DISTINCT {NUMBER})",
    )
    return window_counts.filter(f"incident_count >= {SURGE_MIN_INCIDENTS}")


def _find_first_breaches(deadlines: DataFrame, until: datetime) -> DataFrame:
    """Return each ticket's earliest change that was in effect after its SLA deadline."""

    def get_first_breach(timelines: DataFrame) -> DataFrame:
        candidates = derive(
            with_adjacent_changes(timelines, "updated_at"),
            breached_at="greatest(due_at, updated_at)",
        )
        breaches = candidates.filter(
            f"due_at IS NOT NULL AND breached_at < least(next.updated_at, {literal(until)})"
        )
        return aggregate(
            breaches,
            [NUMBER],
            breach=f"min({struct_of(*VERSION, *_DEADLINE_FIELDS, 'breached_at')})",
        )

    return (
        transform_timelines(deadlines, _DEADLINE_FIELDS, get_first_breach)
        .select(NUMBER, "breach.*")
        .drop("updated_at")
    )
