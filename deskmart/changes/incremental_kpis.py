"""Incrementally update the daily KPIs by recomputing only the dates affected by changes."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskmart.changes.merge import TicketTable, split_into_batches
from deskmart.changes.timeline import NUMBER
from deskmart.functions.expressions import array_of, is_in
from deskmart.functions.times import month_number
from deskmart.marts.daily_kpis import daily_figures
from deskmart.marts.measures import MART_PERCENTILES
from deskmart.marts.staging import stage_tickets
from deskmart.operators.combine import constant_rows
from deskmart.session import materialize
from deskmart.sources.inputs import read_changes, read_input, with_resolution_hours
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.schemas import TIME_COLUMNS
from deskmart.sources.warehouse import Warehouse

KPI_TABLE = "incremental_daily_kpis"

_KPI_COLUMNS = (
    "total_incidents",
    "incidents_closed",
    "incidents_open",
    *MART_PERCENTILES,
    "sla_compliance_pct",
)

# Percentiles cannot be updated incrementally, so the underlying tickets are stored to recompute them.
_TICKET_TABLE = "incremental_kpi_tickets"
_TICKET_COLUMNS = (NUMBER, "inc_priority", "inc_state", *TIME_COLUMNS)

_STALE_DAYS_KEY = f"{KPI_TABLE}.stale_days"
_DAY = "unix_date(date(inc_sys_created_on))"
_MONTH = month_number("inc_sys_created_on")

log = logging.getLogger(__name__)


def incremental_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = 1,
    since: date | None = None,
) -> DataFrame:
    """Update the stored daily KPIs from the daily extracts and return them.

    The first run computes the KPIs from the full extract. After that, only the old and new creation
    dates of changed tickets are recomputed, and the result matches a full rebuild. Reapplying an
    extract is idempotent; use `since` to avoid rereading extracts that were already applied.
    """
    warehouse = Warehouse(spark, output_dir)
    tickets = TicketTable(warehouse, _TICKET_TABLE, _TICKET_COLUMNS)
    tickets.start_from(read_input(spark, data_dir, "raw_tickets"))
    kpis = MonthlyTable(warehouse, KPI_TABLE, filed_by="created_date")
    if not kpis.exists():
        kpis.replace(_compute_daily_kpis(tickets.rows()))
    for batch in split_into_batches(read_changes(spark, data_dir, since), loads):
        _apply_changes(kpis, tickets, batch, warehouse)
    return kpis.read()


def _apply_changes(
    kpis: MonthlyTable, tickets: TicketTable, changes: DataFrame, warehouse: Warehouse
) -> None:
    updates, replaced = tickets.effect_of(changes)
    affected_days = (
        replaced.selectExpr(_DAY, _MONTH)
        .union(updates.selectExpr(_DAY, _MONTH))
        .distinct()
        .dropna()
    )

    # Save the stale days before the merge overwrites the old dates, so an interrupted run can recover.
    stale_day_to_month = dict(
        [*(warehouse.notes.load(_STALE_DAYS_KEY) or ()), *affected_days.collect()]
    )
    warehouse.notes.save(_STALE_DAYS_KEY, list(stale_day_to_month.items()))
    tickets.merge(updates)

    days = sorted(stale_day_to_month)
    months = set(stale_day_to_month.values())
    log.info("recomputing the KPIs of %d dates", len(days))
    if days:
        affected_tickets = tickets.rows(months).filter(is_in(_DAY, days))
        dates = constant_rows(
            warehouse.spark, f"explode({array_of(days)}) AS stale_day"
        )
        dates = dates.selectExpr("date_from_unix_date(stale_day) AS created_date")
        kpis.upsert(materialize(_compute_daily_kpis(affected_tickets)), dates)
        warehouse.notes.save(_STALE_DAYS_KEY, [])


def _compute_daily_kpis(tickets: DataFrame) -> DataFrame:
    return daily_figures(stage_tickets(with_resolution_hours(tickets)), *_KPI_COLUMNS)
