"""The daily KPI mart: ticket volume, resolution time and service quality by creation date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart import vocabulary
from deskmart.defaults import AS_OF
from deskmart.functions.expressions import ROWS, literal
from deskmart.functions.ratios import percentage
from deskmart.functions.rules import weekend_flag
from deskmart.functions.times import to_hours
from deskmart.marts import measures
from deskmart.marts.incident_summary import read_summary
from deskmart.marts.measures import (
    CLOSED_DURATION,
    CLOSED_COUNT,
    MART_PERCENTILES,
    count_equal,
)
from deskmart.marts.staging import CALENDAR_COLUMNS
from deskmart.operators.combine import aggregate, derive, move_columns_after
from deskmart.sources.warehouse import Warehouse

DAILY_TABLE = "daily_kpis"

_FIRST_CONTACT_COUNT = f"count_if({measures.IS_FIRST_CONTACT})"
_SAME_DAY_COUNT = count_equal("resolution_timeframe", vocabulary.SAME_DAY)
_BUSINESS_HOURS_COUNT = count_equal(
    "created_during_business_hours", vocabulary.BUSINESS_HOURS
)

# Columns computed in a single aggregation by date, in output order. First-contact and same-day
# resolutions are counted in any state but divided by the closed ticket count, so their rates can
# exceed 100%.
_METRICS = {
    **{
        name: CALENDAR_COLUMNS[name]
        for name in ("created_year", "created_month", "created_week")
    },
    "weekend_flag": weekend_flag("created_date"),
    "total_incidents": ROWS,
    "incidents_closed": CLOSED_COUNT,
    "incidents_open": measures.OPEN_COUNT,
    **measures.PRIORITY_COUNTS,
    **measures.CATEGORY_COUNTS,
    "avg_resolution_time_hours": measures.MEAN_CLOSED_HOURS,
    "min_resolution_time_hours": to_hours(f"min({CLOSED_DURATION})"),
    "max_resolution_time_hours": to_hours(f"max({CLOSED_DURATION})"),
    "sla_met_count": measures.SLA_MET_COUNT,
    "sla_missed_count": f"{measures.SLA_APPLICABLE_COUNT} - {measures.SLA_MET_COUNT}",
    "sla_applicable_count": measures.SLA_APPLICABLE_COUNT,
    "sla_compliance_pct": measures.SLA_COMPLIANCE,
    "fcr_count": _FIRST_CONTACT_COUNT,
    "fcr_rate_pct": percentage(_FIRST_CONTACT_COUNT, CLOSED_COUNT),
    "same_day_resolutions": _SAME_DAY_COUNT,
    "same_day_resolution_pct": percentage(_SAME_DAY_COUNT, CLOSED_COUNT),
    "business_hours_incidents": _BUSINESS_HOURS_COUNT,
    "off_hours_incidents": f"{ROWS} - {_BUSINESS_HOURS_COUNT}",
    "closure_rate_pct": percentage(CLOSED_COUNT, ROWS),
    "critical_incident_pct": percentage(
        measures.PRIORITY_COUNTS["critical_incidents"], ROWS
    ),
    "high_priority_incident_pct": percentage(measures.URGENT_COUNT, ROWS),
}


def daily_figures(tickets: DataFrame, *metric_names: str) -> DataFrame:
    """Compute only the requested mart metrics, with one row per creation date."""
    agg_exprs = {
        name: _METRICS[name] for name in metric_names if name not in MART_PERCENTILES
    }
    quantiles = {
        name: MART_PERCENTILES[name]
        for name in metric_names
        if name in MART_PERCENTILES
    }
    if not quantiles:
        return aggregate(tickets, ["created_date"], **agg_exprs)
    agg_exprs = agg_exprs or {"total_incidents": ROWS}
    metrics = measures.aggregate_with_percentiles(
        tickets, ["created_date"], CLOSED_DURATION, quantiles, **agg_exprs
    )
    return metrics.selectExpr("created_date", *metric_names)


def daily_kpis(summary: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the mart's KPIs for every date in `summary`."""
    kpis = derive(
        daily_figures(summary, *_METRICS, *MART_PERCENTILES),
        refreshed_at=literal(as_of),
    )
    return move_columns_after(kpis, avg_resolution_time_hours=MART_PERCENTILES)


def store_daily_kpis(
    summary: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Overwrite the daily KPI table."""
    return warehouse.replace(DAILY_TABLE, daily_kpis(summary, as_of))


def daily_kpis_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the daily KPI table of volume, resolution time and SLA trends, and return it latest date first."""
    stored = store_daily_kpis(
        read_summary(spark, data_dir, as_of), Warehouse(spark, output_dir), as_of
    )
    return stored.orderBy("created_date", ascending=False)
