"""Precomputed aggregates for many filter combinations, so changing a filter does not rescan tickets."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.dashboard.saved_views import IS_CHOSEN, in_range_of
from deskmart.functions.expressions import ROWS
from deskmart.functions.ratios import total, total_micros
from deskmart.functions.times import to_hours
from deskmart.marts import measures
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive
from deskmart.session import materialize
from deskmart.sources.inputs import read_input
from deskmart.sources.warehouse import Warehouse

CUBE_TABLE = "filter_cube"


def evaluate_views(staged: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each saved view's KPIs from totals pre-aggregated by date, priority level and category."""
    daily_totals = materialize(
        aggregate(
            staged,
            ["created_date", "priority_level", "category"],
            tickets=ROWS,
            closed=measures.CLOSED_COUNT,
            timed=f"count({measures.CLOSED_DURATION})",
            micros=total_micros(measures.CLOSED_DURATION),
        )
    )
    totals_in_range = derive(
        in_range_of(views, daily_totals, "left"), selected=IS_CHOSEN
    )
    closed_hours = to_hours(total("micros", where="selected"))
    return aggregate(
        totals_in_range,
        ["view_id"],
        active_days="count(DISTINCT created_date)",
        total_incidents=total("tickets"),
        selected_incidents=total("tickets", where="selected"),
        closed_incidents=total("closed", where="selected"),
        avg_resolution_time_hours=f"try_divide({closed_hours}, {total('timed', where='selected')})",
    )


def filter_cube(staged: DataFrame) -> DataFrame:
    """Aggregate daily metrics over a cube of priority level and category, including subtotals and totals."""
    return staged.sparkSession.sql(
        f"""
        SELECT
            created_date,
            grouping(priority_level) = 1 AS all_priorities,
            grouping(category) = 1 AS all_categories,
            priority_level,
            category,
            {ROWS} AS incident_count,
            count(DISTINCT incident_number) AS distinct_incidents,
            {measures.SLA_APPLICABLE_COUNT} AS sla_applicable_count,
            {measures.SLA_MET_COUNT} AS sla_met_count
        FROM {{staged}}
        GROUP BY created_date, CUBE(priority_level, category)
        """,
        staged=staged,
    )


def dashboard_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved dashboard view in one pass over the tickets."""
    return evaluate_views(
        read_staged(spark, data_dir), read_input(spark, data_dir, "dashboard_views")
    )


def dashboard_filter_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the lookup table of metrics for every priority and category combination, including 'all'."""
    return Warehouse(spark, output_dir).replace(
        CUBE_TABLE, filter_cube(read_staged(spark, data_dir))
    )
