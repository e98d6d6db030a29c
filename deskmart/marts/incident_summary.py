"""The incident summary mart: every staged row, with reporting dimensions added and free text dropped."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart import vocabulary
from deskmart.defaults import AS_OF
from deskmart.functions import rules
from deskmart.functions.expressions import case_when, bucket_label, literal
from deskmart.functions.times import days_between
from deskmart.marts.measures import IS_FIRST_CONTACT, IS_OPEN
from deskmart.marts.staging import CALENDAR_COLUMNS, RESOLUTION_COLUMNS, read_staged
from deskmart.operators.combine import derive
from deskmart.sources.warehouse import Warehouse, with_concurrent_writers

SUMMARY_TABLE = "incident_summary"

# Staging columns passed through to the summary, in output order.
_PASSTHROUGH_COLUMNS = (
    "incident_number",
    "category",
    "priority_level",
    "priority_rank",
    "current_state",
    "assignment_group",
    "assigned_to",
    "business_service",
    "close_code",
    "created_at",
    "resolved_at",
    "resolution_time_hours",
    *RESOLUTION_COLUMNS,
    *CALENDAR_COLUMNS,
)


def summarize_incidents(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Classify each staged row by resolution time, creation time and age."""
    days_to_resolve = "datediff(resolved_at, created_date)"
    timeframes = {
        f"{days_to_resolve} = 0": vocabulary.SAME_DAY,
        "resolved_at IS NOT NULL": vocabulary.MULTI_DAY,
    }
    in_business_hours = rules.in_business_hours("created_date", "created_hour")
    return derive(
        staged.selectExpr(*_PASSTHROUGH_COLUMNS),
        resolution_timeframe=case_when(timeframes, vocabulary.UNRESOLVED),
        resolution_time_bucket=bucket_label(
            "resolution_time_hours",
            vocabulary.RESOLUTION_HOURS_BUCKETS,
            vocabulary.UNRESOLVED,
        ),
        fcr_flag=case_when({IS_FIRST_CONTACT: vocabulary.FCR}, vocabulary.NON_FCR),
        created_during_business_hours=case_when(
            {in_business_hours: vocabulary.BUSINESS_HOURS}, vocabulary.OFF_HOURS
        ),
        days_open=f"if({IS_OPEN}, {days_between('created_at', literal(as_of))}, NULL)",
        aging_bucket=bucket_label("days_open", vocabulary.AGE_DAYS_BUCKETS),
        time_of_day_created=bucket_label(
            "created_hour", vocabulary.HOUR_OF_DAY_BUCKETS
        ),
        weekend_flag=rules.weekend_flag("created_date"),
    )


def write_summary(
    staged: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Overwrite the summary table, partitioned by month so that short date ranges can prune partitions."""
    summary = with_concurrent_writers(summarize_incidents(staged, as_of))
    return warehouse.replace(SUMMARY_TABLE, summary, ["created_year", "created_month"])


def read_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the full ticket extract lazily, so a query computes only the columns it uses."""
    return summarize_incidents(read_staged(spark, data_dir), as_of)


def incident_summary_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the incident summary, the ticket-level table that feeds the other marts and most charts."""
    return write_summary(
        read_staged(spark, data_dir), Warehouse(spark, output_dir), as_of
    )
