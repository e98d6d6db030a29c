"""Dashboard chart queries, one job per chart.

When `data_dir` points to a warehouse, each chart reads the most recently built marts and scans only
the month partitions it needs. If the marts do not exist, it is computed directly from the tickets.

Ticket-level charts accept all three filters. Charts based on daily KPIs accept only the time
range, and the group table accepts none. `dashboard_refresh` publishes all of them together.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart.dashboard import datasets
from deskmart.dashboard.filters import (
    TREND_DAYS,
    TimeRange,
    last_n_days,
    selected,
    filter_by_time_range,
)
from deskmart.defaults import AS_OF
from deskmart.marts.daily_kpis import DAILY_TABLE, daily_figures
from deskmart.marts.group_performance import GROUP_TABLE, group_key_figures
from deskmart.marts.incident_summary import SUMMARY_TABLE, summarize_incidents
from deskmart.marts.models import read_mart
from deskmart.marts.staging import read_staged, stage_tickets
from deskmart.sources.inputs import read_raw_tickets

DEFAULT_RANGE = last_n_days(AS_OF)
TREND_RANGE = last_n_days(AS_OF, TREND_DAYS)

FilterValues = Sequence[str] | None


def chart_daily_volume(
    spark: SparkSession, data_dir: str, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Return the number of tickets created per day, to show the demand trend."""
    return datasets.daily_volume(_read_daily_kpis(spark, data_dir, time_range))


def chart_sla_compliance(
    spark: SparkSession, data_dir: str, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Return the average daily SLA compliance as a single KPI."""
    return datasets.sla_compliance(_read_daily_kpis(spark, data_dir, time_range))


def chart_fcr_rate(
    spark: SparkSession, data_dir: str, time_range: TimeRange = DEFAULT_RANGE
) -> DataFrame:
    """Return the average daily first-contact resolution rate as a single KPI."""
    return datasets.fcr_rate(_read_daily_kpis(spark, data_dir, time_range))


def chart_weekly_sla(
    spark: SparkSession, data_dir: str, time_range: TimeRange = TREND_RANGE
) -> DataFrame:
    """Return the average daily SLA compliance for each week."""
    return datasets.weekly_sla(_read_daily_kpis(spark, data_dir, time_range))


def chart_priority_share(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = DEFAULT_RANGE,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    """Return the distribution of tickets by priority level."""
    return datasets.priority_share(
        _tickets(spark, data_dir, time_range, priorities, categories)
    )


def chart_category_counts(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = DEFAULT_RANGE,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    """Return ticket counts by category."""
    return datasets.category_counts(
        _tickets(spark, data_dir, time_range, priorities, categories)
    )


def chart_resolution_histogram(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = DEFAULT_RANGE,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    """Return a histogram of resolution times, including outliers."""
    return datasets.resolution_histogram(
        _tickets(spark, data_dir, time_range, priorities, categories)
    )


def chart_hourly_pattern(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = DEFAULT_RANGE,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    """Return the volume of created tickets by hour of day."""
    return datasets.hourly_pattern(
        _tickets(spark, data_dir, time_range, priorities, categories)
    )


def chart_close_codes(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = DEFAULT_RANGE,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    """Return the distribution of closed tickets by close code."""
    return datasets.close_codes(
        _tickets(spark, data_dir, time_range, priorities, categories)
    )


def chart_business_hours_share(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = DEFAULT_RANGE,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    """Return the volume of tickets created during and outside business hours."""
    return datasets.business_hours_share(
        _tickets(spark, data_dir, time_range, priorities, categories)
    )


def open_ticket_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    """Return the age distribution of open tickets. No time range applies, as it would exclude the oldest."""
    tickets = read_mart(
        spark, data_dir, SUMMARY_TABLE, lambda: read_staged(spark, data_dir)
    )
    return datasets.open_aging(
        selected(summarize_incidents(tickets, as_of), priorities, categories)
    )


def chart_top_groups(
    spark: SparkSession, data_dir: str, size: int = datasets.TOP_GROUPS
) -> DataFrame:
    """Return the top assignment groups by volume, with their resolution time and SLA compliance."""
    groups = read_mart(
        spark,
        data_dir,
        GROUP_TABLE,
        lambda: group_key_figures(read_staged(spark, data_dir)),
    )
    return datasets.top_groups(groups, size)


def _read_daily_kpis(
    spark: SparkSession, data_dir: str, time_range: TimeRange
) -> DataFrame:
    def build_from_tickets() -> DataFrame:
        tickets = _tickets(spark, data_dir, time_range)
        return daily_figures(
            tickets, "created_year", "created_month", *datasets.CHARTED_DAILY_FIGURES
        )

    return filter_by_time_range(
        read_mart(spark, data_dir, DAILY_TABLE, build_from_tickets), time_range
    )


def _tickets(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange,
    priorities: FilterValues = (),
    categories: FilterValues = (),
) -> DataFrame:
    def build_from_raw() -> DataFrame:
        return summarize_incidents(
            stage_tickets(read_raw_tickets(spark, data_dir, *time_range)), AS_OF
        )

    return selected(
        filter_by_time_range(
            read_mart(spark, data_dir, SUMMARY_TABLE, build_from_raw), time_range
        ),
        priorities,
        categories,
    )
