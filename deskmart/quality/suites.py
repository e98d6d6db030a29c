"""Data quality test suites for the raw table and the four models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskmart import vocabulary
from deskmart.defaults import AS_OF
from deskmart.marts.models import Models, build_or_load_models
from deskmart.operators.combine import union_all
from deskmart.quality.column_tests import (
    ColumnTest,
    accepted_values,
    in_range,
    not_null,
    run_tests,
    unique,
)
from deskmart.sources.inputs import read_raw_tickets
from deskmart.sources.warehouse import Warehouse


def _key(column: str) -> list[ColumnTest]:
    return [not_null(column), unique(column)]


def _required_enum_tests(column: str, accepted: tuple[str, ...]) -> list[ColumnTest]:
    return [not_null(column), accepted_values(column, accepted)]


SOURCE_TESTS = (
    *_key("inc_number"),
    not_null("inc_sys_created_on"),
    *_required_enum_tests("inc_category", vocabulary.CATEGORIES),
    *_required_enum_tests("inc_priority", vocabulary.PRIORITY_CODES),
    *_required_enum_tests("inc_state", vocabulary.STATES),
    in_range("resolution_time_hours", 0),
)
STAGING_TESTS = (
    *_key("incident_number"),
    *_required_enum_tests("priority_level", vocabulary.PRIORITY_LEVELS),
    *map(not_null, ("category", "current_state", "created_at")),
    accepted_values("sla_status", vocabulary.SLA_STATUSES),
    in_range("resolution_time_hours", 0),
)
SUMMARY_TESTS = (
    *_key("incident_number"),
    accepted_values(
        "resolution_timeframe",
        (vocabulary.SAME_DAY, vocabulary.MULTI_DAY, vocabulary.UNRESOLVED),
    ),
    accepted_values("fcr_flag", (vocabulary.FCR, vocabulary.NON_FCR)),
    accepted_values(
        "aging_bucket", [label for _, label in vocabulary.AGE_DAYS_BUCKETS]
    ),
)
DAILY_TESTS = (
    *_key("created_date"),
    not_null("total_incidents"),
    in_range("total_incidents", 0),
    in_range("sla_compliance_pct", 0, 100),
    in_range("closure_rate_pct", 0, 100),
)
GROUP_TESTS = (
    *_key("assignment_group"),
    not_null("total_assigned_incidents"),
    in_range("total_assigned_incidents", vocabulary.MIN_GROUP_TICKETS),
    accepted_values(
        "performance_tier", [tier.label for tier in vocabulary.PERFORMANCE_TIERS]
    ),
    in_range("sla_compliance_pct", 0, 100),
)


def run_model_tests(
    models: Models, summary_tests: Sequence[ColumnTest] = SUMMARY_TESTS
) -> DataFrame:
    """Run each model's tests and label the results with the name of the job that builds the model."""
    results = {
        "staging_incidents": run_tests(models.staging, STAGING_TESTS),
        "incident_summary_mart": run_tests(models.summary, summary_tests),
        "daily_kpis_mart": run_tests(models.daily, DAILY_TESTS),
        "group_performance_mart": run_tests(models.groups, GROUP_TESTS),
    }
    return union_all(
        df.select(lit(model).alias("model"), "*") for model, df in results.items()
    )


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per test on the raw tickets to surface data quality issues in the export."""
    return run_tests(read_raw_tickets(spark, data_dir), SOURCE_TESTS)


def model_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    rebuild: bool = True,
) -> DataFrame:
    """Build the four models and count failures per test on the stored rows.

    With `rebuild=False`, the existing marts in `output_dir` are tested instead, which detects corrupted marts.
    """
    raw = read_raw_tickets(spark, data_dir)
    return run_model_tests(
        build_or_load_models(raw, Warehouse(spark, output_dir), as_of, rebuild)
    )
