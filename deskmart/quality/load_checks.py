"""Post-load checks for duplicates and resolution time outliers, and a report of the outlier rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deskmart.functions.expressions import ROWS, case_when, literal
from deskmart.functions.rules import check_status, is_outlier
from deskmart.operators.combine import aggregate, derive
from deskmart.quality.column_tests import find_duplicate_values
from deskmart.session import materialize
from deskmart.sources.inputs import read_raw_tickets
from deskmart.sources.schemas import TIME_COLUMNS
from deskmart.vocabulary import MAX_PLAUSIBLE_HOURS

DUPLICATE_NUMBERS = "duplicate_numbers"
RESOLUTION_OUTLIERS = "resolution_outliers"

_IS_OUTLIER = is_outlier("resolution_time_hours")

log = logging.getLogger(__name__)


def check_load(raw: DataFrame, duplicate_numbers: DataFrame) -> DataFrame:
    """Count duplicate incident numbers (from `find_duplicate_values`) and resolution time outliers, one row each."""
    duplicates = aggregate(
        duplicate_numbers, [], check_name=literal(DUPLICATE_NUMBERS), found=ROWS
    )
    outliers = aggregate(
        raw,
        [],
        check_name=literal(RESOLUTION_OUTLIERS),
        found=f"count_if({_IS_OUTLIER})",
    )
    return derive(
        duplicates.unionByName(outliers), status=check_status("found", "warn")
    )


def log_check_warnings(checks: DataFrame) -> None:
    """Log a warning for each `check_load` result with a non-zero count."""
    for check in checks.filter("found > 0").collect():
        log.warning("load check %s found %d", check.check_name, check.found)


def load_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn about duplicate incident numbers and resolution time outliers without failing the job."""
    raw = read_raw_tickets(spark, data_dir)
    checks = materialize(check_load(raw, find_duplicate_values(raw, "inc_number")))
    log_check_warnings(checks)
    return checks


def resolution_outlier_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose resolution time is negative or implausibly long."""
    columns = (
        "inc_number",
        "inc_assignment_group",
        "inc_priority",
        "inc_state",
        *TIME_COLUMNS,
        "resolution_time_hours",
    )
    reason = case_when(
        {"resolution_time_hours < 0": "negative"}, f"over_{MAX_PLAUSIBLE_HOURS}_hours"
    )
    return (
        read_raw_tickets(spark, data_dir)
        .filter(_IS_OUTLIER)
        .selectExpr(*columns, f"{reason} AS reason")
    )
