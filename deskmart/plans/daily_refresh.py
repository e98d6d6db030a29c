"""Daily refresh pipeline: extract, load, check, rebuild the models, test."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart.defaults import AS_OF
from deskmart.functions.expressions import ROWS, literal
from deskmart.functions.ratios import total
from deskmart.ingest.raw_load import (
    REJECTED_RECORDS_TABLE,
    load_csv_folder,
    replace_raw_table,
)
from deskmart.ingest.sheet_extract import (
    REJECTED_ROWS_TABLE,
    STAGED_FILES,
    stage_sheet,
    staged_tickets,
)
from deskmart.marts.daily_kpis import DAILY_TABLE
from deskmart.marts.group_performance import GROUP_TABLE
from deskmart.marts.incident_summary import SUMMARY_TABLE, write_summary
from deskmart.marts.models import Models, write_aggregates, stored_models
from deskmart.marts.staging import publish_staging_view
from deskmart.operators.combine import aggregate, derive, cross_join_totals, union_all
from deskmart.plans.stages import RETRY_DELAY_SECONDS, Stage, run_stages
from deskmart.quality.column_tests import find_duplicate_values, run_tests
from deskmart.quality.load_checks import (
    DUPLICATE_NUMBERS,
    RESOLUTION_OUTLIERS,
    check_load,
    log_check_warnings,
)
from deskmart.quality.suites import SOURCE_TESTS, run_model_tests
from deskmart.sources.csv_files import success_marker_path
from deskmart.sources.inputs import (
    RAW_TABLE,
    files_fingerprint,
    input_path,
    read_input,
    read_raw_tickets,
)
from deskmart.sources.warehouse import Warehouse

CHECKS_TABLE = "load_checks"
TESTS_TABLE = "test_results"

# Written by the load check and reused by the source tests to avoid shuffling all ticket numbers again.
_DUPLICATES_TABLE = "work/repeated_numbers"

log = logging.getLogger(__name__)


def write_test_results(
    raw: DataFrame, models: Models, warehouse: Warehouse, /, **repeats: DataFrame
) -> None:
    """Run the source and model tests, write the results, and log any failures.

    `repeats` maps columns of `raw` to their precomputed duplicate values.
    """
    source_results = derive(
        run_tests(raw, SOURCE_TESTS, **repeats), model=literal(RAW_TABLE)
    )
    results = warehouse.replace(
        TESTS_TABLE, run_model_tests(models).unionByName(source_results)
    )
    for failed in results.filter("failures > 0").collect():
        log.warning(
            "%s.%s fails %s %d times",
            failed.model,
            failed.column_name,
            failed.test_name,
            failed.failures,
        )


def build_refresh_stages(
    load_raw: Callable[[], object], warehouse: Warehouse, as_of: datetime
) -> list[Stage]:
    """Build the stages from `load_raw`, which overwrites the raw table, through to testing the marts.

    Each stage reads only persisted data.
    """

    def run_load_checks() -> None:
        raw = warehouse.read(RAW_TABLE)
        duplicates = warehouse.replace(
            _DUPLICATES_TABLE, find_duplicate_values(raw, "inc_number")
        )
        log_check_warnings(warehouse.replace(CHECKS_TABLE, check_load(raw, duplicates)))

    def build_summary() -> None:
        write_summary(
            publish_staging_view(warehouse.read(RAW_TABLE), as_of), warehouse, as_of
        )

    def build_aggregates() -> None:
        write_aggregates(warehouse.read(SUMMARY_TABLE), warehouse, as_of)

    def run_quality_tests() -> None:
        raw = warehouse.read(RAW_TABLE)
        duplicates = warehouse.read(_DUPLICATES_TABLE)
        write_test_results(
            raw, stored_models(raw, warehouse, as_of), warehouse, inc_number=duplicates
        )

    return [
        Stage("load", load_raw, [RAW_TABLE]),
        Stage("check", run_load_checks, [CHECKS_TABLE, _DUPLICATES_TABLE]),
        Stage("summarize", build_summary, [SUMMARY_TABLE]),
        Stage("aggregate", build_aggregates, [DAILY_TABLE, GROUP_TABLE]),
        Stage("test", run_quality_tests, [TESTS_TABLE]),
    ]


def daily_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Refresh the warehouse from the spreadsheet export, and return a one-row report of output counts.

    Check and test failures are logged and stored; the run aborts only if a stage fails twice.
    A failed run resumes where it stopped when restarted with unchanged input files and the same
    as-of time.
    """
    warehouse = Warehouse(spark, output_dir)

    def extract() -> None:
        stage_sheet(read_input(spark, data_dir, "sheet_rows"), warehouse)

    stages = [
        Stage(
            "extract",
            extract,
            [REJECTED_ROWS_TABLE],
            [success_marker_path(STAGED_FILES)],
        ),
        *build_refresh_stages(
            lambda: replace_raw_table(staged_tickets(warehouse), warehouse),
            warehouse,
            as_of,
        ),
    ]
    run_id = _run_id(spark, input_path(spark, data_dir, "sheet_rows"), as_of)
    run_stages(warehouse, run_id, stages, retry_delay=retry_delay)
    return _build_run_report(warehouse, REJECTED_ROWS_TABLE, as_of)


def refresh_from_csv(
    folder: str, warehouse: Warehouse, as_of: datetime, line_sep: str = "\n"
) -> DataFrame:
    """Run the same refresh as `daily_refresh_run` on tickets exported as CSV files."""
    stages = build_refresh_stages(
        lambda: load_csv_folder(folder, warehouse, line_sep), warehouse, as_of
    )
    run_stages(
        warehouse,
        f"{_run_id(warehouse.spark, folder, as_of)} with {line_sep!r}",
        stages,
    )
    return _build_run_report(warehouse, REJECTED_RECORDS_TABLE, as_of)


def daily_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    stop_after: str = "summarize",
) -> DataFrame:
    """Simulate a restart: refresh from the full extract, stop midway, resume, and return counts per relation."""
    warehouse = Warehouse(spark, output_dir)
    extract_path = input_path(spark, data_dir, "raw_tickets")
    if extract_path.startswith(warehouse.path(f"{RAW_TABLE}/")):
        raise ValueError(
            "the raw table cannot be reloaded from itself; choose another output_dir"
        )
    stages = build_refresh_stages(
        lambda: replace_raw_table(read_raw_tickets(spark, data_dir), warehouse),
        warehouse,
        as_of,
    )
    run_id = _run_id(spark, extract_path, as_of)
    run_stages(warehouse, run_id, stages, stop_after)
    log.info("resumed with the stages %s", run_stages(warehouse, run_id, stages))

    raw = warehouse.read(RAW_TABLE)
    models = stored_models(raw, warehouse, as_of)
    count_specs = {
        "raw": (raw, ROWS),
        "staging": (models.staging, ROWS),
        SUMMARY_TABLE: (models.summary, ROWS),
        DAILY_TABLE: (models.daily, total("total_incidents")),
        GROUP_TABLE: (models.groups, total("total_assigned_incidents")),
    }
    return union_all(
        aggregate(
            df,
            [],
            relation=literal(name),
            row_count=ROWS,
            ticket_rows=ticket_count_expr,
        )
        for name, (df, ticket_count_expr) in count_specs.items()
    )


def _run_id(spark: SparkSession, location: str, as_of: datetime) -> str:
    return f"files {files_fingerprint(spark, location)} in {location} as of {as_of}"


def _build_run_report(
    warehouse: Warehouse, rejected_table: str, as_of: datetime
) -> DataFrame:
    raw = warehouse.read(RAW_TABLE)
    models = stored_models(raw, warehouse, as_of)
    check_totals = {
        column: total("found", where=f"check_name = {literal(check)}")
        for column, check in {
            "duplicate_numbers": DUPLICATE_NUMBERS,
            "outlier_rows": RESOLUTION_OUTLIERS,
        }.items()
    }
    counts = cross_join_totals(
        [
            aggregate(warehouse.read(rejected_table), [], rejected_rows=ROWS),
            aggregate(raw, [], raw_rows=ROWS),
            aggregate(warehouse.read(CHECKS_TABLE), [], **check_totals),
            aggregate(models.staging, [], staging_rows=ROWS),
            aggregate(models.summary, [], summary_rows=ROWS),
            aggregate(models.daily, [], daily_rows=ROWS),
            aggregate(models.groups, [], group_rows=ROWS),
            aggregate(models.daily, [], closed_incidents=total("incidents_closed")),
        ]
    )
    return counts.selectExpr("rejected_rows + raw_rows AS extracted_rows", "*")
