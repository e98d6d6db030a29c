"""Parse the spreadsheet export into typed rows and stage them as CSV files."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from deskmart.quality.profile import null_count_aggregates
from deskmart.session import run_concurrently
from deskmart.sources.cells import sheet_cells, split_sheet
from deskmart.sources.csv_files import publish_csv, read_csv
from deskmart.sources.inputs import read_input
from deskmart.sources.schemas import RAW_TABLE_SCHEMA, TICKET_COLUMNS
from deskmart.sources.warehouse import Warehouse

STAGED_FILES = "staged_tickets"
REJECTED_ROWS_TABLE = "rejected_sheet_rows"

log = logging.getLogger(__name__)


def stage_sheet(sheet_rows: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the staged files and the rejected rows table, and log the extract's row and null counts."""
    cells = sheet_cells(sheet_rows)
    observation = Observation()
    accepted = split_sheet(
        cells.observe(observation, *null_count_aggregates(TICKET_COLUMNS))
    ).accepted
    rejected = split_sheet(cells).rejected
    run_concurrently(
        warehouse.spark,
        [
            lambda: publish_csv(accepted, warehouse, STAGED_FILES),
            lambda: warehouse.replace(REJECTED_ROWS_TABLE, rejected),
        ],
    )
    counts = observation.get
    log.info(
        "the sheet has %d rows and the columns %s",
        counts["total_rows"],
        list(TICKET_COLUMNS),
    )
    log.info(
        "missing values: %s",
        {name: counts[name] for name in TICKET_COLUMNS if counts[name]},
    )


def staged_tickets(warehouse: Warehouse) -> DataFrame:
    """Read the staged CSV files using the raw table schema."""
    return read_csv(warehouse, STAGED_FILES, RAW_TABLE_SCHEMA)


def extract_sheet_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the spreadsheet export as typed CSV with resolution hours, and return the staged data.

    Rows with unparseable timestamps are quarantined with a rejection reason rather than coerced.
    """
    warehouse = Warehouse(spark, output_dir)
    stage_sheet(read_input(spark, data_dir, "sheet_rows"), warehouse)
    return staged_tickets(warehouse)
