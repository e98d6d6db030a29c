"""Full-refresh load of the typed raw table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import IntegerType, StructField, StructType

from deskmart.functions.times import month_number
from deskmart.operators.combine import derive
from deskmart.session import run_concurrently
from deskmart.sources.csv_files import (
    find_malformed_files,
    read_ticket_files,
    split_records,
    unpack_records,
)
from deskmart.sources.inputs import (
    MONTH_PARTITION_COLUMN,
    RAW_TABLE,
    register_as_raw_tickets,
    read_input,
)
from deskmart.sources.schemas import RAW_TABLE_SCHEMA
from deskmart.sources.warehouse import Warehouse

REJECTED_RECORDS_TABLE = "rejected_csv_records"

_PARTITIONED_SCHEMA = StructType(
    [*RAW_TABLE_SCHEMA, StructField(MONTH_PARTITION_COLUMN, IntegerType())]
)
_NAMED_FILES = 5

log = logging.getLogger(__name__)


class MalformedCsvError(ValueError):
    """Raised when CSV files cannot be reliably split into records."""


def replace_raw_table(tickets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the month-partitioned raw table, creating it if needed and preserving its declared types."""
    warehouse.create_if_absent(RAW_TABLE, _PARTITIONED_SCHEMA, [MONTH_PARTITION_COLUMN])
    tickets_with_month = derive(
        tickets, **{MONTH_PARTITION_COLUMN: month_number("inc_sys_created_on")}
    )
    observation = Observation()
    raw = warehouse.replace_rows(
        RAW_TABLE, tickets_with_month.observe(observation, count("*").alias("rows"))
    )
    register_as_raw_tickets(warehouse, RAW_TABLE)
    log.info(
        "loaded %d rows into %s", observation.get["rows"], warehouse.path(RAW_TABLE)
    )
    return raw.drop(MONTH_PARTITION_COLUMN)


def load_csv_folder(
    folder: str, warehouse: Warehouse, line_sep: str = "\n"
) -> DataFrame:
    """Overwrite the raw table with the ticket files in `folder`, and quarantine invalid records.

    Broken quoting or an unexpected line separator would also corrupt valid records, so both raise
    `MalformedCsvError` before anything is overwritten.
    """
    if malformed_files := find_malformed_files(warehouse.spark, folder, line_sep).take(
        _NAMED_FILES
    ):
        paths = ", ".join(file.file_path for file in malformed_files)
        raise MalformedCsvError(
            f"broken quoting, or records that do not end in {line_sep!r}, in {paths}"
        )
    return _load_valid_files(folder, warehouse, line_sep)


def load_csv_to_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived CSV extracts into files, load them, and return the raw table."""
    warehouse = Warehouse(spark, output_dir)
    folder = unpack_records(
        read_input(spark, data_dir, "csv_records"), warehouse, "ticket_files"
    )
    return _load_valid_files(folder, warehouse)


def _load_valid_files(
    folder: str, warehouse: Warehouse, line_sep: str = "\n"
) -> DataFrame:
    extract = split_records(read_ticket_files(warehouse.spark, folder, line_sep))
    raw, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: replace_raw_table(extract.accepted, warehouse),
            lambda: warehouse.replace(REJECTED_RECORDS_TABLE, extract.rejected),
        ],
    )
    return raw
