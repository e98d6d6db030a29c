"""Merge all feeds into one raw table: the full extract, the spreadsheet, incoming CSV files and the daily changes."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_csv

from deskmart.changes.merge import TicketTable, keep_unnumbered, split_into_batches
from deskmart.defaults import CHANGES_UNTIL
from deskmart.functions.expressions import literal
from deskmart.marts.models import build_models
from deskmart.operators.combine import derive, union_all
from deskmart.plans.daily_refresh import write_test_results
from deskmart.session import run_concurrently
from deskmart.sources.cells import sheet_cells, split_sheet
from deskmart.sources.csv_files import DIALECT, split_records
from deskmart.sources.inputs import (
    files_fingerprint,
    input_path,
    register_as_raw_tickets,
    read_changes,
    read_input,
    read_raw_tickets,
)
from deskmart.sources.schemas import TICKET_COLUMNS
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.csv_ingest import landed_records
from deskmart.streaming.runner import run_available_batches

MERGED_TABLE = "fed_tickets"
QUARANTINE_TABLE = "set_aside_rows"

_REJECTED_RECORDS_TABLE = "fed_rejected_records"
_EXPORT_TABLES = ("raw_tickets", "sheet_rows")
_EXPORTS_METADATA_KEY = f"{MERGED_TABLE}.exports"


def all_feeds_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime = CHANGES_UNTIL,
    loads: int = 2,
    since: date | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge all feeds into one raw table, rebuild and test the models, and return the daily mart.

    All exported rows, including duplicates, are kept until a change with the same ticket number
    replaces or deletes them. Changes take precedence even over rows that arrive later. Rejected
    rows are quarantined in `set_aside_rows` with their source and reason. Reruns are incremental
    and idempotent. Downstream jobs that use the warehouse as their `data_dir` read the merged table.
    """
    warehouse = Warehouse(spark, output_dir)
    changes = read_changes(spark, data_dir, since)
    table = TicketTable(warehouse, MERGED_TABLE)
    records = read_input(spark, data_dir, "csv_records")

    def load_and_merge() -> DataFrame:
        rejected = _load_exports(data_dir, table, warehouse)
        for batch in split_into_batches(changes, loads):
            table.merge(batch)
        return rejected

    rejected_dfs = run_concurrently(
        spark,
        [
            load_and_merge,
            partial(_stream_records, records, table, warehouse, files_per_batch),
            partial(keep_unnumbered, changes, warehouse),
        ],
    )
    warehouse.replace(QUARANTINE_TABLE, _union_rejected_rows(*rejected_dfs))
    register_as_raw_tickets(warehouse, MERGED_TABLE)

    raw = read_raw_tickets(spark, warehouse.location)
    models = build_models(raw, warehouse, until)
    write_test_results(raw, models, warehouse)
    return models.daily.orderBy("created_date", ascending=False)


def _load_exports(data_dir: str, table: TicketTable, warehouse: Warehouse) -> DataFrame:
    """Load the full extract and the spreadsheet if their files have changed, and return the rejected sheet rows."""
    spark = warehouse.spark
    sheet = split_sheet(sheet_cells(read_input(spark, data_dir, "sheet_rows")))
    fingerprints = [
        files_fingerprint(spark, input_path(spark, data_dir, name))
        for name in _EXPORT_TABLES
    ]
    if warehouse.notes.load(_EXPORTS_METADATA_KEY) != fingerprints:
        warehouse.notes.save(_EXPORTS_METADATA_KEY, None)
        table.restart_from(
            read_raw_tickets(spark, data_dir).unionByName(sheet.accepted)
        )
        warehouse.notes.save(_EXPORTS_METADATA_KEY, fingerprints)
    return sheet.rejected


def _stream_records(
    records: DataFrame,
    table: TicketTable,
    warehouse: Warehouse,
    files_per_batch: int | None,
) -> DataFrame:
    """Append each new CSV record to the table exactly once, and return all records rejected so far."""
    stream = landed_records(records, warehouse, files_per_batch)
    warehouse.create_log_if_absent(
        _REJECTED_RECORDS_TABLE, split_records(stream).rejected.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_records(batch_df)
        append_rejected = partial(
            warehouse.append, _REJECTED_RECORDS_TABLE, rejected, batch_id
        )
        run_concurrently(
            warehouse.spark, [partial(table.add, accepted, batch_id), append_rejected]
        )

    run_available_batches(stream, warehouse, MERGED_TABLE, write_batch)
    return warehouse.read(_REJECTED_RECORDS_TABLE)


def _union_rejected_rows(
    sheet_rows: DataFrame, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Union all feeds' rejected rows as `source`, `origin` (location in the source), `reason` and CSV `record_text`."""
    as_csv = {"record_text": to_csv(struct(*TICKET_COLUMNS), DIALECT)}
    rejected_by_source = {
        "sheet_rows": derive(
            sheet_rows.withColumns(as_csv), origin="concat(workbook, ', row ', row_id)"
        ),
        "csv_records": derive(records, origin="file_name"),
        "ticket_changes": derive(
            changes.withColumns(as_csv),
            origin="concat('change ', change_id)",
            reason=literal("missing_number"),
        ),
    }
    output_cols = "origin", "reason", "record_text"
    return union_all(
        df.selectExpr(f"{literal(source)} AS source", *output_cols)
        for source, df in rejected_by_source.items()
    )
