"""Exactly-once streaming ingestion of CSV extracts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskmart.operators.combine import aggregate, derive
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize, run_concurrently
from deskmart.sources.cells import Extract
from deskmart.sources.csv_files import (
    csv_folder,
    find_malformed_files,
    split_records,
    stream_ticket_files,
    unpack_records,
)
from deskmart.sources.inputs import register_as_raw_tickets, read_input
from deskmart.sources.warehouse import LOAD_ID, Warehouse
from deskmart.streaming.runner import run_available_batches

STREAMED_TABLE = "streamed_raw_tickets"
REJECTED_TABLE = "streamed_rejected_records"

_LANDING_FOLDER = "landing"
_LANDED_TABLE = "landed_records"
_DELIVERIES_METADATA_KEY = "landed_records.deliveries"


def ingest_folder(
    folder: str,
    warehouse: Warehouse,
    line_sep: str = "\n",
    files_per_batch: int | None = None,
) -> None:
    """Append records from new files in `folder` to the raw table, routing invalid ones to the rejected table.

    A file with malformed quoting or a different line separator is rejected entirely, so a corrected
    copy can be delivered under a new name without creating duplicates.
    """

    def validate_and_split(batch_df: DataFrame) -> Extract:
        file_paths = [
            path for (path,) in batch_df.select("file_path").distinct().collect()
        ]
        malformed_files = materialize(
            derive(
                find_malformed_files(warehouse.spark, folder, line_sep, file_paths),
                damaged="true",
            )
        )
        return split_records(
            lookup_join(batch_df, malformed_files, ["file_path"], "left"),
            is_damaged="damaged",
        )

    _ingest(
        stream_ticket_files(warehouse.spark, folder, line_sep, files_per_batch),
        warehouse,
        validate_and_split,
    )


def landed_records(
    archive: DataFrame, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Unpack the archive's new records into the landing folder, and return that folder as a stream."""
    _land_new_records(archive, warehouse)
    return stream_ticket_files(
        warehouse.spark,
        csv_folder(warehouse, _LANDING_FOLDER),
        files_per_batch=files_per_batch,
    )


def ingest_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's loaded and rejected row counts and the creation time range of its loaded rows."""
    loaded = warehouse.read(STREAMED_TABLE).select("file_name", "inc_sys_created_on")
    rejected = warehouse.read(REJECTED_TABLE).select("file_name", "reason")
    return aggregate(
        loaded.unionByName(rejected, allowMissingColumns=True),
        ["file_name"],
        loaded_rows="count_if(reason IS NULL)",
        rejected_rows="count(reason)",
        first_created_at="min(inc_sys_created_on)",
        last_created_at="max(inc_sys_created_on)",
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Unpack newly archived CSV extracts into the landing folder, ingest them, and return a per-file report."""
    warehouse = Warehouse(spark, output_dir)
    records = landed_records(
        read_input(spark, data_dir, "csv_records"), warehouse, files_per_batch
    )
    _ingest(records, warehouse, split_records)
    return ingest_report(warehouse)


def _ingest(
    records: DataFrame,
    warehouse: Warehouse,
    split_batch: Callable[[DataFrame], Extract],
) -> None:
    tables = STREAMED_TABLE, REJECTED_TABLE
    for table, df in zip(tables, split_records(records)):
        warehouse.create_log_if_absent(table, df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = zip(tables, split_batch(batch_df))
        run_concurrently(
            warehouse.spark,
            (partial(warehouse.append, table, df, batch_id) for table, df in outputs),
        )

    run_available_batches(records, warehouse, STREAMED_TABLE, write_batch)
    register_as_raw_tickets(warehouse, STREAMED_TABLE)


def _land_new_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Unpack records that no completed load has landed; a file may span several loads.

    An interrupted load is rewritten. Landed record IDs are tracked in bitmaps of 64 consecutive IDs.
    """
    load_id = warehouse.notes.load(_DELIVERIES_METADATA_KEY) or 0
    block_keys = ["file_name", "id_block"]
    records = derive(
        records,
        id_block="shiftright(record_id, 6)",
        own_bit="shiftleft(1L, int(record_id & 63))",
    )
    if load_id:
        landed_bitmaps = aggregate(
            warehouse.read(_LANDED_TABLE).filter(f"{LOAD_ID} < {load_id}"),
            block_keys,
            bits="bit_or(bits)",
        )
        records = lookup_join(
            records, materialize(landed_bitmaps), block_keys, "left"
        ).filter("coalesce(bits & own_bit, 0) = 0")
    unpack_records(records, warehouse, f"{_LANDING_FOLDER}/{load_id}")
    warehouse.append(
        _LANDED_TABLE, aggregate(records, block_keys, bits="bit_or(own_bit)"), load_id
    )
    warehouse.notes.save(_DELIVERIES_METADATA_KEY, load_id + 1)
