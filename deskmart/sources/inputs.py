"""Read input tables from `<data_dir>/<name>.parquet`, each a Parquet file or directory.

`data_dir` may also be a warehouse. In that case `raw_tickets` resolves to the output of the most
recent loader, whether it ran a full refresh, an incremental merge or streaming ingestion.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from deskmart.functions.times import hours_between
from deskmart.operators.combine import derive
from deskmart.sources.schemas import INPUT_SCHEMAS, TICKET_COLUMNS, TIME_COLUMNS
from deskmart.sources.versioned import VersionedTable
from deskmart.sources.warehouse import Warehouse

RAW_TABLE = "raw_tickets"

# Partition column of the warehouse's raw table: the ticket's creation month, such as 202401.
MONTH_PARTITION_COLUMN = "filed_month"

_TICKETS_METADATA_KEY = "tickets"


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the data path of the input table `name`."""
    warehouse = Warehouse(spark, data_dir)
    for entry in (f"{name}.parquet", name):
        if warehouse.folder.holds(entry):
            return warehouse.path(
                warehouse.files_of(name)
                if entry == name and warehouse.has(name)
                else entry
            )
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read_stored_table(spark, data_dir, name).selectExpr(
        *INPUT_SCHEMAS[name].names
    )


def register_as_raw_tickets(warehouse: Warehouse, table: str) -> None:
    """Register `table` as the `raw_tickets` source for jobs that use the warehouse as their `data_dir`."""
    warehouse.notes.save(_TICKETS_METADATA_KEY, table)


def files_fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the paths, sizes and modification times of the files at `location` without opening them."""
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, as it arrives."""
    # By default Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    # Streaming sources reject a plain file path, so use a brace glob that matches only this name.
    parent_dir, separator, basename = location.rstrip("/").rpartition("/")
    return (
        file_stream(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent_dir}{separator}{{{basename}}}")
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    return parquet_stream(
        spark, input_path(spark, data_dir, name), INPUT_SCHEMAS[name], files_per_batch
    )


def with_resolution_hours(tickets_df: DataFrame) -> DataFrame:
    """Add the raw table's only derived column: hours from creation to resolution, regardless of ticket state."""
    return derive(tickets_df, resolution_time_hours=hours_between(*TIME_COLUMNS))


def read_raw_tickets(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the full ticket extract with the raw table schema.

    If the table has a creation month partition column, months outside `start` to `end` are pruned.
    Rows are not otherwise filtered by date.
    """
    tickets_df = _read_stored_table(spark, data_dir, RAW_TABLE)
    if MONTH_PARTITION_COLUMN in tickets_df.columns:
        tickets_df = (
            tickets_df.filter(f"{MONTH_PARTITION_COLUMN} >= {start:%Y%m}")
            if start
            else tickets_df
        )
        tickets_df = (
            tickets_df.filter(f"{MONTH_PARTITION_COLUMN} <= {end:%Y%m}")
            if end
            else tickets_df
        )
    return with_resolution_hours(tickets_df.selectExpr(*TICKET_COLUMNS))


def read_changes(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read the daily extracts, optionally from `since` onward, with one row per delivered ticket version."""
    changes_df = read_input(spark, data_dir, "ticket_changes")
    return (
        changes_df.filter(changes_df["extract_date"] >= since) if since else changes_df
    )


def _read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    registered_name = (
        name == RAW_TABLE
        and not warehouse.folder.holds(f"{name}.parquet")
        and warehouse.notes.load(_TICKETS_METADATA_KEY)
    )
    if not registered_name:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            input_path(spark, data_dir, name)
        )
    versioned_table = VersionedTable.find(warehouse, registered_name)
    return (
        versioned_table.read().filter("NOT is_deleted")
        if versioned_table
        else warehouse.read(registered_name)
    )
