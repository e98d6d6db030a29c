"""Register warehouse tables in the Spark catalog for SQL users and BI tools."""

from deskmart.sources.editions import all_on_show
from deskmart.sources.monthly import (
    COPIES_SUFFIX,
    PARTITION_COLUMNS,
    current_copies,
    partition_filter,
)
from deskmart.sources.versioned import ADDED_SUFFIX, LOG_SUFFIX, VersionedTable
from deskmart.sources.warehouse import Warehouse


def register_tables(warehouse: Warehouse, database: str) -> list[str]:
    """Register a view for each committed table and return the qualified names. No data is moved.

    Each view points to the directory, partition copies or edition that is current at registration time.
    """
    if not database.isidentifier():
        raise ValueError(f"{database!r} is no plain name for a database")
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    queries = {
        name: _register_external_table(warehouse, stored_name, database)
        for name, stored_name in all_on_show(warehouse).items()
    }
    queries |= {
        name: _register_external_table(warehouse, name, database)
        for name in warehouse.tables()
    }
    for name in [
        stored_name.removesuffix(COPIES_SUFFIX)
        for stored_name in queries
        if stored_name.endswith(COPIES_SUFFIX)
    ]:
        copies_query = queries.pop(name + COPIES_SUFFIX)
        is_current = partition_filter(current_copies(warehouse, name) or {})
        queries[name] = (
            f"SELECT * EXCEPT ({', '.join(PARTITION_COLUMNS)}) FROM ({copies_query}) WHERE {is_current}"
        )
        if versioned_table := VersionedTable.find(warehouse, name):
            log_query, added_query = (
                queries.pop(name + suffix, "") for suffix in (LOG_SUFFIX, ADDED_SUFFIX)
            )
            queries[name] = versioned_table.as_sql(
                queries[name], log_query, added_query
            )

    for name, query in queries.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return sorted(f"{database}.{name}" for name in queries)


def _register_external_table(warehouse: Warehouse, name: str, database: str) -> str:
    """Register the table's current files as an external table and return a query that selects from it."""
    spark = warehouse.spark
    table_dir = warehouse.files_of(name)
    table = f"{database}.{table_dir.replace('/', '_')}"
    columns_ddl = warehouse.schema(name).toDDL()
    partition_by = warehouse.partitioning(name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    statement = f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {partition_clause} LOCATION :path"
    spark.sql(statement, {"path": warehouse.folder.address(table_dir)})
    if partition_by:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return f"SELECT * FROM {table}"
