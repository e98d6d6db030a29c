"""Build the four models in dependency order, or load them from a warehouse."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deskmart.marts.daily_kpis import DAILY_TABLE, store_daily_kpis
from deskmart.marts.group_performance import GROUP_TABLE, store_group_performance
from deskmart.marts.incident_summary import SUMMARY_TABLE, write_summary
from deskmart.marts.staging import publish_staging_view
from deskmart.session import run_concurrently
from deskmart.sources.warehouse import Warehouse

MART_TABLES = (SUMMARY_TABLE, DAILY_TABLE, GROUP_TABLE)


class Models(NamedTuple):
    """The staging view and the three stored marts."""

    staging: DataFrame
    summary: DataFrame
    daily: DataFrame
    groups: DataFrame


def build_models(raw: DataFrame, warehouse: Warehouse, as_of: datetime) -> Models:
    """Create the staging view over `raw` and overwrite the marts."""
    staging = publish_staging_view(raw, as_of)
    summary = write_summary(staging, warehouse, as_of)
    return Models(staging, summary, *write_aggregates(summary, warehouse, as_of))


def write_aggregates(
    summary: DataFrame, warehouse: Warehouse, as_of: datetime
) -> list[DataFrame]:
    """Overwrite the daily KPI and group performance marts concurrently."""
    jobs = [
        partial(write, summary, warehouse, as_of)
        for write in (store_daily_kpis, store_group_performance)
    ]
    return run_concurrently(warehouse.spark, jobs)


def stored_models(raw: DataFrame, warehouse: Warehouse, as_of: datetime) -> Models:
    """Load the stored marts. The staging view is session-scoped, so it is recreated."""
    return Models(publish_staging_view(raw, as_of), *map(warehouse.read, MART_TABLES))


def build_or_load_models(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime, rebuild: bool
) -> Models:
    """Rebuild the models if `rebuild` is set; otherwise load them from the warehouse."""
    return (build_models if rebuild else stored_models)(raw, warehouse, as_of)


def read_mart(
    spark: SparkSession, data_dir: str, table: str, fallback: Callable[[], DataFrame]
) -> DataFrame:
    """Read the stored mart if `data_dir` is a warehouse that contains it; otherwise call `fallback`."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.read(table) if warehouse.has(table) else fallback()
