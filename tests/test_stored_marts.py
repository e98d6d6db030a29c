"""Tests for charts, reports and data quality checks that read an existing warehouse without rebuilding it."""

from datetime import datetime

import pytest

from deskmart.dashboard.charts import chart_hourly_pattern
from deskmart.defaults import AS_OF
from deskmart.ingest.raw_load import replace_raw_table
from deskmart.marts.daily_kpis import DAILY_TABLE
from deskmart.marts.models import build_models
from deskmart.quality.consistency import incident_count_reconciliation
from deskmart.quality.suites import model_tests
from deskmart.sources.inputs import read_raw_tickets
from deskmart.sources.warehouse import Warehouse
from tests.support import (
    collect_by_key,
    append_input_tables,
    count_rows_scanned,
    make_ticket,
)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> str:
    """Return the location of a warehouse with marts but no raw table, so jobs cannot fall back to raw data."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    build_models(read_raw_tickets(spark, awkward_dir), warehouse, AS_OF)
    return warehouse.location


def test_30_day_chart_prunes_month_partitions_of_raw_table_and_mart(
    spark, tmp_path, warehouse
):
    def count_chart_rows_scanned():
        return sum(
            count_rows_scanned(
                spark, chart_hourly_pattern(spark, warehouse.location).collect
            )
        )

    tickets = [
        make_ticket(created=datetime(2023, month, 1)) for month in range(1, 13)
    ] * 10 + [make_ticket()] * 7
    raw_df = replace_raw_table(
        read_raw_tickets(spark, append_input_tables(tmp_path, raw_tickets=tickets)),
        warehouse,
    )
    assert count_chart_rows_scanned() == 7
    build_models(raw_df, warehouse, AS_OF)
    assert count_chart_rows_scanned() == 7


def test_corrupted_stored_mart_fails_model_tests_and_reconciliation(
    spark, tmp_path, warehouse
):
    data_dir = append_input_tables(tmp_path, raw_tickets=[make_ticket()])
    daily_df = build_models(read_raw_tickets(spark, data_dir), warehouse, AS_OF).daily
    warehouse.replace(DAILY_TABLE, daily_df.union(daily_df))

    failed_df = model_tests(spark, data_dir, warehouse.location, rebuild=False).filter(
        "failures > 0"
    )
    assert collect_by_key(failed_df, "model", "test_name") == {
        "daily_kpis_mart": "unique"
    }
    assert (
        not incident_count_reconciliation(
            spark, data_dir, warehouse.location, rebuild=False
        )
        .first()
        .is_consistent
    )
