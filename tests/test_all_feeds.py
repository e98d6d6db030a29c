"""Tests for incrementally loading all feeds into a single raw table."""

from datetime import datetime

import pytest

from deskmart.marts.daily_kpis import DAILY_TABLE
from deskmart.plans import all_feeds
from deskmart.plans.all_feeds import MERGED_TABLE, QUARANTINE_TABLE, all_feeds_warehouse
from deskmart.plans.daily_refresh import TESTS_TABLE
from deskmart.sources.catalog import register_tables
from deskmart.sources.inputs import read_raw_tickets
from deskmart.sources.versioned import VersionedTable
from tests.support import (
    Crash,
    make_csv_records,
    collect_by_key,
    change,
    crash,
    csv_line,
    make_delete_change,
    append_input_tables,
    make_sheet_row,
    make_ticket,
)

LATER = datetime(2024, 2, 5)


def make_csv_lines(*numbers: str) -> list[str]:
    return [csv_line(make_ticket(number)) for number in numbers]


def collect_ticket_states(tickets_df) -> list[tuple]:
    return sorted(map(tuple, tickets_df.select("inc_number", "inc_state").collect()))


def test_changes_apply_to_all_feeds_regardless_of_arrival_order(
    spark, tmp_path, warehouse
):
    records = make_csv_records(
        "export.csv", make_csv_lines("KEPT", "CHANGED", "CHANGED", "GONE", "LATE")
    )
    data_dir = append_input_tables(
        tmp_path,
        raw_tickets=[make_ticket("KEPT"), make_ticket("GONE")],
        sheet_rows=[make_sheet_row(1, make_ticket("CHANGED"))],
        csv_records=records[:2],
        ticket_changes=[
            change(1, LATER, make_ticket("CHANGED", state="New")),
            make_delete_change(2, LATER, "GONE"),
        ],
    )
    assert (
        all_feeds_warehouse(spark, data_dir, warehouse.location).first().total_incidents
        == 3
    )

    table = VersionedTable.find(warehouse, MERGED_TABLE)
    table.compact()
    append_input_tables(
        tmp_path,
        csv_records=records[2:],
        sheet_rows=[
            make_sheet_row(2, make_ticket("GONE")),
            make_sheet_row(3, make_ticket("LATE")),
        ],
    )
    assert (
        all_feeds_warehouse(spark, data_dir, warehouse.location).first().total_incidents
        == 5
    )

    expected = [
        ("CHANGED", "New"),
        *[("KEPT", "Closed")] * 2,
        *[("LATE", "Closed")] * 2,
    ]
    for _ in ("with a log", "compacted"):
        register_tables(warehouse, "feeds")
        assert collect_ticket_states(spark.table(f"feeds.{MERGED_TABLE}")) == expected
        assert (
            collect_ticket_states(read_raw_tickets(spark, warehouse.location))
            == expected
        )
        table.compact()


def test_failed_run_preserves_marts_and_retry_adds_no_duplicates(
    spark, tmp_path, warehouse, monkeypatch
):
    # The unparseable timestamp and the short record are synthetic test data.
    data_dir = append_input_tables(
        tmp_path,
        sheet_rows=[make_sheet_row(7, make_ticket() | {"inc_resolved_at": "soon"})],
        csv_records=make_csv_records(
            "export.csv", [*make_csv_lines("INC1", "INC1"), "too,short"]
        ),
        ticket_changes=[change(9, LATER, make_ticket(None))],
    )
    all_feeds_warehouse(spark, data_dir, warehouse.location)

    append_input_tables(
        tmp_path, csv_records=make_csv_records("next.csv", make_csv_lines("INC2"))
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(all_feeds, "build_models", crash)
        all_feeds_warehouse(spark, data_dir, warehouse.location)
    assert warehouse.read(DAILY_TABLE).first().total_incidents == 2

    assert (
        all_feeds_warehouse(spark, data_dir, warehouse.location).first().total_incidents
        == 3
    )
    assert collect_by_key(
        warehouse.read(QUARANTINE_TABLE), "source", "origin", "reason"
    ) == {
        "sheet_rows": ("export.xlsx, row 7", "unreadable_inc_resolved_at"),
        "csv_records": ("export.csv", "wrong_field_count"),
        "ticket_changes": ("change 9", "missing_number"),
    }
    failed_tests = collect_by_key(
        warehouse.read(TESTS_TABLE).filter("failures > 0"), "model", "test_name"
    )
    assert failed_tests == dict.fromkeys(
        ["raw_tickets", "staging_incidents", "incident_summary_mart"], "unique"
    )
