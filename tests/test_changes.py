"""Tests for merging daily extracts (out-of-order data, idempotency, crash recovery) and change history reports."""

import logging
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import numpy
import pytest

from deskmart.changes import incremental_kpis
from deskmart.changes.handoffs import expected_handoffs
from deskmart.changes.incremental_kpis import incremental_daily_kpis
from deskmart.changes.merge import UNNUMBERED_TABLE, TicketTable, ticket_changes_merge
from deskmart.changes.restatements import daily_kpi_restatements
from deskmart.changes.service_record import hold_adjusted_sla, reopen_rate_by_group
from deskmart.defaults import AS_OF
from deskmart.marts.daily_kpis import daily_kpis_mart
from deskmart.sources.inputs import read_changes, read_raw_tickets
from deskmart.sources.monthly import MonthlyTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    MONDAY,
    Crash,
    run_duckdb_query,
    assert_same_rows,
    collect_by_key,
    change,
    crash,
    make_delete_change,
    append_input_tables,
    records,
    count_rows_scanned,
    run_reference_query,
    list_parquet_files,
    make_ticket,
)

FEBRUARY = datetime(2024, 2, 5)


def test_stale_change_does_not_overwrite_newer_update_or_delete(
    spark, tmp_path, warehouse
):
    def merge_changes(*changes):
        data_dir = append_input_tables(
            tmp_path / str(changes[0]["change_id"]),
            raw_tickets=snapshot,
            ticket_changes=changes,
        )
        return collect_by_key(
            ticket_changes_merge(spark, data_dir, warehouse.location, loads=1),
            "inc_number",
            "change_id",
        )

    snapshot = [
        make_ticket("kept"),
        make_ticket("edited"),
        make_ticket("edited"),
        make_ticket("deleted"),
    ]
    earlier = FEBRUARY - timedelta(days=1)
    later = FEBRUARY + timedelta(days=1)
    expected = {"kept": None, "edited": 1}
    assert (
        merge_changes(
            change(1, FEBRUARY, make_ticket("edited")),
            make_delete_change(2, FEBRUARY, "deleted"),
        )
        == expected
    )
    assert (
        merge_changes(
            change(3, earlier, make_ticket("edited")),
            change(4, earlier, make_ticket("deleted")),
        )
        == expected
    )
    assert merge_changes(change(5, later, make_ticket("deleted"))) == expected | {
        "deleted": 5
    }


def test_merge_is_independent_of_arrival_order(spark, tmp_path, warehouse):
    tables = generate_edge_case_tables()
    changes = tables["ticket_changes"]
    data_dir = append_input_tables(tmp_path, raw_tickets=tables["raw_tickets"])
    for batch in (changes[::2], changes[1::2]):
        merged_df = ticket_changes_merge(
            spark,
            append_input_tables(tmp_path, ticket_changes=batch),
            warehouse.location,
        )

    assert_same_rows(
        records(merged_df), run_reference_query("ticket_changes_merge", data_dir)
    )
    null_key_changes = collect_by_key(
        MonthlyTable(warehouse, UNNUMBERED_TABLE, "extract_date").read(),
        "change_id",
        "inc_number",
    )
    assert null_key_changes == {
        row["change_id"]: None for row in changes if row["inc_number"] is None
    }


def test_merge_skips_extracts_before_since_date(spark, tmp_path):
    changes = [
        change(1, FEBRUARY, make_ticket("early")),
        change(2, FEBRUARY, make_ticket("late"), days_late=1),
    ]
    data_dir = append_input_tables(tmp_path, ticket_changes=changes)
    merged_df = ticket_changes_merge(
        spark, data_dir, loads=1, since=changes[1]["extract_date"]
    )
    assert collect_by_key(merged_df, "inc_number", "change_id") == {"late": 2}


def test_recomputes_only_affected_dates_when_run_crashes_after_merge(
    spark, tmp_path, warehouse, monkeypatch, caplog
):
    def refresh_daily_totals():
        return collect_by_key(
            incremental_daily_kpis(spark, data_dir, warehouse.location),
            "created_date",
            "total_incidents",
        )

    original_created = datetime(2023, 5, 1)
    data_dir = append_input_tables(
        tmp_path,
        raw_tickets=[
            make_ticket("kept"),
            make_ticket("moved", original_created),
            make_ticket("moved", original_created),
        ],
    )
    assert refresh_daily_totals() == {MONDAY.date(): 1, original_created.date(): 2}

    append_input_tables(
        tmp_path,
        ticket_changes=[
            change(1, FEBRUARY, make_ticket("moved", datetime(2023, 7, 1)))
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(incremental_kpis, "daily_figures", crash)
        refresh_daily_totals()

    with caplog.at_level(logging.INFO, "deskmart"):
        assert (
            refresh_daily_totals()
            == refresh_daily_totals()
            == {MONDAY.date(): 1, date(2023, 7, 1): 1}
        )
    assert caplog.messages[-2:] == [
        "recomputing the KPIs of 2 dates",
        "recomputing the KPIs of 0 dates",
    ]


def compute_expected_handoffs(data_dir):
    query = """
        SELECT list(inc_assignment_group ORDER BY updated_at, change_id) AS holders
        FROM ticket_changes
        WHERE inc_number IS NOT NULL AND inc_assignment_group IS NOT NULL AND NOT is_deleted
        GROUP BY inc_number
    """
    assignment_paths = [
        [group for group, _ in groupby(row["holders"])]
        for row in run_duckdb_query(data_dir, query)
    ]
    assignment_counts = Counter(group for path in assignment_paths for group in path)
    handoff_counts = Counter(
        transition for path in assignment_paths for transition in pairwise(path)
    )
    handoff_matrix = numpy.array(
        [
            [handoff_counts[src, dst] for dst in assignment_counts]
            for src in assignment_counts
        ]
    )
    expected_values = numpy.linalg.solve(
        numpy.diag(list(assignment_counts.values())) - handoff_matrix,
        handoff_matrix.sum(axis=1),
    )

    return [
        {
            "assignment_group": group,
            "stay_count": assignment_counts[group],
            "handoff_count": count,
            "expected_handoffs": value,
        }
        for group, count, value in zip(
            assignment_counts,
            handoff_matrix.sum(axis=1).tolist(),
            expected_values.tolist(),
        )
    ]


def test_expected_handoffs_match_linear_system_solution(any_spark, any_tables):
    assert_same_rows(
        records(expected_handoffs(any_spark, any_tables)),
        compute_expected_handoffs(any_tables),
    )


def test_expected_handoffs_with_thousands_of_groups_and_short_cycles(spark, tmp_path):
    assignment_paths = [
        ["desk", *[f"left {n}", f"right {n}"] * (1, 20, 60)[n % 3], *["desk"] * (n % 2)]
        for n in range(1100)
    ]
    assignments = [
        make_ticket(f"INC{n}", assignment_group=group)
        for n, path in enumerate(assignment_paths)
        for group in path
    ]
    data_dir = append_input_tables(
        tmp_path,
        ticket_changes=[change(n, FEBRUARY, row) for n, row in enumerate(assignments)],
    )
    assert_same_rows(
        records(expected_handoffs(spark, data_dir)), compute_expected_handoffs(data_dir)
    )


def test_single_ticket_upsert_does_not_scan_or_rewrite_existing_rows(
    spark, tmp_path, warehouse
):
    snapshot = [make_ticket(f"INC{n}") for n in range(500)]
    update = change(1, FEBRUARY, make_ticket("INC7", state="New"))
    data_dir = append_input_tables(
        tmp_path, raw_tickets=snapshot, ticket_changes=[update]
    )
    table = TicketTable(warehouse, "tickets")
    table.start_from(read_raw_tickets(spark, data_dir))
    files_before = list_parquet_files(warehouse.location)

    assert (
        sum(
            count_rows_scanned(
                spark, lambda: table.merge(read_changes(spark, data_dir))
            )
        )
        == 1
    )
    [new_file] = list_parquet_files(warehouse.location) ^ files_before
    assert (
        spark.read.parquet(str(new_file)).count()
        == table.rows().filter("inc_state = 'New'").count()
        == 1
    )


def test_incremental_kpis_match_mart_built_from_merged_tickets(
    spark, awkward_dir, warehouse
):
    ticket_changes_merge(spark, awkward_dir, warehouse.location)
    incremental_df = incremental_daily_kpis(
        spark, awkward_dir, warehouse.location, loads=2
    )
    mart_df = daily_kpis_mart(spark, warehouse.location, warehouse.location)
    assert_same_rows(
        records(mart_df.select(*incremental_df.columns)), records(incremental_df)
    )


def after(hours):
    return AS_OF + timedelta(hours=hours)


def make_isolated_ticket(name, created_offset_hours=0, hours=None, **overrides):
    """Build a ticket in its own assignment group so that its metrics are aggregated separately."""
    return make_ticket(
        name, after(created_offset_hours), hours, assignment_group=name, **overrides
    )


def test_hold_time_is_clipped_to_snapshot_and_resolution_times(spark, tmp_path):
    snapshot = [
        make_isolated_ticket("held before", -10, state="On Hold"),
        make_isolated_ticket("never changed", -10, 2),
    ]
    updates = [
        (70, make_isolated_ticket("held before", -10, 80)),
        (101, make_isolated_ticket("held afterwards", 0, 100, state="On Hold")),
        (200, make_isolated_ticket("held afterwards", 0, 100)),
        (90, make_isolated_ticket("held across", 0, state="On Hold")),
        (150, make_isolated_ticket("held across", 0, 100)),
    ]
    changes = [change(n, after(hours), row) for n, (hours, row) in enumerate(updates)]
    result_df = hold_adjusted_sla(
        spark,
        append_input_tables(tmp_path, raw_tickets=snapshot, ticket_changes=changes),
    )
    assert collect_by_key(
        result_df,
        "assignment_group",
        "hours_on_hold",
        "sla_compliance_pct",
        "adjusted_compliance_pct",
    ) == {
        "held before": (70, 0, 100),
        "held afterwards": (0, 0, 0),
        "held across": (10, 0, 0),
    }


def test_correction_is_not_counted_as_closure_and_first_change_can_reopen(
    spark, tmp_path
):
    snapshot = [
        make_isolated_ticket(name, -50, 2)
        for name in ("left alone", "left alone", "corrected", "reopened at once")
    ]
    updates = [
        (1, make_isolated_ticket("corrected", -50, 2, category="Network")),
        (12, make_isolated_ticket("corrected", -50, state="New")),
        (2, make_isolated_ticket("reopened at once", -50, state="In Progress")),
        (9, make_isolated_ticket("reopened at once", -50, 59)),
    ]
    changes = [change(n, after(hours), row) for n, (hours, row) in enumerate(updates)]
    result_df = reopen_rate_by_group(
        spark,
        append_input_tables(tmp_path, raw_tickets=snapshot, ticket_changes=changes),
    )
    assert collect_by_key(
        result_df,
        "assignment_group",
        "closure_count",
        "reopened_count",
        "avg_hours_to_reopening",
    ) == {
        "left alone": (1, 0, None),
        "corrected": (1, 1, 60),
        "reopened at once": (2, 1, 50),
    }


def test_daily_kpis_are_restated_when_ticket_closes_late(spark, tmp_path):
    snapshot = [
        make_isolated_ticket("quick", -10, 2),
        make_isolated_ticket("slow", -10, state="New"),
        make_isolated_ticket("reworded", -40, 2),
    ]
    updates = [
        make_isolated_ticket("slow", -10, 99),
        make_isolated_ticket("reworded", -40, 2, close_notes="typo"),
        make_isolated_ticket("new", 5, 1),
    ]
    changes = [change(n, after(100), row) for n, row in enumerate(updates)]
    [restatement] = daily_kpi_restatements(
        spark,
        append_input_tables(tmp_path, raw_tickets=snapshot, ticket_changes=changes),
    ).collect()
    assert tuple(restatement) == (date(2024, 1, 31), 2, 1, 100, 2, 2, 50)
