"""Tests for the snapshot backfill of assignment group metrics, with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from deskmart.changes.snapshots import group_snapshot_backfill
from deskmart.dashboard.filters import TimeRange
from tests.support import (
    collect_by_key,
    change,
    make_delete_change,
    append_input_tables,
    make_ticket,
)

CLOSED = [make_ticket(f"INC{number}") for number in range(5)]


def make_noon_timestamp(day: int) -> datetime:
    return datetime(2024, 2, day, 12)


def collect_by_day(snapshots_df, *columns: str) -> dict:
    return {
        snapshot_date.day: values
        for snapshot_date, values in collect_by_key(
            snapshots_df, "snapshot_date", *columns
        ).items()
    }


def test_change_applies_from_arrival_unless_already_superseded(any_spark, tmp_path):
    changes = [
        change(1, make_noon_timestamp(2), make_ticket("INC0", hours=100)),
        change(2, make_noon_timestamp(1), make_ticket("INC0"), days_late=2),
        change(3, make_noon_timestamp(1), make_ticket("INC1", hours=100), days_late=3),
        make_delete_change(4, make_noon_timestamp(5), "INC1"),
        change(5, make_noon_timestamp(6), make_ticket("INC1")),
    ]
    snapshots_df = group_snapshot_backfill(
        any_spark,
        append_input_tables(tmp_path, raw_tickets=CLOSED, ticket_changes=changes * 2),
    )
    assert collect_by_day(snapshots_df, "sla_compliance_pct") == {
        3: 80,
        4: 80,
        5: 60,
        7: 80,
    }


def test_open_age_truncates_toward_zero_before_and_after_creation(spark, tmp_path):
    open_ticket = make_ticket(
        "OPEN", created=make_noon_timestamp(4), hours=None, state="New"
    )
    noop_changes = [
        change(day, make_noon_timestamp(day) - timedelta(days=1), make_ticket(None))
        for day in range(2, 8)
    ]
    data_dir = append_input_tables(
        tmp_path, raw_tickets=[*CLOSED, open_ticket], ticket_changes=noop_changes
    )
    ages = collect_by_day(group_snapshot_backfill(spark, data_dir), "avg_open_age_days")
    assert ages == pytest.approx({2: -2, 3: -1, 4: 0, 5: 0, 6: 1, 7: 2})


def test_backfill_overwrites_only_snapshots_in_date_range(spark, tmp_path, warehouse):
    noop_changes = [
        change(day, make_noon_timestamp(day), make_ticket(None)) for day in range(1, 5)
    ]
    data_dir = append_input_tables(
        tmp_path, raw_tickets=CLOSED, ticket_changes=noop_changes
    )
    group_snapshot_backfill(spark, data_dir, warehouse.location)

    deletions = [
        make_delete_change(11, make_noon_timestamp(3), "INC0"),
        make_delete_change(12, make_noon_timestamp(3), "NEW"),
    ]
    append_input_tables(
        tmp_path,
        ticket_changes=[
            change(10, make_noon_timestamp(1), make_ticket("NEW")),
            *deletions,
        ],
    )
    backfill_range = TimeRange(date(2024, 2, 3), date(2024, 2, 5))
    snapshots_df = group_snapshot_backfill(
        spark, data_dir, warehouse.location, backfill_range
    )
    assert collect_by_day(snapshots_df, "total_assigned_incidents") == {
        2: 5,
        3: 6,
        5: 5,
    }
