"""Boundary tests for the mart business rules, with hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from deskmart.defaults import AS_OF
from deskmart.marts.daily_kpis import DAILY_TABLE, daily_kpis_mart
from deskmart.marts.incident_summary import incident_summary_mart, read_summary
from deskmart.marts.staging import STAGING_VIEW, staging_incidents
from tests.support import MONDAY, collect_by_key, append_input_tables, make_ticket

ONE_SECOND_IN_HOURS = 1 / 3600


@pytest.fixture
def labels(spark, tmp_path):
    """Return a function that collects one incident summary column for the given tickets, in input order."""

    def collect_summary_column(column, tickets):
        numbered_tickets = [
            row | {"inc_number": str(index)} for index, row in enumerate(tickets)
        ]
        summary_df = read_summary(
            spark, append_input_tables(tmp_path / column, raw_tickets=numbered_tickets)
        )
        values_by_incident = collect_by_key(summary_df, "incident_number", column)
        return [values_by_incident[row["inc_number"]] for row in numbered_tickets]

    return collect_summary_column


@pytest.mark.parametrize(
    ("priority", "target"),
    [("1 - Critical", 4), ("2 - High", 24), ("3 - Moderate", 72), ("4 - Low", 168)],
)
def test_sla_target_is_inclusive(labels, priority, target):
    tickets = [
        make_ticket(hours=hours, priority=priority)
        for hours in (-1, target, target + ONE_SECOND_IN_HOURS, None)
    ]
    assert labels("sla_status", tickets) == ["Met", "Met", "Missed", "Unknown"]


def test_unknown_priority_sorts_last_and_misses_sla(labels):
    tickets = [
        make_ticket(priority=priority)
        for priority in ("5 - Planning", "2 - high", None)
    ]
    assert labels("priority_rank", tickets) == [999] * 3
    assert labels("sla_status", tickets) == ["Missed"] * 3


def test_resolution_bucket_upper_bounds_are_inclusive(labels):
    buckets = [
        "≤ 1 hour",
        "1-4 hours",
        "4-24 hours",
        "1-3 days",
        "3-7 days",
        "> 1 week",
    ]
    hours = [
        upper_bound + offset
        for offset in (0, ONE_SECOND_IN_HOURS)
        for upper_bound in (1, 4, 24, 72, 168)
    ]
    actual = labels(
        "resolution_time_bucket", [make_ticket(hours=value) for value in [*hours, None]]
    )
    assert actual == [*buckets[:-1], *buckets[1:], "Unresolved"]


def test_same_day_resolution_uses_calendar_date_not_elapsed_hours(labels):
    before_midnight = MONDAY + timedelta(hours=23.9)
    tickets = [
        make_ticket(hours=23.9),
        make_ticket(created=before_midnight, hours=0.2),
        make_ticket(hours=-0.1),
        make_ticket(hours=None),
    ]
    assert labels("resolution_timeframe", tickets) == [
        "Same Day",
        "Multi-Day",
        "Multi-Day",
        "Unresolved",
    ]


def test_business_hours_are_9am_to_6pm_on_weekdays(labels):
    tickets = [
        make_ticket(created=MONDAY + timedelta(hours=hours))
        for hours in (8.99, 9, 17.99, 18, 106, 130, 154)
    ]
    actual = labels("created_during_business_hours", tickets)
    assert [label == "Business Hours" for label in actual] == [
        False,
        True,
        True,
        False,
        True,
        False,
        False,
    ]


def test_morning_includes_hour_12_and_afternoon_includes_hour_18(labels):
    tickets = [
        make_ticket(created=MONDAY + timedelta(hours=hours))
        for hours in (5.99, 6, 12.99, 13, 18.99, 19)
    ]
    expected = ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening"]
    assert labels("time_of_day_created", tickets) == expected


def test_date_parts_use_iso_week_calendar_year_and_sunday_as_zero(labels):
    tickets = [
        make_ticket(created=datetime(2021, 1, 3)),
        make_ticket(created=datetime(2024, 12, 30)),
    ]
    assert labels("created_week", tickets) == [53, 1]
    assert labels("created_year", tickets) == [2021, 2024]
    assert labels("created_day_of_week", tickets) == [0, 1]


def test_aging_buckets_apply_only_to_open_tickets(labels):
    tickets = [
        make_ticket(created=AS_OF - timedelta(days=days), state="New")
        for days in (-2, 1.99, 2, 7.99, 8, 30.99, 31)
    ]
    actual = labels("aging_bucket", [*tickets, make_ticket(state="Canceled")])
    expected = ["New", "New", "Recent", "Recent", "Aging", "Aging", "Critical", None]
    assert [label and label.split()[0] for label in actual] == expected


def test_days_open_is_relative_to_as_of_time(spark, tmp_path):
    data_dir = append_input_tables(tmp_path, raw_tickets=[make_ticket(state="On Hold")])
    summary_df = incident_summary_mart(
        spark, data_dir, as_of=MONDAY + timedelta(days=100)
    )
    assert collect_by_key(summary_df, "incident_number", "days_open") == {"INC1": 100}


def test_staging_view_keeps_duplicates_and_drops_null_keys(spark, tmp_path):
    tickets = [
        make_ticket(),
        make_ticket(),
        make_ticket(""),
        make_ticket(None),
        make_ticket("INC2", created=None),
    ]
    staging_incidents(spark, append_input_tables(tmp_path, raw_tickets=tickets))
    rows = spark.sql(f"SELECT incident_number FROM {STAGING_VIEW} ORDER BY 1").collect()
    assert [number for (number,) in rows] == ["", "INC1", "INC1"]


def test_rebuild_overwrites_stored_mart(spark, tmp_path, warehouse):
    for day in (MONDAY, MONDAY + timedelta(days=1)):
        daily_kpis_mart(
            spark,
            append_input_tables(
                tmp_path / f"{day:%d}", raw_tickets=[make_ticket(created=day)]
            ),
            warehouse.location,
        )
    stored_df = spark.read.parquet(warehouse.path(warehouse.files_of(DAILY_TABLE)))
    assert collect_by_key(stored_df, "created_date", "total_incidents") == {
        day.date(): 1
    }
