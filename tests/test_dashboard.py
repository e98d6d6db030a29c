"""Tests for dashboard filters, chart sort order, and atomic publishing."""

from datetime import date, datetime, timedelta

import pytest

from deskmart.dashboard import charts
from deskmart.dashboard.filters import TimeRange
from deskmart.defaults import AS_OF
from tests.support import collect_by_key, append_input_tables, make_ticket


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    range_start = datetime(2024, 1, 2)
    tickets = [
        make_ticket(
            created=range_start - timedelta(seconds=1),
            category="Facilities",
            state="New",
        ),
        make_ticket(created=range_start, category="Finance", priority="2 - High"),
        *[make_ticket(category="Network", priority="2 - High", state="New")] * 2,
        *[make_ticket(created=AS_OF - timedelta(seconds=1), category="O'Brien's desk")]
        * 3,
        make_ticket(created=AS_OF, category="Hardware"),
    ]
    return append_input_tables(
        tmp_path_factory.mktemp("dashboard"), raw_tickets=tickets
    )


@pytest.mark.parametrize(
    ("filters", "categories"),
    [
        ({}, ["O'Brien's desk", "Network", "Finance"]),
        ({"priorities": ["High"], "categories": None}, ["Network", "Finance"]),
        (
            {
                "priorities": ["High", "Low"],
                "categories": ["Finance", "O'Brien's desk"],
            },
            ["Finance"],
        ),
        ({"categories": ["O'Brien's desk"]}, ["O'Brien's desk"]),
        ({"time_range": TimeRange(end=date(2024, 1, 3))}, ["Facilities", "Finance"]),
        ({"time_range": TimeRange(start=date(2024, 2, 1))}, ["Hardware"]),
    ],
)
def test_category_counts_are_filtered_and_sorted_descending(
    spark, data_dir, filters, categories
):
    assert [
        row.category
        for row in charts.chart_category_counts(spark, data_dir, **filters).collect()
    ] == categories


def test_daily_volume_is_sorted_by_date_ascending(spark, data_dir):
    assert [
        row.created_date.day
        for row in charts.chart_daily_volume(spark, data_dir).collect()
    ] == [2, 8, 31]


def test_aging_applies_as_of_and_filters_without_time_range(spark, data_dir):
    aging_df = charts.open_ticket_aging(
        spark, data_dir, datetime(2025, 1, 1), categories=["Facilities"]
    )
    assert collect_by_key(aging_df, "aging_bucket", "incident_count") == {
        "Critical Age (> 30 days)": 1
    }
