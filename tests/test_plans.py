"""Physical plan tests for join strategies, scan and shuffle counts, partition pruning and predicate pushdown."""

import re

import pytest

from deskmart.changes.history import ticket_history
from deskmart.dashboard.charts import DEFAULT_RANGE
from deskmart.dashboard.filters import filter_by_time_range
from deskmart.jobs import all_jobs
from deskmart.marts.incident_summary import incident_summary_mart
from deskmart.sources.inputs import read_changes
from tests.support import (
    append_input_tables,
    get_query_plan,
    count_rows_scanned,
    make_ticket,
)

JOBS = all_jobs()


@pytest.mark.parametrize(
    "job", ["dashboard_saved_views", "sla_policy_comparison", "incident_bursts"]
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(strained_spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_query_plan(JOBS[job](strained_spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("incident_summary_mart", 1),
        ("daily_kpis_mart", 2),
        ("profile_summary_extract", 3),
    ],
)
def test_job_runs_expected_number_of_full_scans(spark, tmp_path, job, scans):
    data_dir = append_input_tables(tmp_path, raw_tickets=[make_ticket()] * 1000)
    assert (
        sum(count_rows_scanned(spark, lambda: JOBS[job](spark, data_dir))) // 1000
        == scans
    )


def test_ticket_history_uses_one_shuffle_without_skew(spark, sample_dir):
    assert (
        count_shuffles(get_query_plan(ticket_history(read_changes(spark, sample_dir))))
        == 1
    )


def test_time_range_filter_prunes_summary_partitions_and_is_pushed_down(
    spark, sample_dir
):
    plan = get_query_plan(
        filter_by_time_range(incident_summary_mart(spark, sample_dir), DEFAULT_RANGE)
    )
    assert re.search(r"PartitionFilters: .*created_month.* >= 202401", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_date,2024-01-02\)", plan
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
