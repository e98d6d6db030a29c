"""Tests for properties the reference SQL does not cover: row order, clustering and approximation error."""

import math
from collections import Counter, defaultdict

import pytest

from deskmart.jobs import all_jobs
from deskmart.reports.estimates import (
    QUANTILES,
    approx_distinct_incidents,
    approx_frequent_items,
    approx_group_percentiles,
)
from deskmart.reports.problems import related_incident_clusters
from tests.support import (
    run_duckdb_query,
    collect_by_key,
    find_connected_components,
    append_input_tables,
    records,
    run_reference_query,
    make_ticket,
)


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        ("daily_kpis_mart", "created_date", True),
        ("chart_close_codes", "incident_count", True),
    ],
)
def test_job_output_is_sorted(strained_spark, sample_dir, job, column, descending):
    values = [
        row[column]
        for row in records(all_jobs()[job](strained_spark, sample_dir))
        if row[column] is not None
    ]
    assert values == sorted(values, reverse=descending)


def test_clusters_match_brute_force_pairwise_comparison(any_spark, any_tables):
    edges_query = " UNION ".join(f"""
        SELECT one.inc_number AS a, other.inc_number AS b
        FROM raw_tickets AS one JOIN raw_tickets AS other USING ({join_key})
        WHERE a <= b AND abs(epoch(one.inc_sys_created_on - other.inc_sys_created_on)) <= 1800
        """ for join_key in ("inc_cmdb_ci", "inc_caller_id", "inc_number"))
    clusters = find_connected_components(
        (row["a"], row["b"]) for row in run_duckdb_query(any_tables, edges_query)
    )
    actual = collect_by_key(
        related_incident_clusters(any_spark, any_tables),
        "incident_number",
        "cluster_id",
        "cluster_size",
    )
    assert actual == {
        number: (cluster[0], len(cluster)) for cluster in clusters for number in cluster
    }


def test_large_outage_forms_single_cluster(spark, tmp_path):
    outage_tickets = [
        make_ticket(f"INC{index:05}", cmdb_ci="core switch") for index in range(12_000)
    ]
    other_tickets = [
        make_ticket("alone"),
        make_ticket("pair 1", caller_id="pat"),
        make_ticket("pair 2", caller_id="pat"),
    ]
    clusters_df = related_incident_clusters(
        spark, append_input_tables(tmp_path, raw_tickets=outage_tickets + other_tickets)
    )
    sizes = collect_by_key(
        clusters_df.groupBy("cluster_id", "cluster_size").count(),
        "cluster_id",
        "cluster_size",
        "count",
    )
    assert sizes == {"INC00000": (12_000, 12_000), "alone": (1, 1), "pair 1": (2, 2)}


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, any_tables):
    hours_by_group = defaultdict(list)
    for row in run_reference_query("staged_tickets", any_tables):
        if row["closed_hours"] is not None and row["inc_assignment_group"] is not None:
            hours_by_group[row["inc_assignment_group"]].append(row["closed_hours"])

    actual = collect_by_key(
        approx_group_percentiles(spark, any_tables),
        "assignment_group",
        "closed_count",
        *QUANTILES,
    )
    assert actual.keys() == hours_by_group.keys()
    for group, (count, *estimates) in actual.items():
        sorted_hours = sorted(hours_by_group[group])
        assert count == len(sorted_hours)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            lower_index = math.floor((quantile - 0.005) * count) - 1
            upper_index = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_hours[max(lower_index, 0)]
                <= estimate
                <= sorted_hours[min(upper_index, count - 1)]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, any_tables):
    rows_by_period = defaultdict(list)
    for row in run_reference_query("staged_tickets", any_tables):
        day = row["created_date"]
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            rows_by_period[period].append(row)

    actual = records(approx_distinct_incidents(spark, any_tables))
    assert len(actual) == len(rows_by_period)
    for estimates in actual:
        rows = rows_by_period[estimates["period"], estimates["period_start"]]
        assert estimates["row_count"] == len(rows)
        for estimate_column, source_column in (
            ("approx_incidents", "inc_number"),
            ("approx_callers", "inc_caller_id"),
        ):
            exact_count = len({row[source_column] for row in rows} - {None})
            assert abs(estimates[estimate_column] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    frequent_counts = Counter({"flood": 15_000, "": 400, "just enough": 250})
    items = [
        *frequent_counts.elements(),
        *["too rare"] * 199,
        *map(str, range(50_000 - frequent_counts.total() - 199)),
    ]
    for offset in range(3):
        append_input_tables(
            tmp_path,
            raw_tickets=[
                make_ticket(cmdb_ci=item) for item in [*items[offset::3], None]
            ],
        )

    actual = collect_by_key(
        approx_frequent_items(spark, str(tmp_path)),
        "value",
        "dimension",
        "total_rows",
        "approx_rows",
    )
    assert actual.keys() == frequent_counts.keys()
    for value, (dimension, total_rows, estimate) in actual.items():
        assert (dimension, total_rows) == ("item", 50_000)
        assert abs(estimate - frequent_counts[value]) <= 50
