"""Tests for the data quality checks and for the tables and files written by the quality jobs."""

import csv
from decimal import Decimal
from pathlib import Path

from deskmart.defaults import AS_OF
from deskmart.marts.models import build_models
from deskmart.operators.combine import derive
from deskmart.quality.column_tests import (
    accepted_values,
    expression_is_true,
    in_range,
    not_null,
    run_tests,
    unique,
)
from deskmart.quality.consistency import reconcile_counts
from deskmart.quality.duplicates import deduplicate
from deskmart.quality.profile import category_breakdown_extract, profile_summary_extract
from deskmart.quality.quarantine import CLEAN_TABLE, failing_ticket_quarantine
from deskmart.quality.spelling import unaccepted_value_repairs
from deskmart.quality.suites import run_model_tests
from deskmart.sources.csv_files import csv_folder
from deskmart.sources.inputs import read_input, read_raw_tickets
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    append_input_tables,
    create_df,
    records,
    make_ticket,
)


def published(warehouse, extract_name):
    files = sorted(Path(csv_folder(warehouse, extract_name)).glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]


def test_nulls_fail_only_not_null_check(spark):
    df = create_df(spark, size=[None, None, 0, 5, 5, 5, 11])
    tests = [
        not_null("size"),
        unique("size"),
        accepted_values("size", [5]),
        in_range("size", 0, 10),
        expression_is_true("size", "size % 2 = 0", condition="size < 10"),
    ]
    failures = collect_by_key(run_tests(df, tests), "test_name", "failures")
    assert failures == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 2,
        "range": 1,
        "expression_is_true": 3,
    }


def test_corrupted_mart_fails_model_tests_and_reconciliation(
    spark, tmp_path, warehouse
):
    raw_df = read_raw_tickets(
        spark,
        append_input_tables(
            tmp_path, raw_tickets=[make_ticket(f"INC{index}") for index in range(5)]
        ),
    )
    models = build_models(raw_df, warehouse, AS_OF)
    corrupted_models = models._replace(
        daily=models.daily.union(derive(models.daily, closure_rate_pct="101"))
    )

    failed_df = run_model_tests(corrupted_models).filter("status = 'fail'")
    assert collect_by_key(failed_df, "column_name", "test_name") == {
        "created_date": "unique",
        "closure_rate_pct": "range",
    }
    assert not reconcile_counts(raw_df, corrupted_models).first().is_consistent


def test_union_of_clean_and_quarantined_rows_equals_input_after_rerun(
    spark, tmp_path, warehouse
):
    tickets = generate_edge_case_tables()["raw_tickets"]
    data_dir = append_input_tables(tmp_path, raw_tickets=tickets)
    for _ in range(2):
        quarantine_df = failing_ticket_quarantine(spark, data_dir, warehouse.location)
    assert_same_rows(
        records(warehouse.read(CLEAN_TABLE).union(quarantine_df.drop("reasons"))),
        tickets,
    )


def test_deduplication_is_order_independent_and_idempotent(spark, tmp_path):
    tickets_df = read_input(
        spark,
        append_input_tables(tmp_path, **generate_edge_case_tables()),
        "raw_tickets",
    )
    deduplicated_df = deduplicate(tickets_df)
    assert_same_rows(
        records(deduplicate(tickets_df.repartition(5))), records(deduplicated_df)
    )
    assert_same_rows(
        records(deduplicate(deduplicated_df)),
        records(derive(deduplicated_df, source_rows="1")),
    )


def test_category_breakdown_csv_is_sorted_by_descending_frequency(
    any_spark, tmp_path, warehouse
):
    counts = {"Finance": 1, "Software": 20, "Network": 11}
    tickets = [
        make_ticket(category=category)
        for category, count in counts.items()
        for _ in range(count)
    ]
    category_breakdown_extract(
        any_spark,
        append_input_tables(tmp_path, raw_tickets=tickets),
        warehouse.location,
    )
    actual = [
        (row["category"], Decimal(row["percentage"]))
        for row in published(warehouse, "category_breakdown")
    ]
    assert actual == [
        ("Software", Decimal("62.5")),
        ("Network", Decimal("34.38")),
        ("Finance", Decimal("3.13")),
    ]


def test_profile_summary_csv_lists_all_metrics_in_order(spark, tmp_path, warehouse):
    profile_summary_extract(
        spark,
        append_input_tables(
            tmp_path, raw_tickets=[make_ticket(hours=1), make_ticket()]
        ),
        warehouse.location,
    )
    values = [row["value"] for row in published(warehouse, "profile_summary")]
    assert values[:7] == [
        "2",
        "1",
        "2024-01-08",
        "2024-01-08",
        "1.50",
        "1.50",
        "100.00",
    ]
    assert values[7:] == ["0.00", "0.00", "100.00", "0.00", "100.00", "Apps", ""]


def test_suggests_repairs_for_misspelled_but_not_unknown_values(spark, tmp_path):
    tickets = [
        make_ticket(state="closed "),
        make_ticket(state="closed ", priority="2-HIGH"),
        make_ticket(state="Resolved"),
    ]
    repairs_df = unaccepted_value_repairs(
        spark, append_input_tables(tmp_path, raw_tickets=tickets)
    )
    expected = {
        "closed ": (2, "Closed"),
        "2-HIGH": (1, "2 - High"),
        "Resolved": (1, None),
    }
    assert collect_by_key(repairs_df, "found", "row_count", "repair") == expected
