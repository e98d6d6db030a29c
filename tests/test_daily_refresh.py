"""Tests for daily refresh retries, resuming after a failure, and non-blocking data quality checks."""

import logging

import pytest
from deskmart.ingest.raw_load import replace_raw_table
from deskmart.marts.incident_summary import SUMMARY_TABLE, incident_summary_mart
from deskmart.plans import daily_refresh
from deskmart.plans.daily_refresh import (
    TESTS_TABLE,
    daily_refresh_restart,
    daily_refresh_run,
)
from deskmart.plans.stages import Stage, run_stages
from deskmart.sources.inputs import read_raw_tickets
from tests.support import (
    Crash,
    crash,
    append_input_tables,
    records,
    make_sheet_row,
    make_ticket,
)


class StubPipeline:
    """Three stub stages that record their calls. The second fails on its first `failures` attempts."""

    def __init__(self, failures: int = 0):
        self.calls, self.failures = [], failures
        self.stages = [
            Stage(name, lambda name=name: self._run(name), []) for name in "abc"
        ]

    def _run(self, name: str) -> None:
        self.calls.append(name)
        if name == "b" and self.calls.count("b") <= self.failures:
            raise Crash


def test_stage_is_retried_after_first_failure(warehouse):
    pipeline = StubPipeline(failures=1)
    run_stages(warehouse, "monday", pipeline.stages, retry_delay=0)
    assert pipeline.calls == list("abbc")


def test_second_failure_aborts_run_and_next_run_resumes_at_failed_stage(warehouse):
    pipeline = StubPipeline(failures=2)
    with pytest.raises(Crash):
        run_stages(warehouse, "monday", pipeline.stages, retry_delay=0)
    assert run_stages(warehouse, "monday", pipeline.stages) == ["b", "c"]


def test_completed_or_different_run_starts_from_first_stage(warehouse):
    stages = StubPipeline().stages
    run_stages(warehouse, "monday", stages, stop_after="b")
    assert run_stages(warehouse, "tuesday", stages) == ["a", "b", "c"]
    assert run_stages(warehouse, "tuesday", stages) == ["a", "b", "c"]


def test_completed_stage_reruns_if_output_table_is_incomplete(warehouse):
    first, second, third = StubPipeline().stages
    stages = [first, second._replace(tables=["never_written"]), third]
    run_stages(warehouse, "monday", stages, stop_after="b")
    assert run_stages(warehouse, "monday", stages) == ["b", "c"]


def test_completed_stage_reruns_if_output_files_are_missing(warehouse):
    first, *others = StubPipeline().stages
    stages = [first._replace(files=["never_written"]), *others]
    run_stages(warehouse, "monday", stages, stop_after="b")
    assert run_stages(warehouse, "monday", stages) == ["a", "b", "c"]


def test_failed_run_restarts_from_extract_if_source_changed(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = append_input_tables(
        tmp_path, sheet_rows=[make_sheet_row(1, make_ticket())]
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(daily_refresh, "check_load", crash)
        daily_refresh_run(spark, data_dir, warehouse.location, retry_delay=0)
    append_input_tables(tmp_path, sheet_rows=[make_sheet_row(2, make_ticket())])
    assert (
        daily_refresh_run(spark, data_dir, warehouse.location).first().extracted_rows
        == 2
    )


def test_rebuild_from_corrupt_file_preserves_raw_table_and_mart(
    spark, tmp_path, warehouse
):
    data_dir = append_input_tables(tmp_path, raw_tickets=[make_ticket()] * 3)
    rebuilds = [
        lambda: replace_raw_table(read_raw_tickets(spark, data_dir), warehouse),
        lambda: incident_summary_mart(spark, data_dir, warehouse.location),
    ]
    for rebuild in rebuilds:
        rebuild()
    (tmp_path / "raw_tickets.parquet" / "corrupt.parquet").write_text(
        "made up for the test: no Parquet at all"
    )
    for rebuild in rebuilds:
        with pytest.raises(Exception, match="corrupt.parquet"):
            rebuild()
    assert (
        read_raw_tickets(spark, warehouse.location).count()
        == warehouse.read(SUMMARY_TABLE).count()
        == 3
    )


def test_refresh_refuses_to_overwrite_its_own_input(spark, tmp_path, warehouse):
    raw_df = replace_raw_table(
        read_raw_tickets(
            spark, append_input_tables(tmp_path, raw_tickets=[make_ticket()])
        ),
        warehouse,
    )
    with pytest.raises(ValueError, match="from itself"):
        daily_refresh_restart(spark, warehouse.location, warehouse.location)
    assert raw_df.count() == 1


def test_refresh_warns_on_data_quality_failures_and_is_idempotent(
    spark, tmp_path, warehouse, caplog
):
    data_dir = append_input_tables(
        tmp_path,
        sheet_rows=[
            make_sheet_row(row_id, make_ticket(hours=-1)) for row_id in range(5)
        ],
    )
    with caplog.at_level(logging.WARNING, "deskmart"):
        first, second = (
            records(daily_refresh_run(spark, data_dir, warehouse.location))
            for _ in range(2)
        )

    assert first == second
    assert (first[0]["raw_rows"], first[0]["outlier_rows"], first[0]["group_rows"]) == (
        5,
        5,
        1,
    )
    assert (
        "duplicate_numbers found 1" in caplog.text
        and "raw_tickets.inc_number fails unique" in caplog.text
    )
    assert warehouse.read(TESTS_TABLE).count() == 36
