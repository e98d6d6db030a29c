"""Streams end with the result of the batch statement, whatever the order, the batches and the stops."""

import logging
import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from deskmart.streaming.alerts import stream_sla_breach_alerts, stream_urgent_surge
from deskmart.streaming.csv_ingest import stream_csv_ingest
from deskmart.streaming.current_state import stream_current_tickets, stream_open_backlog
from deskmart.streaming.monitors import stream_daily_kpis, stream_quality_monitor
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Crash,
    assert_same_rows,
    collect_by_key,
    change,
    make_delete_change,
    append_input_tables,
    records,
    count_rows_scanned,
    run_reference_query,
    make_ticket,
)

NOON = datetime(2024, 2, 5, 12)

STREAMED_TABLES = {
    stream_csv_ingest: "csv_records",
    stream_daily_kpis: "raw_tickets",
    stream_urgent_surge: "raw_tickets",
    stream_current_tickets: "ticket_changes",
    stream_open_backlog: "ticket_changes",
    stream_quality_monitor: "ticket_changes",
    stream_sla_breach_alerts: "ticket_changes",
}


def inject_crash_before_batch_commit(patch):
    """The worst moment to stop: the batch is in the tables, but Spark has not recorded that yet."""
    register = DataStreamWriter.foreachBatch

    def register_with_a_crash(writer, handle):
        def handle_and_crash(batch, number):
            handle(batch, number)
            raise Crash

        return register(writer, handle_and_crash)

    patch.setattr(DataStreamWriter, "foreachBatch", register_with_a_crash)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_deliveries_and_a_stop_lose_and_double_nothing(
    spark, tmp_path, warehouse, monkeypatch, job
):
    tables = generate_edge_case_tables()
    streamed = STREAMED_TABLES[job]
    rows = tables.pop(streamed)
    first, second, third = (rows[start::3] for start in range(3))
    data_dir = append_input_tables(tmp_path, **tables, **{streamed: first})
    assert_same_rows(
        records(job(spark, data_dir, warehouse.location)),
        run_reference_query(job.__name__, data_dir),
    )

    append_input_tables(tmp_path, **{streamed: second})
    append_input_tables(tmp_path, **{streamed: third})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_before_batch_commit(patch)
        job(spark, data_dir, warehouse.location, files_per_batch=1)
    resumed = job(spark, data_dir, warehouse.location, files_per_batch=1)
    assert_same_rows(records(resumed), run_reference_query(job.__name__, data_dir))


@pytest.mark.parametrize(
    "job", [stream_open_backlog, stream_sla_breach_alerts, stream_quality_monitor]
)
def test_a_batch_of_one_change_does_not_read_the_history(
    spark, tmp_path, warehouse, monkeypatch, job
):
    def register_measured(writer, handle, register=DataStreamWriter.foreachBatch):
        return register(
            writer,
            lambda *batch: scans.extend(
                count_rows_scanned(spark, lambda: handle(*batch))
            ),
        )

    data_dir = append_input_tables(
        tmp_path,
        ticket_changes=[
            change(100 * n, NOON, make_ticket(f"INC{n}")) for n in range(500)
        ],
    )
    job(spark, data_dir, warehouse.location)

    scans = []
    append_input_tables(
        tmp_path,
        ticket_changes=[
            change(1, NOON + timedelta(days=9), make_ticket("new", state="New"))
        ],
    )
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", register_measured)
    assert_same_rows(
        records(job(spark, data_dir, warehouse.location)),
        run_reference_query(job.__name__, data_dir),
    )
    assert 0 < sum(scans) < 100


def test_an_alert_comes_with_the_clock_and_goes_when_a_late_change_disproves_it(
    spark, tmp_path, warehouse
):
    def alerts(hours_later):
        until = NOON + timedelta(hours=hours_later)
        table = stream_sla_breach_alerts(
            spark, str(tmp_path), warehouse.location, until=until
        )
        return collect_by_key(table, "inc_number", "breached_at")

    opened = make_ticket(created=NOON, hours=None, state="New", priority="1 - Critical")
    append_input_tables(tmp_path, ticket_changes=[change(1, NOON, opened)])
    assert alerts(4) == {}
    assert alerts(5) == {"INC1": NOON + timedelta(hours=4)}

    append_input_tables(
        tmp_path,
        ticket_changes=[
            change(2, NOON + timedelta(hours=4), make_ticket(created=NOON), days_late=3)
        ],
    )
    assert alerts(5) == {}


def test_a_late_ticket_completes_a_surge_across_midnight(spark, tmp_path, warehouse):
    def surges(*minutes):
        tickets = [
            make_ticket(
                f"INC{at}", midnight + timedelta(minutes=at), priority="2 - High"
            )
            for at in minutes
        ]
        alerts = stream_urgent_surge(
            spark,
            append_input_tables(tmp_path, raw_tickets=tickets),
            warehouse.location,
        )
        return collect_by_key(alerts, "window_start", "incident_count")

    midnight = datetime(2024, 1, 1)
    assert surges(-15, -1, -1) == {}
    assert surges(44) == {midnight - timedelta(minutes=15): 3}


def test_a_group_leaves_the_backlog_with_its_last_open_ticket(
    spark, tmp_path, warehouse
):
    def backlog():
        table = stream_open_backlog(spark, str(tmp_path), warehouse.location)
        return collect_by_key(table, "assignment_group", "open_incidents")

    append_input_tables(
        tmp_path,
        raw_tickets=[
            make_ticket(state="New"),
            make_ticket("INC2", state="New", assignment_group=None),
        ],
    )
    assert backlog() == {"Apps": 1, None: 1}
    append_input_tables(tmp_path, ticket_changes=[make_delete_change(1, NOON, "INC1")])
    assert backlog() == {None: 1}


def test_a_file_counts_however_old_it_is_when_it_arrives(spark, tmp_path, warehouse):
    data_dir = append_input_tables(tmp_path, raw_tickets=[make_ticket()])
    stream_daily_kpis(spark, data_dir, warehouse.location)

    append_input_tables(tmp_path, raw_tickets=[make_ticket()])
    os.utime(max(tmp_path.glob("raw_tickets.parquet/*"), key=os.path.getmtime), (1, 1))
    assert (
        stream_daily_kpis(spark, data_dir, warehouse.location).first().total_incidents
        == 2
    )


def test_a_missing_input_table_is_an_error_not_a_quiet_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_tickets"):
        stream_urgent_surge(spark, str(tmp_path))


def test_a_faulty_change_raises_a_warning(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, "deskmart"):
        stream_quality_monitor(
            spark,
            append_input_tables(
                tmp_path,
                ticket_changes=[change(1, NOON, make_ticket(state="Resolved"))],
            ),
        )
    assert (
        "1 extracts hold faulty changes, most recently that of 2024-02-06"
        in caplog.messages
    )
