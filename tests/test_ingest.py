"""Tests that sheet and CSV ingestion preserves text and quarantines invalid records with a rejection reason."""

import csv
import logging
from itertools import product
from pathlib import Path

import pytest

from deskmart.ingest.raw_load import (
    REJECTED_RECORDS_TABLE,
    MalformedCsvError,
    load_csv_folder,
    load_csv_to_raw_table,
)
from deskmart.ingest.sheet_extract import (
    REJECTED_ROWS_TABLE,
    STAGED_FILES,
    extract_sheet_to_csv,
)
from deskmart.session import clone_session
from deskmart.sources.csv_files import csv_folder, find_malformed_files
from deskmart.sources.inputs import read_raw_tickets
from deskmart.sources.schemas import RAW_TABLE_SCHEMA, TICKET_COLUMNS
from deskmart.streaming.csv_ingest import (
    ingest_folder,
    ingest_report,
    stream_csv_ingest,
)
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    make_csv_records,
    collect_by_key,
    csv_line,
    append_input_tables,
    make_sheet_row,
    make_ticket,
)

NOTES = [note for note in EDGE_CASE_STRINGS if note not in (None, "", "N/A")]


def test_staged_files_are_readable_by_standard_csv_reader(spark, tmp_path, warehouse):
    rows = [
        make_sheet_row(index, make_ticket(f"INC{index}", close_notes=note))
        for index, note in enumerate(NOTES)
    ]
    data_dir = append_input_tables(tmp_path, sheet_rows=rows)
    for _ in range(2):
        staged_df = extract_sheet_to_csv(spark, data_dir, warehouse.location)
    assert staged_df.schema == RAW_TABLE_SCHEMA

    [path] = Path(csv_folder(warehouse, STAGED_FILES)).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["inc_close_notes"] for row in csv.DictReader(csv_file)] == NOTES


def test_sheet_extract_rejects_invalid_timestamps_and_logs_summary(
    spark, tmp_path, warehouse, caplog
):
    rows = [
        make_sheet_row(1, make_ticket(resolved_at="#N/A")),
        make_sheet_row(2, make_ticket(sys_created_on="2023-02-30 10:00:00")),
        make_sheet_row(3, make_ticket(resolved_at="yesterday")),
    ]
    with caplog.at_level(logging.INFO, "deskmart"):
        staged_df = extract_sheet_to_csv(
            spark, append_input_tables(tmp_path, sheet_rows=rows), warehouse.location
        )

    assert collect_by_key(staged_df, "inc_number", "resolution_time_hours") == {
        "INC1": None
    }
    reasons = collect_by_key(warehouse.read(REJECTED_ROWS_TABLE), "row_id", "reason")
    assert reasons == {
        2: "unreadable_inc_sys_created_on",
        3: "unreadable_inc_resolved_at",
    }
    assert "3 rows" in caplog.text and "'inc_resolved_at': 1" in caplog.text


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_loads_and_reload_overwrites_previous_load(
    tmp_path, warehouse, line_end
):
    tickets = [
        make_ticket(f"INC{index}", close_notes=note) for index, note in enumerate(NOTES)
    ]
    lines = [",".join(TICKET_COLUMNS), *map(csv_line, tickets), "too,few"]
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "1% a+b.csv").write_bytes(line_end.join(lines).encode())

    for _ in range(2):
        raw_df = load_csv_folder(str(folder), warehouse, line_end)
    assert collect_by_key(raw_df, "inc_number", "inc_close_notes") == {
        f"INC{index}": note for index, note in enumerate(NOTES)
    }
    assert collect_by_key(
        warehouse.read(REJECTED_RECORDS_TABLE), "file_name", "reason"
    ) == {"1% a+b.csv": "wrong_field_count"}


@pytest.mark.parametrize("job", [extract_sheet_to_csv, load_csv_to_raw_table])
def test_special_character_sequences_round_trip(spark, tmp_path, job):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('\ufeff",\n\r\0\\ #a', repeat=length)
    ]
    tickets = [
        make_ticket(text, business_service=text, close_notes=text) for text in texts
    ]
    sheet_rows = [make_sheet_row(index, row) for index, row in enumerate(tickets)]
    data_dir = append_input_tables(
        tmp_path,
        sheet_rows=sheet_rows,
        csv_records=make_csv_records("a.csv", list(map(csv_line, tickets))),
    )
    actual = collect_by_key(
        job(spark, data_dir), "inc_number", "inc_business_service", "inc_close_notes"
    )
    assert actual == {text: (text, text) for text in texts}


# The corrupted records are synthetic test data.
@pytest.mark.parametrize(
    "corrupted", ['a,"never closed', "," * 99_998, "," * 200_000], ids=len
)
def test_corrupt_record_is_rejected_without_affecting_adjacent_records(
    spark, tmp_path, warehouse, corrupted
):
    lines = [csv_line(make_ticket("INC1")), corrupted, csv_line(make_ticket("INC2"))]
    raw_df = load_csv_to_raw_table(
        spark,
        append_input_tables(tmp_path, csv_records=make_csv_records("a.csv", lines)),
        warehouse.location,
    )
    assert collect_by_key(raw_df, "inc_number", "resolution_time_hours") == {
        "INC1": 2,
        "INC2": 2,
    }
    assert warehouse.read(REJECTED_RECORDS_TABLE).count() == 1


def write_export(
    folder: Path, file_name: str, lines: list[str], line_end: str = "\n"
) -> str:
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    return str(folder)


VALID_LINES = [csv_line(make_ticket(f"INC{index}")) for index in range(100)]

# Deliberately malformed exports, as (lines, line ending) pairs.
MALFORMED_CSV_CASES = {
    "unclosed quote": ([*VALID_LINES[:50], 'a,"never closed', *VALID_LINES[50:]], "\n"),
    "unclosed last field": ([f'{VALID_LINES[0]}"never closed', *VALID_LINES], "\n"),
    "two unclosed quotes": (['a,"one', *VALID_LINES, 'b,"two'], "\n"),
    "other line end": (VALID_LINES, "\r\n"),
}


@pytest.mark.parametrize("damage", MALFORMED_CSV_CASES)
def test_malformed_export_raises_and_preserves_raw_table(
    spark, tmp_path, warehouse, damage
):
    load_csv_folder(write_export(tmp_path / "export", "a.csv", VALID_LINES), warehouse)
    with pytest.raises(MalformedCsvError, match="b.csv"):
        load_csv_folder(
            write_export(tmp_path / "export", "b.csv", *MALFORMED_CSV_CASES[damage]),
            warehouse,
        )
    assert read_raw_tickets(spark, warehouse.location).count() == 100


def test_quote_state_is_tracked_across_file_splits(spark, tmp_path):
    lines = [
        csv_line(make_ticket(close_notes=f'"{index}\n' * 30)) for index in range(20)
    ]
    write_export(tmp_path, "sound.csv", lines, "\r\n")
    write_export(tmp_path, "plain line feeds.csv", lines)
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "500"}
    )
    [(malformed_path,)] = find_malformed_files(
        small_split_session, str(tmp_path), "\r\n"
    ).collect()
    assert malformed_path.endswith("feeds.csv")


def test_stream_rejects_entire_malformed_file_and_loads_valid_files(
    spark, tmp_path, warehouse
):
    write_export(
        tmp_path / "export", "bad one.csv", *MALFORMED_CSV_CASES["unclosed quote"]
    )
    ingest_folder(write_export(tmp_path / "export", "good.csv", VALID_LINES), warehouse)
    assert collect_by_key(ingest_report(warehouse), "file_name", "loaded_rows") == {
        "bad one.csv": 0,
        "good.csv": 100,
    }
    assert read_raw_tickets(spark, warehouse.location).count() == 100


def test_record_counts_reconcile_for_file_split_across_two_batches(
    spark, tmp_path, warehouse
):
    header = ",".join(TICKET_COLUMNS)
    quoted_header = ",".join(f'"{name}"' for name in TICKET_COLUMNS)
    records = make_csv_records(
        "a.csv", [header, VALID_LINES[0], "", quoted_header, header, VALID_LINES[0]]
    )
    for batch in (records[:3], records[3:]):
        report_df = stream_csv_ingest(
            spark, append_input_tables(tmp_path, csv_records=batch), warehouse.location
        )
    assert collect_by_key(report_df, "file_name", "loaded_rows", "rejected_rows") == {
        "a.csv": (2, 1)
    }
    assert load_csv_to_raw_table(spark, str(tmp_path), warehouse.location).count() == 2
    assert warehouse.read(REJECTED_RECORDS_TABLE).count() == 1
