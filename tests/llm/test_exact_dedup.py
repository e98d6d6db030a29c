"""Test that streaming deduplication matches batch results regardless of arrival order, restarts or hash function."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from deskmart.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from deskmart.llm.queries import exact_copy_groups
from deskmart.streaming.runner import with_rocksdb_state_store
from tests.llm.support import (
    create_documents_df,
    append_documents,
    document,
    make_documents,
    make_edge_case_documents,
    run_reference_query,
    add_conflicting_columns,
)
from tests.support import Crash, assert_same_rows, records

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "\na b",
    "a b ",
    "a b",
    "A b",
    "ab",
]


def drop_digest(rows: list[dict]) -> list[dict]:
    return [
        {name: row[name] for name in ("doc_id", "keep_id", "group_size", "kept")}
        for row in rows
    ]


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    assert_same_rows(
        records(exact_copy_groups(spark, sample_dir)),
        run_reference_query("exact_copy_groups", sample_dir),
    )


def test_groups_match_reference_on_edge_cases_and_skewed_data(strained_spark, tmp_path):
    data_dir = append_documents(
        tmp_path / "a folder",
        [
            *make_documents([*WHITESPACE_VARIANTS, *["hot"] * 50]),
            *make_edge_case_documents(),
        ],
    )
    assert_same_rows(
        records(exact_copy_groups(strained_spark, data_dir)),
        run_reference_query("exact_copy_groups", data_dir),
    )


def test_deduplicates_when_file_count_exceeds_named_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("deskmart.llm.exact_dedup._NAMED_FILES", 1)
    rows = make_documents(WHITESPACE_VARIANTS * 2)
    for start in range(4):
        data_dir = append_documents(tmp_path, rows[start::4])
    deduplicator = StreamingDeduplicator(
        spark, f"{tmp_path}/documents.parquet", f"{tmp_path}/work", colliding
    )
    deduplicator.catch_up()
    expected = drop_digest(run_reference_query("exact_copy_groups", data_dir))
    assert_same_rows(drop_digest(records(deduplicator.groups())), expected)


def colliding(text):
    return (length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize(
    ("digest", "step"), [(sha256, "_log_sightings"), (colliding, "_log_verdicts")]
)
def test_processes_rows_exactly_once_across_new_files_and_crash(
    spark, tmp_path, monkeypatch, digest, step
):
    def run_deduplication():
        deduplicator = StreamingDeduplicator(
            spark, f"{tmp_path}/documents.parquet", f"{tmp_path}/work", digest
        )
        deduplicator.catch_up()
        return drop_digest(records(deduplicator.groups()))

    def log_and_crash(*args, original_method=getattr(StreamingDeduplicator, step)):
        original_method(*args)
        raise Crash

    rows = make_documents(WHITESPACE_VARIANTS * 3)
    data_dir = append_documents(tmp_path, rows[24:])
    assert_same_rows(
        run_deduplication(),
        drop_digest(run_reference_query("exact_copy_groups", data_dir)),
    )

    append_documents(tmp_path, rows[:9])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamingDeduplicator, step, log_and_crash)
        run_deduplication()
    append_documents(tmp_path, rows[9:24])
    assert_same_rows(
        run_deduplication(),
        drop_digest(run_reference_query("exact_copy_groups", data_dir)),
    )


def test_state_store_keeps_first_occurrence_and_its_location(spark, tmp_path):
    deduplicator = StreamingDeduplicator(
        spark, f"{tmp_path}/documents.parquet", f"{tmp_path}/work"
    )
    for rows in ([document(9, "same"), document(5, "same")], [document(1, "same")]):
        append_documents(tmp_path, rows)
        deduplicator.catch_up()
    [entry] = (
        with_rocksdb_state_store(spark)
        .read.format("statestore")
        .load(f"{tmp_path}/work/state")
        .collect()
    )
    first_occurrence, occurrence_count = entry.value
    assert (first_occurrence.doc_id, first_occurrence.row, occurrence_count) == (
        5,
        1,
        3,
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        records(deduplicated_df),
        [row for index, row in enumerate(records(docs)) if index not in (1, 7, 10, 12)],
    )


def test_handles_empty_input_and_empty_directory(spark, tmp_path):
    (tmp_path / "documents.parquet").mkdir()
    assert (
        exact_copy_groups(spark, str(tmp_path)).count()
        == drop_exact_duplicates(create_documents_df(spark, [])).count()
        == 0
    )
