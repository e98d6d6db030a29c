"""Tests that tables are read in full and copied only when that increases parallelism."""

from pyspark.sql.functions import spark_partition_id

from deskmart.llm.queries import read_table
from tests.llm.support import (
    append_documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, records

ROWS = [
    *make_documents(generate_text(3000, seed) for seed in range(250)),
    *make_edge_case_documents(),
]


def test_single_row_group_is_split_into_multiple_partitions(spark, tmp_path):
    docs = read_table(spark, append_documents(tmp_path / "a folder", ROWS))
    assert docs.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(records(docs), ROWS)


def test_small_and_multi_file_tables_are_read_in_place(spark, tmp_path):
    for rows in (ROWS[:1], ROWS[1:]):
        docs = read_table(spark, append_documents(tmp_path, rows))
        assert all(str(tmp_path) in file for file in docs.inputFiles())
