"""Warehouse table writes are atomic, and interrupted writes can be retried safely."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from deskmart.operators.combine import derive
from deskmart.operators.skew import BROADCAST_BYTES_SETTING
from deskmart.session import CHECKPOINT_DIR_SETTING, clone_session, get_checkpoint_dir
from deskmart.sources import versioned
from deskmart.sources.catalog import register_tables
from deskmart.sources.folders import MetadataStore
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.versioned import VersionedTable
from deskmart.sources.warehouse import IncompleteTableError, Warehouse
from tests.support import (
    STRESS_CONF,
    Crash,
    assert_same_rows,
    collect_by_key,
    crash,
    create_df,
    get_query_plan,
    records,
)


def upsert(warehouse, keys, month, **columns):
    updates_df = create_df(
        warehouse.spark,
        day=[date(2024, month_number, 1) for month_number in month],
        **columns,
    )
    MonthlyTable(warehouse, "things", "day").upsert(
        updates_df, create_df(warehouse.spark, name=keys)
    )


def things(warehouse):
    df = MonthlyTable(warehouse, "things", "day").read()
    return collect_by_key(derive(df, month="month(day)"), "name", "month", "size")


def versions(spark, **serials):
    """Build a DataFrame with one version per name. A negative serial marks the row as deleted."""
    df = create_df(spark, name=list(serials), signed=list(serials.values()))
    return derive(
        df,
        serial="nullif(abs(signed), 0)",
        day="date'2024-01-01'",
        is_deleted="signed < 0",
    ).drop("signed")


def test_replace_does_not_overwrite_unmanaged_files(spark, tmp_path):
    unmanaged_file = tmp_path / "numbers" / "precious.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).replace("numbers", spark.range(3))
    assert unmanaged_file.read_text() == "keep"


def test_partial_write_is_unreadable_and_failed_replace_preserves_previous_version(
    spark, warehouse
):
    def run_failing_write():
        with pytest.raises(PySparkException):
            warehouse.replace(
                "numbers",
                derive(spark.range(9), id="if(id = 8, raise_error('lost'), id)"),
            )

    run_failing_write()
    with pytest.raises(IncompleteTableError):
        warehouse.read("numbers")
    for row_count in (2, 3, 4):
        warehouse.replace("numbers", spark.range(row_count))
        run_failing_write()
        assert warehouse.read("numbers").count() == row_count


def test_replace_drops_stale_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.replace(
        "things", create_df(session, part=[1, 2], name=["a", "b"]), ["part"]
    )
    stored_df = warehouse.replace(
        "things", create_df(session, part=[2], name=["c"]), ["part"]
    )
    assert stored_df.columns == ["part", "name"]
    assert collect_by_key(stored_df, "name", "part") == {"c": 2}


def test_new_rows_are_cast_to_table_schema(spark, warehouse):
    warehouse.create_if_absent(
        "things", create_df(spark, name=["a"], size=[0.5]).schema
    )
    stored_df = warehouse.replace_rows(
        "things", create_df(spark, extra=[True], size=[2], name=["b"])
    )
    assert stored_df.dtypes == [("name", "string"), ("size", "double")]


def test_append_is_idempotent_per_load_id(spark, warehouse):
    for load_id in (0, 1, 1):
        warehouse.append("log", create_df(spark, name=[f"load {load_id}"]), load_id)
    assert collect_by_key(warehouse.read("log"), "name", "load_id") == {
        "load 0": 0,
        "load 1": 1,
    }


def test_upsert_inserts_moves_and_deletes_rows_without_rewriting_other_partitions(
    any_spark, tmp_path
):
    warehouse = Warehouse(any_spark, str(tmp_path))
    upsert(
        warehouse,
        ["a"],
        name=["a", "b", "c", "d", None],
        month=[1, 2, 2, 3, 2],
        size=[0] * 5,
    )
    march_files = set(tmp_path.glob("things*/*/*/month=202403/*"))

    upsert(warehouse, ["a", "b", "e"], name=["b", "e"], month=[4, 2], size=[1, 1])
    assert things(warehouse) == {
        "b": (4, 1),
        "c": (2, 0),
        "d": (3, 0),
        "e": (2, 1),
        None: (2, 0),
    }
    assert (
        march_files and set(tmp_path.glob("things*/*/*/month=202403/*")) == march_files
    )

    upsert(warehouse, ["b", "c"], name=["c"], month=[1], size=[2])
    assert things(warehouse) == {"c": (1, 2), "d": (3, 0), "e": (2, 1), None: (2, 0)}


def test_upsert_interrupted_before_commit_leaves_table_unchanged(
    warehouse, monkeypatch
):
    upsert(warehouse, ["a"], name=["a", "b"], month=[1, 2], size=[0, 0])
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(MetadataStore, "save", crash)
        upsert(warehouse, ["a"], name=["a"], month=[2], size=[1])
    assert things(warehouse) == {"a": (1, 0), "b": (2, 0)}

    upsert(warehouse, ["a"], name=["a"], month=[2], size=[1])
    assert things(warehouse) == {"a": (2, 1), "b": (2, 0)}


def test_table_and_sql_reads_return_latest_version_throughout_compaction(
    spark, warehouse, monkeypatch
):
    def collect_latest_serials():
        register_tables(warehouse, "history")
        serials = collect_by_key(
            table.read().filter("NOT is_deleted"), "name", "serial"
        )
        assert (
            collect_by_key(spark.table("history.things"), "name", "serial") == serials
        )
        return serials

    table = VersionedTable(warehouse, "things", "name", ["serial"], "day")
    table.start_from(versions(spark, a=0, b=0, c=0))
    table.append(versions(spark, a=5, b=-5))
    table.append(versions(spark, a=4, d=1))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(VersionedTable, "_set_pending_loads", crash)
        table.compact()
    assert collect_latest_serials() == {"a": 5, "c": None, "d": 1}

    table.compact()
    table.append(versions(spark, a=3, b=4, d=2))
    assert table.pending_loads() == 1 and collect_latest_serials() == {
        "a": 5,
        "c": None,
        "d": 2,
    }


@pytest.mark.parametrize("broadcast_bytes", ["-1", "2000"])
def test_read_avoids_shuffle_when_change_log_exceeds_broadcast_threshold(
    spark, tmp_path, broadcast_bytes
):
    def make_row(row_id, month, serial=None):
        name = row_id and f"n{row_id}"
        day = month and date(2024, month, 1)
        return {
            "name": name,
            "serial": serial,
            "day": day,
            "is_deleted": bool(serial) and not month,
        }

    def to_df(rows):
        return session.createDataFrame(
            rows, "name string, serial long, day date, is_deleted boolean"
        )

    session = clone_session(
        spark, STRESS_CONF | {BROADCAST_BYTES_SETTING: broadcast_bytes}
    )
    initial_rows = [
        make_row(None, 3),
        make_row(298, None),
        make_row(299, 2),
        *(make_row(n, 1 + n // 100) for n in range(1, 300)),
    ]
    added_rows = [make_row(1, 1), make_row(297, 5), make_row(None, 5)]
    change_log = [
        make_row(280, None, 1),
        *(make_row(row_id, 4, 1) for row_id in range(281, 500)),
    ]
    table = VersionedTable(
        Warehouse(session, str(tmp_path)), "things", "name", ["serial"], "day"
    )
    table.start_from(to_df(initial_rows))
    table.add(to_df(added_rows), 0)
    table.append(to_df(change_log))

    changed_keys = {row["name"] for row in change_log}
    expected_rows = [
        *(
            row
            for row in (*initial_rows, *added_rows)
            if row["name"] not in changed_keys
        ),
        *change_log,
    ]
    assert_same_rows(records(table.read()), expected_rows)
    expected_filtered_rows = [
        row for row in expected_rows if row["day"] and row["day"].month in (1, 3)
    ]
    assert_same_rows(records(table.read([202401, 202403])), expected_filtered_rows)
    assert ") Exchange" not in get_query_plan(table.read())


def test_task_writes_all_rows_when_month_partitions_exceed_open_file_limit(
    spark, warehouse
):
    df = derive(
        spark.range(0, 120, numPartitions=1),
        day="add_months(date'2020-01-01', int(id % 40))",
    )
    table = MonthlyTable(warehouse, "things", "day")
    table.replace(df)
    assert len(table.months()) == 40
    assert collect_by_key(table.read(), "id", "day") == collect_by_key(df, "id", "day")


def test_change_log_is_compacted_only_after_reaching_size_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(versioned, "_LOADS_PER_CHECK", 1)
    table = VersionedTable(warehouse, "things", "name", ["serial"], "day")
    table.start_from(versions(spark, **{f"n{row_id}": 0 for row_id in range(20)}))
    table.append(versions(spark, n1=1))
    assert table.pending_loads() == 1
    table.append(versions(spark, n2=1))
    assert table.pending_loads() == 0 and table.read().filter("serial = 1").count() == 2


def test_truncated_metadata_falls_back_to_previous_version(warehouse):
    for value in ("first", "second", "third"):
        warehouse.notes.save("progress", value)
    assert warehouse.notes.load("progress") == "third"

    [latest_file] = [
        file
        for file in Path(warehouse.location).iterdir()
        if "third" in file.read_text()
    ]
    latest_file.write_text(latest_file.read_text()[:-3])
    assert warehouse.notes.load("progress") == "second"


def test_default_warehouse_location_is_under_checkpoint_dir(spark):
    assert Warehouse(spark).location.startswith(get_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
