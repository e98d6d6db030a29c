"""Helpers for building small input tables and comparing results with each other or with reference SQL."""

import csv
import io
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deskmart.operators.skew import BROADCAST_BYTES_SETTING, BUSY_ROWS_SETTING
from deskmart.sources.schemas import INPUT_SCHEMAS, TICKET_COLUMNS
from deskmart.specifications import load_specification

MONDAY = datetime(2024, 1, 8)

# Force small inputs through the code paths meant for very large data. The session time zone observes
# daylight saving time, which must not affect any result.
STRESS_CONF = {
    BUSY_ROWS_SETTING: "6",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


class Crash(Exception):
    """Raised to simulate a node failure."""


def crash(*_: object) -> None:
    raise Crash


def make_ticket(
    number: str | None = "INC1",
    created: datetime | None = MONDAY,
    hours: float | None = 2,
    **overrides,
) -> dict:
    """Build a default closed ticket. Keys in `overrides` are column names without the `inc_` prefix."""
    resolved_at = (
        None if created is None or hours is None else created + timedelta(hours=hours)
    )
    defaults = {
        "business_service": "Billing",
        "category": "Software",
        "number": number,
        "priority": "3 - Moderate",
        "sys_created_on": created,
        "resolved_at": resolved_at,
        "state": "Closed",
        "assignment_group": "Apps",
    }
    return dict.fromkeys(TICKET_COLUMNS) | {
        f"inc_{name}": value for name, value in (defaults | overrides).items()
    }


def change(
    change_id: int, updated_at: datetime, after_image: dict, days_late: int = 0
) -> dict:
    """Build a CDC record from `after_image`, the ticket's state after the change."""
    extract_date = updated_at.date() + timedelta(days=1 + days_late)
    return after_image | {
        "change_id": change_id,
        "extract_date": extract_date,
        "updated_at": updated_at,
        "is_deleted": False,
    }


def make_delete_change(
    change_id: int, updated_at: datetime, number: str | None, days_late: int = 0
) -> dict:
    return change(change_id, updated_at, {"inc_number": number}, days_late) | {
        "is_deleted": True
    }


def make_sheet_row(row_id: int, row: dict) -> dict:
    cells = {name: None if value is None else str(value) for name, value in row.items()}
    return cells | {
        "row_id": row_id,
        "workbook": "export.xlsx",
        "sheet_name": "Raw Data",
    }


def csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row.values())
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_records(file_name: str, lines: Sequence[str]) -> list[dict]:
    return [
        {"record_id": index, "file_name": file_name, "record_text": line}
        for index, line in enumerate(lines)
    ]


def append_input_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given input table in `folder`, creating any other missing tables empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_folder = folder / f"{name}.parquet"
        if name in tables or not table_folder.exists():
            table_folder.mkdir(parents=True, exist_ok=True)
            arrow_table = pyarrow.Table.from_pylist(
                list(tables.get(name, ())), to_arrow_schema(schema)
            )
            pyarrow.parquet.write_table(
                arrow_table, table_folder / f"{uuid.uuid4().hex}.parquet"
            )
    return str(folder)


def create_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pyarrow.table(columns))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each row's unique `key` to its column value, or to a tuple if several columns are given."""
    rows = records(df.select(key, *columns))
    values = [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in rows
    ]
    values_by_key = dict(zip((row[key] for row in rows), values))
    assert len(values_by_key) == len(rows)
    return values_by_key


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def count_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Return the number of rows each stage of `action` read from files and checkpoints, using Spark task metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    # Skipped stages read no input, and in a long session Spark may evict them from the status store immediately.
    executed_stage_ids = [
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    ]
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    ]


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def find_connected_components(edges: Iterable[tuple]) -> list[list]:
    """Return the sorted connected components as sorted node lists, using union by size."""
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return sorted(
        sorted(component)
        for node, component in component_by_node.items()
        if node == min(component)
    )


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a query against the input tables in DuckDB and return the result rows."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table().to_pylist()


def run_reference_query(job_name: str, data_dir: str) -> list[dict]:
    return run_duckdb_query(data_dir, load_specification(job_name))


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, including duplicates, with a small tolerance for floats."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        if left.keys() != right.keys() or not all(
            _close(left[name], right[name]) for name in left
        ):
            assert left == right


def _row_sort_key(row: dict) -> tuple:
    values = (
        round(value, 6) if isinstance(value, float) else value
        for _, value in sorted(row.items())
    )
    return tuple((0,) if value is None else (1, value) for value in values)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
