"""Parse string cells into typed tickets. Values are never trimmed or inferred; unparseable rows are rejected."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from deskmart.functions.expressions import case_when, is_in
from deskmart.functions.times import parse_time
from deskmart.operators.combine import derive
from deskmart.sources.inputs import with_resolution_hours
from deskmart.sources.schemas import RAW_TABLE_SCHEMA, TICKET_COLUMNS, TIME_COLUMNS

EXTRACT_SHEET = "Raw Data"

# Placeholders that spreadsheets use for missing values.
NULL_MARKERS = ("", "N/A", "NULL", "#N/A")


class Extract(NamedTuple):
    """An extract split into typed rows for the raw table and rejected rows with their `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def timestamp_rejection_reasons() -> dict[str, str]:
    """Map each timestamp column's "non-null but unparseable" SQL predicate to its rejection reason."""
    return {
        f"{name} IS NOT NULL AND {parse_time(name)} IS NULL": f"unreadable_{name}"
        for name in TIME_COLUMNS
    }


def cast_tickets(cells_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast string cells to the raw table schema, keeping `extra_columns` at the end."""
    typed_df = with_resolution_hours(
        derive(cells_df, **{name: parse_time(name) for name in TIME_COLUMNS})
    )
    return typed_df.selectExpr(*RAW_TABLE_SCHEMA.names, *extra_columns)


def sheet_cells(sheet_rows_df: DataFrame, sheet: str = EXTRACT_SHEET) -> DataFrame:
    """Return the rows of `sheet` from every workbook, with null markers converted to nulls."""
    cleanup_exprs = {
        name: f"if({is_in(name, NULL_MARKERS)}, NULL, {name})"
        for name in TICKET_COLUMNS
    }
    return derive(
        sheet_rows_df.filter(sheet_rows_df["sheet_name"] == sheet), **cleanup_exprs
    )


def split_sheet(cells_df: DataFrame) -> Extract:
    """Split `sheet_cells` output into typed rows and rejected rows, which keep their source location and raw values."""
    validated_df = derive(cells_df, reason=case_when(timestamp_rejection_reasons()))
    return Extract(
        accepted=cast_tickets(validated_df.filter("reason IS NULL")),
        rejected=validated_df.filter("reason IS NOT NULL").selectExpr(
            "row_id", "workbook", "reason", *TICKET_COLUMNS
        ),
    )
