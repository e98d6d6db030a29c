"""Duplicate incident numbers: conflicting columns, impact on metrics and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.functions.expressions import ROWS, concat_matching_labels
from deskmart.functions.ratios import percentage
from deskmart.functions.text import fingerprint
from deskmart.marts import measures
from deskmart.marts.staging import IS_STAGEABLE, read_staged
from deskmart.operators.combine import aggregate, derive, max_row_per_group
from deskmart.operators.skew import transform_by_skew
from deskmart.sources.inputs import read_input
from deskmart.sources.schemas import FREE_TEXT_COLUMNS, TICKET_COLUMNS
from deskmart.sources.warehouse import Warehouse

UNIQUE_TABLE = "unique_tickets"

_NON_KEY_COLUMNS = sorted(set(TICKET_COLUMNS) - {"inc_number"})


def deduplicate(tickets: DataFrame) -> DataFrame:
    """Keep the most recently resolved row per incident number, with the original row count in `source_rows`.

    Ties are broken by row content, so the result is deterministic regardless of input order.
    """
    valid_tickets = tickets.filter(IS_STAGEABLE).selectExpr(*TICKET_COLUMNS)
    return max_row_per_group(
        valid_tickets, ["inc_number"], ["inc_resolved_at"], source_rows=ROWS
    )


def ticket_dedup_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the deduplicated table, with one row per incident, for incident-level counts."""
    return Warehouse(spark, output_dir).replace(
        UNIQUE_TABLE, deduplicate(read_input(spark, data_dir, "raw_tickets"))
    )


def duplicate_ticket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate incident numbers and the columns in which their rows differ.

    The report distinguishes exact duplicates, which are relatively harmless, from conflicting rows.
    """
    tickets = read_input(spark, data_dir, "raw_tickets")
    hashed = derive(tickets, **{name: fingerprint(name) for name in FREE_TEXT_COLUMNS})
    # Both paths run the same two aggregations; for non-skewed keys they share one shuffle of these wide rows.
    return transform_by_skew(
        hashed,
        ["inc_number"],
        ordinary=_find_differing_columns,
        busy=_find_differing_columns,
    )


def duplicate_inflation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's volume and SLA compliance at row level, as in the marts, and at incident level.

    An incident meets its SLA only if none of its rows in the group misses it.
    """
    incidents = aggregate(
        read_staged(spark, data_dir).filter(measures.HAS_GROUP),
        ["assignment_group", "incident_number"],
        copies=ROWS,
        met=measures.SLA_MET_COUNT,
        applicable=measures.SLA_APPLICABLE_COUNT,
    )
    return aggregate(
        incidents,
        ["assignment_group"],
        row_count="sum(copies)",
        incident_count=ROWS,
        sla_pct_by_row=percentage("sum(met)", "sum(applicable)"),
        sla_pct_by_incident=percentage(
            "count_if(applicable > 0 AND met = applicable)", "count_if(applicable > 0)"
        ),
    )


def _find_differing_columns(tickets: DataFrame) -> DataFrame:
    # A column differs if it has multiple distinct values or a mix of null and non-null values.
    checks = {
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, {ROWS})": name
        for name in _NON_KEY_COLUMNS
    }
    return aggregate(
        aggregate(tickets, TICKET_COLUMNS, copies=ROWS),
        ["inc_number"],
        row_count="sum(copies)",
        distinct_rows=ROWS,
        differing_columns=concat_matching_labels(checks),
    ).filter("row_count > 1")
