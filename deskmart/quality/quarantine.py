"""Quarantine rows that fail the row-level source tests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskmart import vocabulary
from deskmart.functions.expressions import concat_matching_labels
from deskmart.functions.rules import is_invalid_value
from deskmart.operators.combine import derive
from deskmart.session import run_concurrently
from deskmart.sources.inputs import read_input
from deskmart.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_tickets"
QUARANTINE_TABLE = "quarantined_tickets"

# Maps each failure condition on a raw row to its rejection reason.
_REJECTION_REASONS = {
    "inc_number IS NULL": "null_number",
    "inc_sys_created_on IS NULL": "null_created",
    is_invalid_value("inc_category", vocabulary.CATEGORIES): "bad_category",
    is_invalid_value("inc_priority", vocabulary.PRIORITY_CODES): "bad_priority",
    is_invalid_value("inc_state", vocabulary.STATES): "bad_state",
    "inc_resolved_at < inc_sys_created_on": "negative_hours",
}


def failing_ticket_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the extract into clean and quarantine tables, and return the quarantined rows.

    Every row is written unchanged to exactly one table, so rejected rows can be fixed and reloaded.
    """
    warehouse = Warehouse(spark, output_dir)
    flagged = derive(
        read_input(spark, data_dir, "raw_tickets"),
        reasons=concat_matching_labels(_REJECTION_REASONS),
    )
    tables = {
        CLEAN_TABLE: flagged.filter("reasons = ''").drop("reasons"),
        QUARANTINE_TABLE: flagged.filter("reasons != ''"),
    }
    _, quarantined = run_concurrently(
        spark, (partial(warehouse.replace, name, df) for name, df in tables.items())
    )
    return quarantined
