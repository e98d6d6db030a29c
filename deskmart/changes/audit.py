"""Audit the effect of each daily extract on the ticket table."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.changes.timeline import HAS_NUMBER, NUMBER, VERSION
from deskmart.functions.expressions import ROWS, case_when, literal, struct_of
from deskmart.functions.ratios import total
from deskmart.operators.combine import aggregate, derive
from deskmart.sources.inputs import read_changes, read_input

CHANGE_TYPES = ("inserted", "updated", "deleted", "outdated")


def daily_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, deleted and outdated (already superseded) tickets in each extract.

    The full extract is included with a null date and version, so it sorts before the daily extracts.
    Changes are pre-aggregated, so the window processes only one row per ticket and extract.
    """
    changes = read_changes(spark, data_dir).select(
        NUMBER, "extract_date", *VERSION, "is_deleted"
    )
    full_extract = read_input(spark, data_dir, "raw_tickets").selectExpr(
        NUMBER, "false AS is_deleted"
    )
    latest_per_extract = aggregate(
        changes.unionByName(full_extract, allowMissingColumns=True),
        [NUMBER, "extract_date"],
        offered=f"max({struct_of(*VERSION, 'is_deleted')})",
        delivered=ROWS,
    )
    window = f"OVER (PARTITION BY {NUMBER} ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    change_type = case_when(
        {
            "held > offered": "outdated",
            "offered.is_deleted": "deleted",
            "NOT held.is_deleted": "updated",
        },
        "inserted",
    )
    classified = derive(
        derive(latest_per_extract, held=f"max(offered) {window}"),
        effect=f"if({HAS_NUMBER}, {change_type}, NULL)",
    )
    return aggregate(
        classified.filter("extract_date IS NOT NULL"),
        ["extract_date"],
        delivered_rows="sum(delivered)",
        unnumbered_rows=total("delivered", where=f"NOT {HAS_NUMBER}"),
        **{
            f"{name}_tickets": f"count_if(effect = {literal(name)})"
            for name in CHANGE_TYPES
        },
    )
