"""Distinguish formatting variants of accepted values from unknown values."""

from pyspark.sql import DataFrame, SparkSession

from deskmart import vocabulary
from deskmart.functions.expressions import ROWS, case_when, literal, is_in
from deskmart.operators.combine import aggregate, derive
from deskmart.sources.inputs import read_input

_ACCEPTED_VALUES = {
    "inc_category": vocabulary.CATEGORIES,
    "inc_priority": vocabulary.PRIORITY_CODES,
    "inc_state": vocabulary.STATES,
}
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"


def unaccepted_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail an accepted-values test, with a suggested correction where one exists.

    The marts use exact matching, so 'closed' or 'Closed ' is silently excluded from the metrics. A value
    gets a `repair` if it matches an accepted value, ignoring case and non-alphanumeric characters.
    """
    pairs = (
        f"{literal(name)}, if({is_in(name, accepted)}, NULL, {name})"
        for name, accepted in _ACCEPTED_VALUES.items()
    )
    invalid_values = read_input(spark, data_dir, "raw_tickets").selectExpr(
        f"stack({len(_ACCEPTED_VALUES)}, {', '.join(pairs)}) AS (column_name, found)"
    )
    corrections = {
        f"column_name = {literal(name)} AND bare = {_normalize(literal(value))}": value
        for name, accepted in _ACCEPTED_VALUES.items()
        for value in accepted
    }
    counts = aggregate(
        invalid_values.filter("found IS NOT NULL"),
        ["column_name", "found"],
        row_count=ROWS,
    )
    return derive(counts, bare=_normalize("found"), repair=case_when(corrections)).drop(
        "bare"
    )


def _normalize(expr: str) -> str:
    return f"lower(regexp_replace({expr}, {literal(_NON_ALPHANUMERIC_PATTERN)}, ''))"
