"""Builders for SQL literals and conditional expressions.

Only numbers, dates, timestamps and the library's own string constants are interpolated into SQL.
Strings from callers or from the data go through the Column API instead.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, datetime

ROWS = "count(*)"

Constant = str | int | float | date | datetime | None


def literal(value: Constant) -> str:
    """Format a value as a SQL literal. Datetimes become `TIMESTAMP_NTZ`, which has no time zone."""
    match value:
        case None:
            return "NULL"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def array_of(values: Iterable[Constant]) -> str:
    """Build an array of literals."""
    return f"array({', '.join(map(literal, values))})"


def struct_of(*fields: str) -> str:
    """Build a struct, which compares and sorts field by field with nulls first."""
    return f"struct({', '.join(fields)})"


def is_in(value: str, choices: Collection[Constant]) -> str:
    """Build an IN predicate for `value`; always false if `choices` is empty."""
    return f"({value} IN ({', '.join(map(literal, choices))}))" if choices else "false"


def case_when(cases: Mapping[str, Constant], default: Constant = None) -> str:
    """Build a CASE expression that returns the value of the first matching condition, or `default`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for condition, result in cases.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def concat_matching_labels(cases: Mapping[str, str]) -> str:
    """Join the labels of all matching conditions with commas; an empty string if none match."""
    labels = (
        f"if({condition}, {literal(label)}, NULL)" for condition, label in cases.items()
    )
    return f"concat_ws(',', {', '.join(labels)})"


def bucket_label(
    value: str, buckets: Sequence[tuple[int | None, str]], default: str | None = None
) -> str:
    """Return the label of the first bucket with an upper bound >= `value`; `default` if null or unmatched."""
    cases = {
        f"{value} IS NOT NULL" if bound is None else f"{value} <= {bound}": label
        for bound, label in buckets
    }
    return case_when(cases, default)
