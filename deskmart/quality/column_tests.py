"""Column-level data quality tests, and a runner that counts failures per test."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from deskmart.functions.expressions import ROWS
from deskmart.functions.rules import check_status
from deskmart.functions.text import fingerprint
from deskmart.operators.combine import aggregate, derive, union_all


class ColumnTest(NamedTuple):
    """A test on one column. `fails` is a predicate that matches failing rows, or None for a uniqueness test."""

    column: str
    name: str
    fails: Callable[[Column], Column] | None


def not_null(column: str) -> ColumnTest:
    """Build a test that fails for each null. Empty strings pass."""
    return ColumnTest(column, "not_null", isnull)


def unique(column: str) -> ColumnTest:
    """Build a test that fails once per duplicated value. Nulls pass."""
    return ColumnTest(column, "unique", None)


def accepted_values(column: str, accepted: Sequence[str]) -> ColumnTest:
    """Build a test that fails for each row whose value is not in `accepted`. Nulls pass."""
    return ColumnTest(
        column,
        "accepted_values",
        lambda value: isnotnull(value) & ~value.isin(*accepted),
    )


def in_range(
    column: str, min_value: float, max_value: float | None = None
) -> ColumnTest:
    """Build a test that fails for each row with a value below `min_value` or above `max_value`. Nulls pass."""
    range_expr = (
        f"{column} >= {min_value}"
        if max_value is None
        else f"{column} BETWEEN {min_value} AND {max_value}"
    )
    return expression_is_true(column, range_expr)._replace(name="range")


def expression_is_true(
    column: str, expression: str, condition: str = "true"
) -> ColumnTest:
    """Build a test that fails for each row where the SQL `condition` is true and the SQL `expression` is false."""
    return ColumnTest(
        column,
        "expression_is_true",
        lambda _: expr(f"({condition}) AND NOT ({expression})"),
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return one row per duplicated `value` in a column, treating all nulls as one value."""
    value_expr = (
        fingerprint(column) if dict(rows.dtypes)[column] == "string" else column
    )
    return aggregate(rows, [f"{value_expr} AS value"], copies=ROWS).filter("copies > 1")


def run_tests(
    rows: DataFrame, tests: Sequence[ColumnTest], /, **repeats: DataFrame
) -> DataFrame:
    """Run `tests` and return one row per test: `column_name`, `test_name`, `failures`, `status`."""
    return derive(
        count_failures(rows, tests, **repeats).drop("test_no"),
        status=check_status("failures", "fail"),
    )


def count_failures(
    rows: DataFrame, tests: Sequence[ColumnTest], /, **repeats: DataFrame
) -> DataFrame:
    """Return one row per test: `test_no` (0-based), `column_name`, `test_name` and `failures`.

    All row-level tests share a single scan of `rows`. `repeats` optionally maps column names to
    precomputed `find_duplicate_values` results, which saves one shuffle per column.
    """
    row_test_exprs, result_dfs = [], []
    for test_no, test in enumerate(tests):
        label_cols = map(lit, (test_no, test.column, test.name))
        if test.fails:
            row_test_exprs.append(
                struct(*label_cols, count_if(test.fails(rows[test.column])))
            )
        else:
            duplicates = (
                repeats[test.column]
                if test.column in repeats
                else find_duplicate_values(rows, test.column)
            )
            result_dfs.append(
                duplicates.agg(array(struct(*label_cols, count("value"))))
            )
    if row_test_exprs:
        result_dfs.append(rows.agg(array(*row_test_exprs)))
    results = union_all(df.toDF("outcomes") for df in result_dfs)
    return results.selectExpr(
        "inline(outcomes) AS (test_no, column_name, test_name, failures)"
    )
