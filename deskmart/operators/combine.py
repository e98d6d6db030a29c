"""Helpers for transforming DataFrames with SQL expressions and for combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmart.functions.expressions import struct_of
from deskmart.functions.ratios import percentage


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions. Each may reference the columns added before it."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute the named aggregates. Always returns one row if `keys` is empty."""
    aliased = (F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items())
    return rows.groupBy(*map(F.expr, keys)).agg(*aliased)


def constant_rows(spark: SparkSession, *columns: str) -> DataFrame:
    """Return one row of constants, or several if an expression explodes an array."""
    return spark.range(0, 1, numPartitions=1).selectExpr(*columns)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    nulls = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return constant_rows(spark, *nulls).limit(0)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in `groupBy`."""
    right_keys = {key: f"_partner_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def max_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Return each group's maximum row by `order_by`, breaking ties on the other columns. Nulls sort lowest.

    Uses an aggregation instead of a window, so each task emits only one candidate per group. Any
    `agg_exprs` are computed per group and appended to the row.
    """
    tiebreakers = [name for name in rows.columns if name not in {*keys, *order_by}]
    max_rows = aggregate(
        rows, keys, _row=f"max({struct_of(*order_by, *tiebreakers)})", **agg_exprs
    )
    return max_rows.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns), *agg_exprs
    )


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, /, **agg_exprs: str
) -> DataFrame:
    """Add the named aggregates, computed over all of `source`, to every row."""
    return rows.withColumns(
        {name: source.selectExpr(expr).scalar() for name, expr in agg_exprs.items()}
    )


def with_percent_of_total(
    counts: DataFrame, count_column: str, output_column: str
) -> DataFrame:
    """Add each row's percentage of the column total, avoiding a single-partition window."""
    with_total = with_global_aggregates(counts, counts, _total=f"sum({count_column})")
    return with_total.selectExpr(
        *counts.columns, f"{percentage(count_column, '_total')} AS {output_column}"
    )


def cross_join_totals(totals: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of all `totals` into one row. Each input must have at most one row."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), totals)
    return aggregate(unioned, [], **{name: f"max({name})" for name in unioned.columns})


def move_columns_after(rows: DataFrame, /, **columns_after: Iterable[str]) -> DataFrame:
    """Move each list of columns directly after the column named by its keyword."""
    moved = {name for names in columns_after.values() for name in names}
    anchors = [name for name in rows.columns if name not in moved]
    return rows.selectExpr(
        *(
            name
            for anchor in anchors
            for name in (anchor, *columns_after.get(anchor, ()))
        )
    )
