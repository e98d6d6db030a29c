"""Skew-tolerant lag/lead, running totals and row numbers within a key.

A plain window sorts all rows of a key in one task. `in_spans` range-partitions the rows into
contiguous, evenly sized spans. On such input, the operators process the spans in parallel and
combine them using only one or two rows per span. On any other input, they use plain windows.

`order_by` must have no ties within a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from deskmart.operators.combine import aggregate, derive, null_safe_join
from deskmart.session import materialize

SPAN = "_span"

Order = Sequence[Column | str]


def in_spans(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition by `keys` and `order_by`, and add the partition ID as `SPAN` (non-decreasing in that order).

    Range partitioning gives evenly sized spans even when many rows share a timestamp or score. Its
    boundaries can change on recomputation, so the result is materialized for all consumers to share.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(SPAN, spark_partition_id())
    )


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next`: structs of the adjacent rows' `columns`, or null if the key has no such row."""
    payload = struct(*columns)
    local_window = Window.partitionBy(*_partition_columns(rows, keys)).orderBy(
        *order_by
    )
    local_df = rows.withColumns(
        {
            "previous": lag(payload).over(local_window),
            "next": lead(payload).over(local_window),
        }
    )
    if SPAN not in rows.columns:
        return local_df

    # The first and last rows of a key's spans share one window partition; interior rows stay partitioned by span.
    boundary_partition = expr(f"if(previous IS NULL OR next IS NULL, NULL, {SPAN})")
    boundary_window = Window.partitionBy(*keys, boundary_partition).orderBy(*order_by)
    return local_df.withColumns(
        {
            "previous": coalesce("previous", lag(payload).over(boundary_window)),
            "next": coalesce("next", lead(payload).over(boundary_window)),
        }
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Order, /, **amounts: str
) -> DataFrame:
    """Add a running total, including the current row, for each named expression in `amounts`."""
    partition_cols = _partition_columns(rows, keys)
    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_df = rows.withColumns(
        {
            name: expr(f"sum({amount})").over(local_window)
            for name, amount in amounts.items()
        }
    )
    if SPAN not in rows.columns:
        return local_df

    offset_cols = {name: f"_carried_{name}" for name in amounts}
    span_totals = aggregate(
        rows,
        partition_cols,
        **{offset_cols[name]: f"sum({amount})" for name, amount in amounts.items()},
    )
    preceding_spans = (
        Window.partitionBy(*keys)
        .orderBy(SPAN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = span_totals.withColumns(
        {name: F.sum(name).over(preceding_spans) for name in offset_cols.values()}
    )
    # Only a key that starts in an earlier span has an offset, so at most one row per span is broadcast.
    offsets = broadcast(offsets.dropna(how="all", subset=list(offset_cols.values())))
    totals = {name: f"{name} + coalesce({offset_cols[name]}, 0)" for name in amounts}
    return derive(
        null_safe_join(local_df, offsets, partition_cols, "left"), **totals
    ).drop(*offset_cols.values())


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str = "position",
    /,
    **amounts: str,
) -> DataFrame:
    """Add a 1-based row number within each key, sorted by `order_by`, and running totals of `amounts`."""
    return with_running_totals(
        in_spans(rows, keys, order_by), keys, order_by, **{output_col: "1"}, **amounts
    ).drop(SPAN)


def with_ranks(rows: DataFrame, key: str, scores: Mapping[str, str]) -> DataFrame:
    """Add a 1-based global rank for each score: ascending, nulls last, ties broken by the unique `key`.

    The scores must have the same type, because all rankings share a single sort.
    """
    rows = materialize(rows)
    unpivoted = derive(rows, **scores).unpivot(key, list(scores), "ranking", "score")
    ranked = with_row_number(unpivoted, ["ranking"], [asc_nulls_last("score"), key])
    rank_exprs = {
        name: f"max(if(ranking = '{name}', position, NULL))" for name in scores
    }
    return rows.join(aggregate(ranked, [key], **rank_exprs), key)


def _partition_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [*keys, SPAN] if SPAN in rows.columns else list(keys)
