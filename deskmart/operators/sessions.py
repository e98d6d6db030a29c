"""Sessionization: group each key's rows into sessions based on the time gap between consecutive rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskmart.functions.expressions import struct_of
from deskmart.functions.times import clock_micros, micros_between, time_bucket
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.skew import transform_by_skew, lookup_join
from deskmart.session import materialize


def with_session_start(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_micros: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate and sessionize `df`, drop single-row sessions, and add each session's first row as `opener`.

    `opener` is a struct of `time_col`, which must not be null, and `columns`. Consecutive rows in a
    session are at most `max_gap_micros` apart.
    """
    row_struct = struct_of(time_col, *columns)

    def merge_intervals(intervals: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Group intervals into sessions, given each one's `_first` row, `_last` timestamp and row count `_size`."""
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
        start_time = f"_first.{time_col}"
        with_adjacent = derive(
            intervals,
            _before=f"lag(_last) OVER ({window_spec})",
            _after=f"lead({start_time}) OVER ({window_spec})",
        )
        is_near_previous = (
            f"{micros_between('_before', start_time)} <= {max_gap_micros}"
        )
        is_near_next = f"{micros_between('_last', '_after')} <= {max_gap_micros}"
        session_start = f"last(if({is_near_previous}, NULL, _first), true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        return derive(
            with_adjacent.filter(f"_size > 1 OR {is_near_previous} OR {is_near_next}"),
            opener=session_start,
        )

    def sessionize_by_row(regular_df: DataFrame) -> DataFrame:
        intervals = derive(
            regular_df.distinct(), _first=row_struct, _last=time_col, _size="1"
        )
        return merge_intervals(intervals, [time_col, *columns]).select(
            *df.columns, "opener"
        )

    def sessionize_by_bucket(hot_df: DataFrame) -> DataFrame:
        """Sort time buckets instead of rows, since rows in a bucket of width `max_gap_micros` always share a session."""
        bucket_keys = [*keys, "_slot"]
        bucketed = materialize(
            derive(
                hot_df.distinct(),
                _slot=time_bucket(clock_micros(time_col), max_gap_micros),
            )
        )
        buckets = aggregate(
            bucketed,
            bucket_keys,
            _first=f"min({row_struct})",
            _last=f"max({time_col})",
            _size="count(*)",
        )
        session_starts = materialize(
            merge_intervals(buckets, ["_slot"]).select(*bucket_keys, "opener")
        )
        return lookup_join(bucketed, session_starts, bucket_keys).drop("_slot")

    return transform_by_skew(df, keys, sessionize_by_row, sessionize_by_bucket)
