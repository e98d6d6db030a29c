"""Exact, linearly interpolated percentiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module uses
two passes instead. The first counts values per log-scale bucket (the `band` column) and can compute
other group aggregates at the same time. The counts identify the buckets containing the target ranks,
and the second pass sorts only those. If any is too large, they are range-partitioned across tasks.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from deskmart.functions.expressions import ROWS
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.ordering import in_spans, with_running_totals
from deskmart.operators.skew import hot_key_threshold, lookup_join
from deskmart.session import materialize

# Each bucket's width is about 6% of its distance from zero. A group therefore has at most
# 700 buckets on either side of zero, regardless of its row count.
LOG_BUCKET = "floor(signum(value) * log1p(abs(double(value))) * 16)"


class Distributions:
    """Per-group distribution of `value`, an integer expression such as a duration in microseconds.

    `figures` has one row per non-empty group, with its `keys` and the named `measures`.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], value: str, /, **measures: str
    ):
        self._keys = list(keys)
        self._band = [*keys, "band"]
        self._values = bucketed = derive(rows, value=value).selectExpr(
            "*", f"{LOG_BUCKET} AS band"
        )
        if measures:
            # Also count every row under the null bucket, which holds the group-level aggregates.
            bucketed = derive(
                bucketed,
                band="explode(if(band IS NULL, array(band), array(band, NULL)))",
            )
        bucket_stats = aggregate(bucketed, self._band, size="count(value)", **measures)
        bucket_stats = materialize(bucket_stats) if measures else bucket_stats
        self.figures = bucket_stats.filter("band IS NULL").select(*keys, *measures)
        # Prevent predicate pushdown: a plain filter on `band` would be pushed down and compute each value twice.
        self._bands = bucket_stats.filter("if(band IS NULL, 0, size) > 0").select(
            *self._band, "size"
        )

    def percentiles(self, fractions: Mapping[str, float]) -> DataFrame:
        """Return one row per group with non-null values: the keys and one double per entry of `fractions`."""
        positions = {
            name: f"((group_size - 1) * {fraction}D)"
            for name, fraction in fractions.items()
        }
        target_buckets = materialize(self._bands_at(positions.values()))
        values = self._values.select(*self._band, "value")
        candidates = aggregate(
            lookup_join(values, target_buckets, self._band),
            [*target_buckets.columns, "value"],
            size=ROWS,
        )
        if not target_buckets.filter(
            f"band_size > {hot_key_threshold(target_buckets)}"
        ).isEmpty():
            candidates = in_spans(candidates, self._band, ["value"])
        cumulative_counts = with_running_totals(
            candidates, self._band, ["value"], so_far="size"
        )
        ranked = derive(cumulative_counts, first_rank="first_rank + so_far - size")
        return aggregate(
            ranked,
            self._keys,
            **{name: _interpolate(pos) for name, pos in positions.items()},
        )

    def _bands_at(self, positions: Iterable[str]) -> DataFrame:
        partition_clause = f"PARTITION BY {', '.join(self._keys)}" if self._keys else ""
        ranked_buckets = derive(
            self._bands,
            first_rank=f"sum(size) OVER ({partition_clause} ORDER BY band ROWS UNBOUNDED PRECEDING) - size",
            group_size=f"sum(size) OVER ({partition_clause})",
        )
        has_target_rank = " OR ".join(
            _contains_rank(f"{round_fn}({pos})")
            for pos in positions
            for round_fn in ("floor", "ceil")
        )
        return ranked_buckets.filter(has_target_rank).withColumnRenamed(
            "size", "band_size"
        )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute `Distributions.percentiles` without any additional aggregates."""
    return Distributions(rows, keys, value).percentiles(fractions)


def _contains_rank(rank: str) -> str:
    return f"(first_rank <= {rank} AND {rank} < first_rank + size)"


def _interpolate(position: str) -> str:
    lower, upper = (
        f"max(if({_contains_rank(rank)}, value, NULL))"
        for rank in (f"floor({position})", f"ceil({position})")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"
