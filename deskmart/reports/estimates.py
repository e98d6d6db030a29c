"""Sketch-based approximate aggregations: single pass, bounded memory per group and known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.functions.expressions import ROWS, array_of, literal
from deskmart.marts.measures import HAS_GROUP, IS_CLOSED
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive
from deskmart.sources.warehouse import Warehouse

SKETCH_TABLE = "daily_distinct_sketches"

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2^14 registers take at most 8 KB and have a standard error of 0.8%.
_HLL_PRECISION = 14

# Tracking 10,000 values bounds each count's error at 0.03% of all rows. Values with a frequency of at
# least 0.5% always pass the threshold, those below 0.4% never do, and at most 250 can pass.
MIN_FREQUENT_SHARE = 0.0045
_MAX_TRACKED_VALUES = 10_000
_TOP_K = 250
_DIMENSIONS = {"item": "configuration_item", "caller": "caller_id"}

# Each input task builds a sketch. Pre-merge them into this many buckets so that no single task merges them all.
_SKETCH_BUCKETS = 512


def build_daily_sketches(staged: DataFrame) -> DataFrame:
    """Build one row of HLL sketches per date, mergeable into distinct incident and caller counts for any period."""
    return aggregate(
        staged,
        ["created_date"],
        row_count=ROWS,
        incidents=_sketch("incident_number"),
        callers=_sketch("caller_id"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, monthly and overall distinct count estimates."""
    periods = "stack(3, 'day', created_date, 'month', trunc(created_date, 'month'), 'all', NULL)"
    return aggregate(
        sketches.selectExpr("*", f"{periods} AS (period, period_start)"),
        ["period", "period_start"],
        row_count="sum(row_count)",
        approx_incidents="hll_sketch_estimate(hll_union_agg(incidents))",
        approx_callers="hll_sketch_estimate(hll_union_agg(callers))",
    )


def approx_distinct_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches, then estimate distinct incidents and callers from the sketches alone."""
    sketches = Warehouse(spark, output_dir).replace(
        SKETCH_TABLE, build_daily_sketches(read_staged(spark, data_dir))
    )
    return estimate_distinct_counts(sketches)


def approx_group_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's median and tail resolution times without shuffling its tickets."""
    closed = read_staged(spark, data_dir).filter(
        f"{HAS_GROUP} AND {IS_CLOSED} AND resolved_at IS NOT NULL"
    )
    estimates = f"percentile_approx(resolution_time_hours, {array_of(QUANTILES.values())}, {_QUANTILE_ACCURACY})"
    quantiles = {name: f"{estimates}[{index}]" for index, name in enumerate(QUANTILES)}
    return aggregate(closed, ["assignment_group"], closed_count=ROWS, **quantiles)


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent configuration items and callers using top-k sketches instead of per-value counts."""
    pairs = ", ".join(
        f"{literal(dimension)}, {column}" for dimension, column in _DIMENSIONS.items()
    )
    values = read_staged(spark, data_dir).selectExpr(
        f"stack({len(_DIMENSIONS)}, {pairs}) AS (dimension, value)"
    )
    partial_sketches = aggregate(
        derive(
            values.filter("value IS NOT NULL"),
            pile=f"spark_partition_id() % {_SKETCH_BUCKETS}",
        ),
        ["dimension", "pile"],
        sketch=f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})",
        tickets=ROWS,
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}), {_TOP_K})"
    return (
        aggregate(
            partial_sketches, ["dimension"], leaders=top_k, total_rows="sum(tickets)"
        )
        .selectExpr(
            "dimension", "inline(leaders) AS (value, approx_rows)", "total_rows"
        )
        .filter(f"approx_rows >= {MIN_FREQUENT_SHARE} * total_rows")
    )


def _sketch(column: str) -> str:
    # Hash values first, because the HLL sketch ignores empty strings.
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_PRECISION})"
