"""Ticket volume reports: weekly arrival patterns and daily spikes."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.functions.expressions import ROWS
from deskmart.functions.ratios import percentage, total
from deskmart.marts import measures
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive, with_global_aggregates

BASELINE_WEEKS = 8
SPIKE_DEVIATIONS = 3
SPIKE_MIN_INCIDENTS = 5


def arrival_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total arrivals, peak arrivals and SLA compliance for all 168 hours of the week."""
    keys = ["created_day_of_week", "created_hour"]
    hourly_counts = aggregate(
        read_staged(spark, data_dir),
        ["created_date", *keys],
        tickets=ROWS,
        met=measures.SLA_MET_COUNT,
        applicable=measures.SLA_APPLICABLE_COUNT,
    )
    hour_spine = (
        spark.range(0, 7 * 24, numPartitions=1)
        .selectExpr("int(div(id, 24))", "int(id % 24)")
        .toDF(*keys)
    )
    return aggregate(
        hourly_counts.unionByName(hour_spine, allowMissingColumns=True),
        keys,
        incident_count=total("tickets"),
        peak_count="coalesce(max(tickets), 0)",
        sla_compliance_pct=percentage(total("met"), total("applicable")),
    )


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a category's incident count spikes above its rolling same-weekday baseline.

    The comparison with the mean plus three standard deviations is rearranged into integer arithmetic,
    so a count exactly at the threshold is never flagged because of a rounding error.
    """
    staged = read_staged(spark, data_dir)
    weeks = BASELINE_WEEKS
    daily_counts = aggregate(
        staged,
        ["category", "created_date"],
        incident_count="count(DISTINCT incident_number)",
    )

    count = "cast(incident_count AS decimal(15,0))"
    baseline_window = (
        "OVER (PARTITION BY category, weekday(created_date) ORDER BY unix_date(created_date)"
        f" RANGE BETWEEN {7 * weeks} PRECEDING AND 1 PRECEDING)"
    )
    rolling_sums = derive(
        daily_counts,
        usual=f"coalesce(sum({count}) {baseline_window}, 0)",
        squares=f"coalesce(sum({count} * {count}) {baseline_window}, 0)",
    )
    deviations = derive(
        with_global_aggregates(
            rolling_sums, staged, first_date="date(min(created_at))"
        ),
        excess=f"{weeks} * {count} - usual",
        spread=f"{weeks} * squares - usual * usual",
    )
    return (
        deviations.filter(
            f"created_date >= first_date + {7 * weeks} AND incident_count >= {SPIKE_MIN_INCIDENTS}"
        )
        .filter(
            f"excess > 0 AND {weeks - 1} * excess * excess > {SPIKE_DEVIATIONS**2 * weeks} * spread"
        )
        .selectExpr(
            *daily_counts.columns,
            f"double(usual) / {weeks} AS baseline_mean",
            f"sqrt(double(spread) / {weeks * (weeks - 1)}) AS baseline_stddev",
        )
    )
