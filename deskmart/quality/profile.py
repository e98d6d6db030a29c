"""Data profiling of the unfiltered extract: null counts, value distributions and summary metrics."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from deskmart import vocabulary
from deskmart.functions.expressions import ROWS, literal
from deskmart.functions.ratios import (
    percentage,
    rounded_hours,
    rounded_mean_hours,
    total,
)
from deskmart.functions.rules import is_closed, target_hours
from deskmart.functions.times import micros_between
from deskmart.operators.combine import aggregate, union_all, with_percent_of_total
from deskmart.operators.percentiles import Distributions
from deskmart.session import materialize
from deskmart.sources.csv_files import publish_csv
from deskmart.sources.inputs import read_input, read_raw_tickets
from deskmart.sources.schemas import TIME_COLUMNS
from deskmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Summary metrics and their display labels, in output order.
_METRIC_LABELS = {
    "records": "Total Records",
    "incidents": "Unique Incidents",
    "first_date": "Date Range Start",
    "last_date": "Date Range End",
    "mean_hours": "Average Resolution Time (Hours)",
    "median_hours": "Median Resolution Time (Hours)",
    "sla_met": "SLA Targets Met (%)",
    "critical": "Critical Priority (%)",
    "high": "High Priority (%)",
    "software": "Software Category (%)",
    "hardware": "Hardware Category (%)",
    "closed": "Closed Status (%)",
    "top_group": "Top Assignment Group",
    "top_close_code": "Most Common Close Code",
}


def null_count_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for `total_rows` and each column's null count, aliased to the column name."""
    return [
        expr(f"{ROWS} AS total_rows"),
        *(expr(f"count_if({name} IS NULL) AS {name}") for name in columns),
    ]


def value_counts(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Return the row count and percentage of total for each value of a column, most frequent first."""
    counts = aggregate(df, [f"{column} AS {alias}"], ticket_count=ROWS)
    return with_percent_of_total(counts, "ticket_count", "percentage").orderBy(
        desc("ticket_count"), alias
    )


def compute_summary_metrics(raw: DataFrame) -> DataFrame:
    """Return the 14 summary metrics as (`metric`, `value`) rows; a metric with no data to measure is null."""
    durations = Distributions(
        raw, [], micros_between(*TIME_COLUMNS), **_simple_metrics()
    )
    # Re-aggregate globally so that empty input still produces a row.
    simple_aggs = {name: f"max({name})" for name in durations.figures.columns} | {
        "records": total("records")
    }
    median = durations.percentiles({"median": 0.5})
    metric_dfs = [
        aggregate(durations.figures, [], **simple_aggs),
        # The median can fall on a half microsecond, so double it to get an integer.
        aggregate(
            median, [], median_hours=rounded_hours("bigint(2 * max(median))", "2")
        ),
        _frequency_metrics(raw),
    ]
    return (
        union_all(map(_unpivot_metrics, metric_dfs))
        .repartition(1)
        .sortWithinPartitions("place")
        .drop("place")
    )


def extract_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extract's columns that contain nulls, with their null counts."""
    tickets = read_input(spark, data_dir, "raw_tickets")
    counts = materialize(tickets.agg(*null_count_aggregates(tickets.columns)))
    log.info(
        "the extract has %d rows and the columns %s",
        counts.first().total_rows,
        tickets.columns,
    )
    null_counts = counts.unpivot(
        "total_rows", tickets.columns, "column_name", "null_count"
    ).filter("null_count > 0")
    return null_counts.select("column_name", "null_count", "total_rows")


def category_breakdown_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ticket distribution by category as CSV, including misspelled categories."""
    breakdown = value_counts(
        read_raw_tickets(spark, data_dir), "inc_category", "category"
    )
    return _publish(breakdown, Warehouse(spark, output_dir), "category_breakdown")


def priority_breakdown_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ticket distribution by raw priority value as CSV."""
    breakdown = value_counts(
        read_raw_tickets(spark, data_dir), "inc_priority", "priority"
    )
    return _publish(breakdown, Warehouse(spark, output_dir), "priority_breakdown")


def profile_summary_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extract's summary metrics as CSV."""
    metrics = compute_summary_metrics(read_raw_tickets(spark, data_dir))
    return _publish(metrics, Warehouse(spark, output_dir), "profile_summary")


def _publish(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    # Materialize instead of reading the files back: Spark's CSV reader would convert empty strings to null.
    df = materialize(df)
    publish_csv(df, warehouse, name)
    return df


def _simple_metrics() -> dict[str, str]:
    def pct(condition: str, base: str = ROWS) -> str:
        return f"if({base} > 0, {percentage(f'count_if({condition})', base)}, NULL)"

    critical, high = map(literal, vocabulary.URGENT_CODES)
    return {
        "records": ROWS,
        "first_date": "date(min(inc_sys_created_on))",
        "last_date": "date(max(inc_sys_created_on))",
        "mean_hours": rounded_mean_hours(micros_between(*TIME_COLUMNS)),
        "sla_met": pct(
            f"resolution_time_hours <= {target_hours('inc_priority')}",
            base="count(resolution_time_hours)",
        ),
        "critical": pct(f"inc_priority = {critical}"),
        "high": pct(f"inc_priority = {high}"),
        "software": pct(
            f"inc_category = {literal(vocabulary.MAIN_CATEGORIES['Software'])}"
        ),
        "hardware": pct(
            f"inc_category = {literal(vocabulary.MAIN_CATEGORIES['Hardware'])}"
        ),
        "closed": pct(is_closed("inc_state")),
    }


def _frequency_metrics(raw: DataFrame) -> DataFrame:
    """Compute the frequency-based metrics in one pass. Spark's `mode` would gather all counts in a single task."""

    def most_frequent(column: str) -> str:
        return f"min(struct(-tickets, value)) FILTER (WHERE name = {literal(column)}).value"

    unpivoted = raw.unpivot(
        [], ["inc_number", "inc_assignment_group", "inc_close_code"], "name", "value"
    )
    return aggregate(
        aggregate(
            unpivoted.filter("value IS NOT NULL"), ["name", "value"], tickets=ROWS
        ),
        [],
        incidents="count_if(name = 'inc_number')",
        top_group=most_frequent("inc_assignment_group"),
        top_close_code=most_frequent("inc_close_code"),
    )


def _unpivot_metrics(figures: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into one row per metric."""
    order = list(_METRIC_LABELS)
    structs = (
        f"struct({order.index(name)}, {literal(_METRIC_LABELS[name])}, string({name}))"
        for name in figures.columns
    )
    return figures.selectExpr(
        f"inline(array({', '.join(structs)})) AS (place, metric, value)"
    )
