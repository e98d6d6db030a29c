"""Histograms of integer values. Bins are assigned with integer arithmetic to avoid rounding errors at bin edges."""

from pyspark.sql import DataFrame

from deskmart.operators.combine import aggregate


def equal_width_histogram(df: DataFrame, value_expr: str, num_bins: int) -> DataFrame:
    """Return `bin` (1-based), `low`, `high` and `size` for every bin between the minimum and maximum value.

    Bins include their lower edge, and the last bin also includes the maximum. Returns a single bin
    if all values are equal, and no bins if there are no non-null values.
    """
    values = df.selectExpr(f"{value_expr} AS value").filter("value IS NOT NULL")
    [(min_value, value_range)] = values.selectExpr(
        "min(value)", "max(value) - min(value)"
    ).collect()
    if min_value is None:
        min_value, value_range, num_bins = 0, 0, 0
    elif value_range == 0:
        num_bins = 1

    bin_index = f"least(div(cast(value - ({min_value}) AS decimal(19,0)) * {num_bins}, {max(value_range, 1)}), {num_bins - 1})"
    all_bins = df.sparkSession.range(0, num_bins, numPartitions=1).selectExpr(
        "id", "0 AS size"
    )
    return aggregate(
        all_bins.union(values.selectExpr(bin_index, "1")), ["id"], size="sum(size)"
    ).selectExpr(
        "int(id + 1) AS bin",
        f"{min_value} + id * {value_range}D / {max(num_bins, 1)} AS low",
        f"{min_value} + (id + 1) * {value_range}D / {max(num_bins, 1)} AS high",
        "size",
    )
