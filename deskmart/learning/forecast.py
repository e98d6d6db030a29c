"""Forecast daily ticket volume by category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskmart.defaults import FORECAST_FROM
from deskmart.functions.expressions import ROWS, literal
from deskmart.learning.incidents import Evaluation, log_evaluation
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive, null_safe_join
from deskmart.session import materialize
from deskmart.sources.warehouse import Warehouse

MODEL = "daily_volume_forecast"
HISTORY_DAYS = 8 * 7
BASELINE_DAYS = 4 * 7


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = FORECAST_FROM,
    days: int = 31,
) -> DataFrame:
    """Return forecast and actual daily ticket counts per category from `start`, for staff planning.

    The forecast is the typical total volume for the weekday times the category's typical share of it.
    Both are medians over the preceding eight weeks, making them robust to outages and holidays.
    """
    daily_counts = materialize(
        _tickets_per_day(read_staged(spark, data_dir), start, days)
    )
    history = daily_counts.filter("days_ahead < 0")
    horizon = daily_counts.filter("days_ahead >= 0")

    daily_totals = aggregate(history, ["days_ahead", "weekday"], tickets="sum(tickets)")
    weekday_medians = aggregate(
        daily_totals, ["weekday"], usual_volume="median(tickets)"
    )
    category_stats = aggregate(
        history.join(weekday_medians, "weekday"),
        ["category"],
        usual_share="median(try_divide(tickets, usual_volume))",
        recent_mean=f"avg(if(days_ahead >= -{BASELINE_DAYS}, tickets, NULL))",
    )
    forecast = materialize(
        null_safe_join(
            horizon.join(weekday_medians, "weekday"), category_stats, ["category"]
        ).selectExpr(
            "category",
            f"{literal(start)} + days_ahead AS forecast_date",
            "coalesce(usual_share * usual_volume, 0) AS forecast_incidents",
            "tickets AS actual_incidents",
            "recent_mean",
        )
    )
    error_exprs = (
        f"sum(abs({column} - actual_incidents))"
        for column in ("forecast_incidents", "recent_mean")
    )
    metrics = forecast.selectExpr(ROWS, *error_exprs).first()
    log_evaluation(
        Warehouse(spark, output_dir),
        MODEL,
        Evaluation("summed absolute error", *metrics),
    )
    return forecast.drop("recent_mean")


def _tickets_per_day(staged: DataFrame, start: date, days: int) -> DataFrame:
    """Return zero-filled daily counts over the history and horizon for each category seen before `start`."""
    counts = aggregate(
        staged,
        ["category", f"datediff(created_date, {literal(start)}) AS days_ahead"],
        tickets=ROWS,
    )
    # The collected list is bounded: at most one entry per day of the history and horizon.
    entries = f"collect_list(if(days_ahead BETWEEN -{HISTORY_DAYS} AND {days - 1}, struct(days_ahead, tickets), NULL))"
    categories = aggregate(
        counts,
        ["category"],
        first_seen="min(days_ahead)",
        counts=f"map_from_entries({entries})",
    )
    date_spine = derive(
        categories.filter("first_seen < 0"),
        days_ahead=f"explode(sequence(-{HISTORY_DAYS}, {days - 1}))",
    )
    return date_spine.selectExpr(
        "category",
        "days_ahead",
        "pmod(days_ahead, 7) AS weekday",
        "coalesce(try_element_at(counts, days_ahead), 0) AS tickets",
    )
