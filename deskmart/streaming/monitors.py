"""Daily KPIs and data quality metrics, updated incrementally as rows arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deskmart.functions.expressions import ROWS, is_in
from deskmart.functions.rules import check_status, is_outlier, is_invalid_value
from deskmart.marts.daily_kpis import daily_figures
from deskmart.marts.staging import IS_STAGEABLE, stage_tickets
from deskmart.operators.combine import aggregate, derive, empty_frame
from deskmart.session import materialize
from deskmart.sources.inputs import stream_input, with_resolution_hours
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.runner import run_available_batches
from deskmart.vocabulary import STATES

LIVE_KPI_TABLE = "live_daily_kpis"
EXTRACT_CHECKS_TABLE = "extract_checks"

_SEEN_LOG = "seen_changes"

_LIVE_KPIS = (
    "total_incidents",
    "incidents_closed",
    "incidents_open",
    "avg_resolution_time_hours",
    "fcr_count",
    "sla_compliance_pct",
)

# Data quality checks. Late changes are counted, but only error checks trigger a warning.
_ERROR_CHECKS = {
    "missing_keys": f"NOT is_deleted AND NOT {IS_STAGEABLE}",
    "bad_states": f"NOT is_deleted AND {is_invalid_value('inc_state', STATES)}",
    "resolution_outliers": f"NOT is_deleted AND {is_outlier('resolution_time_hours')}",
}
_ALL_CHECKS = {
    "late_changes": "datediff(extract_date, updated_at) > 1",
    **_ERROR_CHECKS,
}

log = logging.getLogger(__name__)


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily volume, resolution time and SLA compliance KPIs between rebuilds of the daily mart.

    Spark keeps the running aggregates in streaming state, one row per date, and emits only the
    dates updated by each micro-batch.
    """
    warehouse = Warehouse(spark, output_dir)
    table = MonthlyTable(warehouse, LIVE_KPI_TABLE, filed_by="created_date")
    tickets = with_resolution_hours(
        stream_input(spark, data_dir, "raw_tickets", files_per_batch)
    )
    daily_kpis = daily_figures(stage_tickets(tickets), *_LIVE_KPIS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        updates = materialize(batch_df.hint("rebalance"))
        table.upsert(updates, updates.select("created_date"))

    table.create_if_absent(daily_kpis.schema)
    run_available_batches(daily_kpis, warehouse, LIVE_KPI_TABLE, write_batch, "update")
    return table.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run quality checks on incoming changes and store results per daily extract; failures only log warnings.

    Each micro-batch logs its change IDs, and only the affected extracts are re-aggregated.
    """
    warehouse = Warehouse(spark, output_dir)
    table = MonthlyTable(warehouse, EXTRACT_CHECKS_TABLE, filed_by="extract_date")
    changes = with_resolution_hours(
        stream_input(spark, data_dir, "ticket_changes", files_per_batch)
    )
    check_results = derive(changes, **_ALL_CHECKS).select(
        "extract_date", "change_id", *_ALL_CHECKS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_bitmaps = warehouse.append(
            _SEEN_LOG, _build_seen_bitmaps(batch_df), batch_id
        )
        dates = [
            date for (date,) in new_bitmaps.select("extract_date").distinct().collect()
        ]
        summary = materialize(
            _summarize_extract_checks(
                warehouse.read(_SEEN_LOG).filter(is_in("extract_date", dates))
            )
        )
        table.upsert(summary, summary.select("extract_date"))
        [(warning_count, latest_date)] = (
            summary.filter("status = 'warn'")
            .selectExpr(ROWS, "string(max(extract_date))")
            .collect()
        )
        if warning_count:
            log.warning(
                "%d extracts hold faulty changes, most recently that of %s",
                warning_count,
                latest_date,
            )

    empty_bitmaps = _build_seen_bitmaps(empty_frame(spark, check_results.schema))
    warehouse.create_log_if_absent(_SEEN_LOG, empty_bitmaps.schema, ["extract_date"])
    table.create_if_absent(_summarize_extract_checks(empty_bitmaps).schema)
    run_available_batches(check_results, warehouse, EXTRACT_CHECKS_TABLE, write_batch)
    return table.read()


def _build_seen_bitmaps(check_results: DataFrame) -> DataFrame:
    """Encode seen change IDs and their check results as bitmaps, with 64 consecutive IDs per row.

    Setting a bit is idempotent, so redelivered changes count once. Unlike `dropDuplicates`, this
    deduplicates before the shuffle and needs no state that grows with every change.
    """
    return aggregate(
        derive(check_results, own_bit="shiftleft(1L, int(change_id & 63))"),
        ["extract_date", "shiftright(change_id, 6) AS id_block"],
        delivered=ROWS,
        seen="bit_or(own_bit)",
        **{name: f"bit_or(if({name}, own_bit, 0))" for name in _ALL_CHECKS},
    )


def _summarize_extract_checks(seen_bitmaps: DataFrame) -> DataFrame:
    bitmap_aggs = {name: f"bit_or({name})" for name in ("seen", *_ALL_CHECKS)}
    counts = aggregate(
        aggregate(
            seen_bitmaps,
            ["extract_date", "id_block"],
            delivered="sum(delivered)",
            **bitmap_aggs,
        ),
        ["extract_date"],
        delivered_rows="sum(delivered)",
        resent_rows="sum(delivered - bit_count(seen))",
        **{name: f"sum(bit_count({name}))" for name in _ALL_CHECKS},
    )
    return derive(counts, status=check_status(" + ".join(_ERROR_CHECKS), "warn"))
