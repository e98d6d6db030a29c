"""Point-in-time snapshots of group metrics after each daily extract, without a rebuild per day.

Each ticket version is valid for one range of extract dates. It is added to its group's totals at
the start of that range and subtracted at the end, so running totals produce all snapshots in a
single pass over the tickets. Each window partition holds at most one row per date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from deskmart.changes.timeline import HAS_NUMBER, NUMBER, VERSION
from deskmart.dashboard.filters import ALL_DATES, TimeRange
from deskmart.functions.expressions import ROWS, array_of, literal, struct_of
from deskmart.functions.ratios import MEAN_DECIMAL_TYPE, percentage, total_micros
from deskmart.functions.times import to_hours
from deskmart.marts import measures
from deskmart.marts.group_performance import PERFORMANCE_TIER
from deskmart.marts.staging import stage_tickets
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.ordering import with_row_number, with_running_totals
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize
from deskmart.sources.inputs import read_changes, read_input, with_resolution_hours
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.schemas import TIME_COLUMNS
from deskmart.sources.warehouse import Warehouse

SNAPSHOTS_TABLE = "group_snapshots"

_GROUP = "assignment_group"
_DATE = "snapshot_date"
_FIELDS = ("inc_priority", "inc_state", "inc_assignment_group", *TIME_COLUMNS)

# Ages are whole days, truncated toward zero. After the creation date, age counts from the midnight following creation.
_AGE_ORIGIN = "unix_date(created_date) + int(known_from > created_date AND created_at > to_timestamp_ntz(created_date))"

_TOTALS = {
    "tickets": ROWS,
    "closed": measures.CLOSED_COUNT,
    "pending": measures.OPEN_COUNT,
    "timed": f"count({measures.CLOSED_DURATION})",
    "micros": total_micros(measures.CLOSED_DURATION),
    "met": measures.SLA_MET_COUNT,
    "applicable": measures.SLA_APPLICABLE_COUNT,
    "first_contact": measures.CLOSED_AT_FIRST_CONTACT_COUNT,
    "age_origins": f"sum(if({measures.IS_OPEN}, {_AGE_ORIGIN}, 0))",
}


def group_snapshots(
    tickets: DataFrame, changes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute the group mart metrics as of midnight on each of `dates`, using the extracts up to that date."""
    totals = _aggregate_by_date(dates, _staged_periods(tickets, changes, dates)).filter(
        "tickets > 0"
    )
    metrics = derive(
        totals,
        mean_micros=f"cast(try_divide(cast(micros AS {MEAN_DECIMAL_TYPE}), timed) AS {MEAN_DECIMAL_TYPE})",
        sla_compliance_pct=percentage("met", "applicable"),
        fcr_rate_pct=percentage("first_contact", "closed"),
    )
    ranked = with_row_number(
        materialize(metrics), [_DATE], [desc("sla_compliance_pct"), _GROUP], "sla_rank"
    )
    return ranked.filter(measures.meets_min_group_size("tickets")).selectExpr(
        _DATE,
        _GROUP,
        "tickets AS total_assigned_incidents",
        "closed AS incidents_resolved",
        "pending AS incidents_pending",
        f"{to_hours('mean_micros')} AS avg_resolution_time_hours",
        "sla_compliance_pct",
        "sla_rank",
        "fcr_rate_pct",
        f"try_divide(pending * unix_date({_DATE}) - age_origins, pending) AS avg_open_age_days",
        f"{PERFORMANCE_TIER} AS performance_tier",
    )


def group_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshots: TimeRange = ALL_DATES,
) -> DataFrame:
    """Backfill each group's workload, SLA compliance, rank and tier as of each daily extract.

    Stored snapshots in the `snapshots` range are replaced atomically; the rest are left unchanged.
    A change takes effect on its extract date, regardless of its event time.
    Returns the full snapshot history.
    """
    changes = read_changes(spark, data_dir)
    extract_dates = (
        changes.filter(snapshots.covers("extract_date"))
        .select("extract_date")
        .distinct()
    )
    dates = [day for (day,) in extract_dates.collect()]
    new_snapshots = group_snapshots(
        read_input(spark, data_dir, "raw_tickets"), changes, dates
    )

    table = MonthlyTable(Warehouse(spark, output_dir), SNAPSHOTS_TABLE, filed_by=_DATE)
    if table.exists():
        stale_dates = (
            table.read().filter(snapshots.covers(_DATE)).select(_DATE).distinct()
        )
        table.upsert(materialize(new_snapshots), materialize(stale_dates))
    else:
        table.replace(new_snapshots)
    return table.read()


def _staged_periods(
    tickets: DataFrame, changes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Stage the ticket versions valid during `dates`, each from `known_from` to `known_until` (null if open-ended)."""
    min_date, max_date = (
        f"date({literal(agg_fn(dates, default=None))})" for agg_fn in (min, max)
    )
    received = changes.filter(f"{HAS_NUMBER} AND extract_date <= {max_date}")
    daily = aggregate(
        received,
        [NUMBER, "extract_date"],
        latest=f"max({struct_of(*VERSION, 'is_deleted', *_FIELDS)})",
    )
    window = f"OVER (PARTITION BY {NUMBER} ORDER BY extract_date)"
    versions = derive(
        daily,
        latest=f"max(latest) {window}",
        known_until=f"lead(extract_date) {window}",
    )
    changed = versions.filter("NOT latest.is_deleted").selectExpr(
        NUMBER,
        *(f"latest.{name}" for name in _FIELDS),
        "known_until",
        f"greatest(extract_date, {min_date}) AS known_from",
    )

    first_changes = materialize(
        aggregate(received, [NUMBER], known_until="min(extract_date)")
    )
    initial = derive(
        lookup_join(tickets.select(NUMBER, *_FIELDS), first_changes, [NUMBER], "left"),
        known_from=min_date,
    )
    periods = initial.unionByName(changed).filter(
        "known_until IS NULL OR known_from < known_until"
    )
    return _split_at_aging_start(
        stage_tickets(with_resolution_hours(periods)).filter(measures.HAS_GROUP)
    )


def _split_at_aging_start(periods: DataFrame) -> DataFrame:
    """Split open-ticket periods that span the end of the creation date, because the age origin changes there."""
    boundary = "date_add(created_date, 1)"
    needs_split = f"{measures.IS_OPEN} AND known_from < {boundary} AND (known_until IS NULL OR {boundary} < known_until)"
    split_ranges = (
        f"array(array(known_from, {boundary}), array({boundary}, known_until))"
    )
    exploded = derive(
        periods,
        ends=f"explode(if({needs_split}, {split_ranges}, array(array(known_from, known_until))))",
    )
    return derive(exploded, known_from="ends[0]", known_until="ends[1]")


def _aggregate_by_date(dates: Sequence[date], periods: DataFrame) -> DataFrame:
    """Compute `_TOTALS` for every group on each of `dates`."""
    totals = materialize(
        aggregate(periods, [_GROUP, "known_from", "known_until"], **_TOTALS)
    )
    deltas = totals.selectExpr(
        _GROUP, *_TOTALS, f"stack(2, known_from, 1, known_until, -1) AS ({_DATE}, sign)"
    )
    dates_expr = f"explode(cast({array_of(dates)} AS array<date>)) AS {_DATE}"
    date_spine = (
        totals.select(_GROUP)
        .distinct()
        .selectExpr(_GROUP, dates_expr, "true AS is_snapshot")
    )
    daily_deltas = aggregate(
        deltas.filter(f"{_DATE} IS NOT NULL").unionByName(
            date_spine, allowMissingColumns=True
        ),
        [_GROUP, _DATE],
        is_snapshot="max(is_snapshot)",
        **{f"net_{name}": f"sum(sign * {name})" for name in _TOTALS},
    )
    running_totals = with_running_totals(
        daily_deltas, [_GROUP], [_DATE], **{name: f"net_{name}" for name in _TOTALS}
    )
    return running_totals.filter("is_snapshot").select(_GROUP, _DATE, *_TOTALS)
