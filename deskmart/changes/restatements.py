"""Compare published daily KPIs with their restated values after later changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart.changes.timeline import NUMBER, VERSION, latest_changes
from deskmart.defaults import AS_OF
from deskmart.functions.expressions import literal
from deskmart.functions.ratios import percentage
from deskmart.marts.measures import IS_CLOSED
from deskmart.marts.staging import stage_tickets
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize
from deskmart.sources.inputs import read_changes, read_input, with_resolution_hours
from deskmart.sources.schemas import TIME_COLUMNS
from deskmart.vocabulary import MET

_COLUMNS = (NUMBER, "inc_priority", "inc_state", *TIME_COLUMNS)


def daily_kpi_restatements(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the days before `as_of` whose volume, closures or SLA compliance changed in later daily extracts.

    KPIs for recent days are optimistic because slow tickets are still open. Each KPI is reported as
    `published` (from the full extract) and `restated` (with each ticket's latest change applied).
    """
    latest = materialize(
        latest_changes(
            read_changes(spark, data_dir).select(*_COLUMNS, *VERSION, "is_deleted")
        )
    )
    full_extract = read_input(spark, data_dir, "raw_tickets").select(*_COLUMNS)
    original = lookup_join(
        full_extract, latest.select(NUMBER, "change_id"), [NUMBER], "left"
    )
    updated = latest.filter("NOT is_deleted").select(*original.columns)
    tickets = derive(original, published="true", restated="change_id IS NULL").union(
        derive(updated, published="false", restated="true")
    )

    published = _kpi_aggregates("published")
    restated = _kpi_aggregates("restated")
    staged = stage_tickets(with_resolution_hours(tickets)).filter(
        f"created_date < {literal(as_of.date())}"
    )
    daily_kpis = aggregate(staged, ["created_date"], **published, **restated)
    return daily_kpis.filter(
        " OR ".join(
            f"{old_col} != {new_col}" for old_col, new_col in zip(published, restated)
        )
    )


def _kpi_aggregates(flag_col: str) -> dict[str, str]:
    """Build the KPI aggregate expressions over rows where `flag_col` is true."""

    def count_if(condition: str) -> str:
        return f"count_if({flag_col} AND {condition})"

    return {
        f"{flag_col}_incidents": count_if("true"),
        f"{flag_col}_closed": count_if(IS_CLOSED),
        f"{flag_col}_sla_pct": percentage(
            count_if(f"sla_status = {literal(MET)}"),
            count_if("resolved_at IS NOT NULL"),
        ),
    }
