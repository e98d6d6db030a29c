"""The staging view: raw tickets with business-friendly column names, plus priority, SLA and calendar columns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmart.defaults import AS_OF
from deskmart.functions import rules
from deskmart.functions.expressions import literal
from deskmart.operators.combine import derive
from deskmart.sources.inputs import read_raw_tickets
from deskmart.sources.schemas import TICKET_COLUMNS
from deskmart.vocabulary import WORKDAY_HOURS

STAGING_VIEW = "staging_incidents"

# Whether a raw row has the two fields that every mart requires.
IS_STAGEABLE = "(inc_number IS NOT NULL AND inc_sys_created_on IS NOT NULL)"

_COLUMN_RENAMES = {name: name.removeprefix("inc_") for name in TICKET_COLUMNS} | {
    "inc_number": "incident_number",
    "inc_sys_created_on": "created_at",
    "inc_state": "current_state",
    "inc_cmdb_ci": "configuration_item",
}

_PRIORITY_COLUMNS = {
    "priority_level": rules.priority_level("priority"),
    "priority_rank": rules.priority_rank("priority"),
}
RESOLUTION_COLUMNS = {
    "resolution_time_business_days": f"resolution_time_hours / {WORKDAY_HOURS}",
    "sla_status": rules.sla_status(
        "resolution_time_hours", rules.target_hours("priority")
    ),
}
CALENDAR_COLUMNS = {
    "created_date": "date(created_at)",
    "created_year": "year(created_date)",
    "created_month": "month(created_date)",
    "created_week": "weekofyear(created_date)",
    "created_day_of_week": "dayofweek(created_date) - 1",
    "created_hour": "hour(created_at)",
}

# The view's columns, in output order.
_VIEW_COLUMNS = (
    "incident_number",
    "business_service",
    "category",
    "current_state",
    *_PRIORITY_COLUMNS,
    "sla_due",
    "created_at",
    "resolved_at",
    "assigned_to",
    "assignment_group",
    "caller_id",
    "configuration_item",
    "short_description",
    "close_code",
    "close_notes",
    "resolution_time_hours",
    *RESOLUTION_COLUMNS,
    *CALENDAR_COLUMNS,
)


def stage_tickets(raw: DataFrame) -> DataFrame:
    """Filter to stageable rows, rename the columns and add the derived ones. Duplicates are preserved.

    Unlike the published view, the result retains the raw `priority` text from the export.
    """
    renamed = raw.filter(IS_STAGEABLE).withColumnsRenamed(_COLUMN_RENAMES)
    return derive(
        renamed, **_PRIORITY_COLUMNS, **RESOLUTION_COLUMNS, **CALENDAR_COLUMNS
    )


def publish_staging_view(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Create the temporary view `staging_incidents` over `raw` and return it as a DataFrame."""
    staged = stage_tickets(raw).selectExpr(
        *_VIEW_COLUMNS, f"{literal(as_of)} AS refreshed_at"
    )
    staged.createOrReplaceTempView(STAGING_VIEW)
    return raw.sparkSession.table(STAGING_VIEW)


def register_staging_view(
    spark: SparkSession, database: str, raw_table: str, as_of: datetime
) -> str:
    """Create a persistent staging view over a catalog table and return its qualified name."""
    derived = _PRIORITY_COLUMNS | RESOLUTION_COLUMNS | CALENDAR_COLUMNS
    aliases = ", ".join(
        f"{raw_name} AS {name}" for raw_name, name in _COLUMN_RENAMES.items()
    )
    select_list = ", ".join(
        f"{derived[name]} AS {name}" if name in derived else name
        for name in _VIEW_COLUMNS
    )
    view = f"{database}.{STAGING_VIEW}"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT {select_list}, {literal(as_of)} AS refreshed_at
        FROM (SELECT {aliases}, resolution_time_hours FROM {database}.{raw_table} WHERE {IS_STAGEABLE})
        """)
    return view


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the full ticket extract, the input to most reports."""
    return stage_tickets(read_raw_tickets(spark, data_dir))


def staging_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the staging view so that downstream queries interpret the raw tickets consistently."""
    return publish_staging_view(read_raw_tickets(spark, data_dir), as_of)
