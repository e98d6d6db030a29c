"""Current-state ticket tables, built from change events that may be duplicated or out of order.

The cost of a micro-batch depends on its own size rather than on the history, and writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from deskmart.changes.merge import TicketTable
from deskmart.changes.timeline import (
    HAS_NUMBER,
    IS_PENDING,
    NUMBER,
    VERSION,
    latest_changes,
)
from deskmart.functions.expressions import ROWS, is_in
from deskmart.functions.rules import is_open
from deskmart.operators.combine import aggregate
from deskmart.session import materialize
from deskmart.sources.editions import Editions
from deskmart.sources.inputs import read_input, stream_input
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.schemas import TICKET_COLUMNS
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.runner import run_available_batches, with_rocksdb_state_store
from deskmart.vocabulary import URGENT_CODES

CURRENT_TABLE = "current_tickets"
BACKLOG_TABLE = "open_backlog"

_OPEN_TICKETS_TABLE = "open_tickets"
_TRACKED_COLUMNS = (
    NUMBER,
    "inc_state",
    "inc_priority",
    "inc_assignment_group",
    "inc_sys_created_on",
)


def stream_current_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest version of each changed ticket, applying inserts, updates and deletes."""
    warehouse = Warehouse(spark, output_dir)
    tickets = TicketTable(warehouse, CURRENT_TABLE)
    tickets.start_empty()
    changes = stream_input(spark, data_dir, "ticket_changes", files_per_batch)
    run_available_batches(
        changes, warehouse, CURRENT_TABLE, lambda batch_df, _: tickets.merge(batch_df)
    )
    return tickets.rows().selectExpr("change_id", "updated_at", *TICKET_COLUMNS)


def stream_open_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain open ticket counts per assignment group, bootstrapped from the full extract.

    Streaming state holds the latest version of each changed ticket and emits those updated by a
    micro-batch. Only open tickets are stored and recounted, so no batch scans closed ticket history.
    """
    warehouse = Warehouse(spark, output_dir)
    open_tickets = MonthlyTable(
        warehouse, _OPEN_TICKETS_TABLE, filed_by="inc_sys_created_on"
    )
    backlog_snapshots = Editions(warehouse, BACKLOG_TABLE)

    def refresh_backlog() -> None:
        backlog_snapshots.publish(
            {BACKLOG_TABLE: lambda: _aggregate_backlog(open_tickets.read())}
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        updates = materialize(batch_df)
        open_tickets.upsert(
            updates.filter(IS_PENDING).select(*_TRACKED_COLUMNS), updates.select(NUMBER)
        )
        refresh_backlog()

    if not open_tickets.exists():
        extract = read_input(spark, data_dir, "raw_tickets")
        open_tickets.replace(
            extract.filter(f"{HAS_NUMBER} AND {is_open('inc_state')}").select(
                *_TRACKED_COLUMNS
            )
        )
    changes = stream_input(
        with_rocksdb_state_store(spark), data_dir, "ticket_changes", files_per_batch
    )
    latest_versions = latest_changes(
        changes.select(*_TRACKED_COLUMNS, *VERSION, "is_deleted")
    )
    run_available_batches(
        latest_versions, warehouse, BACKLOG_TABLE, write_batch, "update"
    )
    if not backlog_snapshots.on_show():
        refresh_backlog()
    return backlog_snapshots.read(BACKLOG_TABLE)


def _aggregate_backlog(open_tickets: DataFrame) -> DataFrame:
    incidents = aggregate(
        open_tickets,
        [NUMBER, "inc_assignment_group AS assignment_group"],
        is_urgent=f"bool_or({is_in('inc_priority', URGENT_CODES)})",
        created_at="min(inc_sys_created_on)",
    )
    return aggregate(
        incidents,
        ["assignment_group"],
        open_incidents=ROWS,
        urgent_incidents="count_if(is_urgent)",
        oldest_created_at="min(created_at)",
    )
