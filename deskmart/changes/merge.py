"""Incrementally merge changes into a stored ticket table, avoiding a full reload."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from deskmart.changes.timeline import HAS_NUMBER, NUMBER, VERSION, latest_changes
from deskmart.functions.expressions import literal
from deskmart.operators.combine import derive
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize, run_concurrently
from deskmart.sources.inputs import register_as_raw_tickets, read_changes, read_input
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.schemas import INPUT_SCHEMAS, TICKET_COLUMNS
from deskmart.sources.versioned import VersionedTable
from deskmart.sources.warehouse import Warehouse

MERGED_TABLE = "merged_tickets"
UNNUMBERED_TABLE = "unnumbered_changes"


class TicketTable:
    """Ticket table partitioned by creation month, with idempotent, order-independent merges.

    Each changed row stores its version, and each deleted ticket leaves a versioned tombstone, so
    late-arriving changes that are already superseded are detected and ignored.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, columns: Sequence[str] = TICKET_COLUMNS
    ):
        self._table = VersionedTable(
            warehouse, name, NUMBER, VERSION, filed_by="inc_sys_created_on"
        )
        self._columns = (*columns, *VERSION, "is_deleted")

    def start_from(self, tickets: DataFrame) -> None:
        """Initialize the table from a full extract, unless it already exists."""
        self._table.start_from(self._unversioned(tickets))

    def restart_from(self, tickets: DataFrame) -> None:
        """Load a full extract, replacing any previous one. Previously merged changes still apply."""
        self._table.restart_from(self._unversioned(tickets))

    def add(self, tickets: DataFrame, batch_id: int) -> None:
        """Append a batch of exported tickets. Idempotent for a given `batch_id`."""
        self._table.add(self._unversioned(tickets), batch_id)

    def start_empty(self) -> None:
        """Create an empty table, unless it already exists."""
        self._table.create_if_absent(
            StructType(
                [INPUT_SCHEMAS["ticket_changes"][name] for name in self._columns]
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Atomically apply one batch of changes without reading or rewriting the stored tickets."""
        self._table.append(latest_changes(changes.selectExpr(*self._columns)))

    def effect_of(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the changes that a merge would apply and the stored rows they would replace."""
        incoming = changes.filter(HAS_NUMBER).selectExpr(*self._columns)
        keys = materialize(incoming.select(NUMBER).distinct())
        # Ticket numbers mostly increase over time, so a range filter lets Parquet skip unrelated months.
        candidates = self._table.read(
            keys=col(NUMBER).between(*keys.select(F.min(NUMBER), F.max(NUMBER)).first())
        )
        existing = materialize(lookup_join(candidates, keys, [NUMBER], "left_semi"))
        updates = self._table.newer(incoming, existing)
        return updates, lookup_join(
            existing, updates.select(NUMBER), [NUMBER], "left_semi"
        )

    def rows(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the current tickets with their latest version (null if unchanged), optionally limited to `months`."""
        return self._table.read(months).filter("NOT is_deleted").drop("is_deleted")

    def _unversioned(self, tickets: DataFrame) -> DataFrame:
        cdc_defaults = {
            "updated_at": "cast(NULL AS timestamp_ntz)",
            "change_id": "bigint(NULL)",
            "is_deleted": "false",
        }
        return derive(tickets, **cdc_defaults).selectExpr(*self._columns)


def split_into_batches(changes: DataFrame, loads: int) -> list[DataFrame]:
    """Split the changes into `loads` batches covering roughly equal ranges of extract dates."""
    if loads == 1:
        return [changes]
    [(min_date, max_date)] = changes.selectExpr(
        "min(extract_date)", "max(extract_date)"
    ).collect()
    if min_date is None:
        return []
    num_days = (max_date - min_date).days + 1
    start_dates = [
        literal(min_date + timedelta(days=num_days * i // loads)) for i in range(loads)
    ]
    predicates = [
        f"extract_date >= {start} AND extract_date < {end}"
        for start, end in pairwise(start_dates)
    ]
    return [
        changes.filter(predicate)
        for predicate in (*predicates, f"extract_date >= {start_dates[-1]}")
    ]


def keep_unnumbered(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert deduplicated changes with no ticket number into the quarantine table and return the full table."""
    unnumbered = materialize(changes.filter(f"NOT {HAS_NUMBER}").distinct())
    table = MonthlyTable(warehouse, UNNUMBERED_TABLE, filed_by="extract_date")
    table.upsert(unnumbered, unnumbered.select("change_id"))
    return table.read()


def ticket_changes_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = 2,
    since: date | None = None,
) -> DataFrame:
    """Merge the daily extracts into the stored ticket table in batches and return the table.

    The first run initializes the table from the full extract. Changes with no ticket number cannot
    be applied and are quarantined in a separate table. The merge is idempotent, so an interrupted
    job can be rerun; use `since` to avoid rereading extracts that were already merged.
    Downstream jobs that use the warehouse as their `data_dir` read the merged tickets.
    """
    warehouse = Warehouse(spark, output_dir)
    changes = read_changes(spark, data_dir, since)
    table = TicketTable(warehouse, MERGED_TABLE)
    tickets = read_input(spark, data_dir, "raw_tickets")
    run_concurrently(
        spark,
        [
            lambda: table.start_from(tickets),
            lambda: keep_unnumbered(changes, warehouse),
        ],
    )
    for batch in split_into_batches(changes, loads):
        table.merge(batch)
    register_as_raw_tickets(warehouse, MERGED_TABLE)
    return table.rows().drop("updated_at")
