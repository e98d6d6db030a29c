"""Merge-on-read Parquet tables, where an update writes only the new row versions.

Each load is appended to a change log without modifying the base table. Reads resolve each key to
its latest version. Once the log is large enough relative to the base table, it is compacted into
it, which amortizes the rewrite cost over many loads.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from deskmart.functions.expressions import is_in, struct_of
from deskmart.functions.times import month_number
from deskmart.operators.combine import constant_rows, max_row_per_group, union_all
from deskmart.operators.skew import fits_broadcast, semi_join, anti_join
from deskmart.session import materialize
from deskmart.sources.monthly import MonthlyTable
from deskmart.sources.warehouse import LOAD_ID, Warehouse

LOG_SUFFIX, ADDED_SUFFIX = "_pending", "_added"

# Number of loads between log size checks, and the log-to-base row ratio that triggers compaction.
_LOADS_PER_CHECK, _COMPACTION_SHARE = 16, 0.1


class VersionedTable:
    """A table whose rows have a `key`, a `version` and `is_deleted`, partitioned by the month of `filed_by`.

    Versions may arrive out of order or more than once. Deletes are kept as tombstones so that an
    older version cannot undo them. Rows from the initial load or from `add` have null versions.
    Only these may have duplicate or null keys, and any versioned row with the same key supersedes them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        version: Sequence[str],
        filed_by: str,
    ):
        self._warehouse, self._name = warehouse, name
        self._key = key
        self._version = list(version)
        self._filed_by = filed_by
        self._has_version = " OR ".join(f"{column} IS NOT NULL" for column in version)
        self._base = MonthlyTable(warehouse, name, filed_by)

    @classmethod
    def find(cls, warehouse: Warehouse, name: str) -> "VersionedTable | None":
        """Return the named versioned table, or None if the warehouse has no such table."""
        metadata = warehouse.notes.load(_metadata_key(name))
        return metadata and cls(warehouse, name, **metadata["layout"])

    def exists(self) -> bool:
        """Return whether the table exists and is committed."""
        return self._warehouse.notes.load(_metadata_key(self._name)) is not None

    def start_from(self, rows: DataFrame) -> None:
        """Write `rows` as the initial load, unless the table already exists."""
        if not self.exists():
            self._base.replace(rows)
            self._set_pending_loads(0)

    def restart_from(self, rows: DataFrame) -> None:
        """Atomically replace the initial load with `rows`, preserving versioned rows and rows from `add`."""
        if self.exists():
            null_version_df = constant_rows(
                rows.sparkSession, *(f"NULL AS {column}" for column in self._version)
            )
            self._base.upsert(
                self._unreplaced(rows, self._base.read()), null_version_df
            )
        else:
            self.start_from(rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch of unversioned rows. Rerunning a batch overwrites its previous output."""
        self._warehouse.append(self._name + ADDED_SUFFIX, rows, batch_id)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._base.create_if_absent(schema)
            self._set_pending_loads(0)

    def append(self, rows: DataFrame) -> None:
        """Atomically append one load to the change log, compacting the log when needed."""
        load_id = self.pending_loads()
        self._warehouse.append(self._name + LOG_SUFFIX, rows, load_id)
        self._set_pending_loads(load_id + 1)
        if (
            load_id + 1
        ) % _LOADS_PER_CHECK == 0 and self._log().count() >= _COMPACTION_SHARE * self._base.read().count():
            self.compact()

    def compact(self) -> None:
        """Merge the log into the base table, rewriting the affected months. Later loads overwrite the old log."""
        if self.pending_loads():
            updates_df = self.newer(self._log(), self._base.read())
            self._base.upsert(updates_df, updates_df.select(self._key))
            self._set_pending_loads(0)

    def read(
        self, months: Collection[int] | None = None, keys: Column | str = "true"
    ) -> DataFrame:
        """Read the current rows and tombstones, optionally filtered by `months` and the key predicate `keys`."""
        month_filter = (
            "true" if months is None else is_in(month_number(self._filed_by), months)
        )
        added_dfs = []
        if self._warehouse.has(self._name + ADDED_SUFFIX):
            batches_df = (
                self._warehouse.read(self._name + ADDED_SUFFIX)
                .drop(LOAD_ID)
                .filter(keys)
                .filter(month_filter)
            )
            added_dfs = [self._unreplaced(batches_df, self._base.read().filter(keys))]
        existing_df = union_all([self._base.read(months).filter(keys), *added_dfs])
        if not self.pending_loads():
            return existing_df
        updates_df = self.newer(
            self._log().filter(keys), self._base.read().filter(keys)
        )
        changed_keys_df = updates_df.select(self._key)
        if fits_broadcast(changed_keys_df):
            return anti_join(existing_df, changed_keys_df).unionByName(
                updates_df.filter(month_filter)
            )

        # For a large log, scan the keys once to find superseded rows, then read unaffected months without a join.
        key_months_df = existing_df.selectExpr(
            self._key, f"{month_number(self._filed_by)} AS _month"
        )
        superseded_df = materialize(
            semi_join(key_months_df, changed_keys_df).distinct()
        )
        affected_months = {
            month for (month,) in superseded_df.select("_month").distinct().collect()
        }
        unaffected_months = (
            set(self._base.months() if months is None else months) - affected_months
        )
        unchanged_df = anti_join(
            union_all([self._base.read(affected_months).filter(keys), *added_dfs]),
            superseded_df.select(self._key),
        )
        return union_all(
            [
                self._base.read(unaffected_months).filter(keys),
                unchanged_df,
                updates_df.filter(month_filter),
            ]
        )

    def newer(self, offered: DataFrame, held: DataFrame) -> DataFrame:
        """Materialize the latest row per key in `offered`, skipping keys with an equal or newer version in `held`."""
        version = struct_of(*self._version)
        existing_versions_df = held.filter(self._has_version).selectExpr(
            self._key, f"{version} AS held"
        )
        latest_df = max_row_per_group(offered, [self._key], self._version).join(
            existing_versions_df, self._key, "left"
        )
        return materialize(
            latest_df.filter(f"held IS NULL OR {version} > held").select(
                *offered.columns
            )
        )

    def pending_loads(self) -> int:
        """Return the number of uncompacted loads. Log partitions with this load ID or higher are stale."""
        return self._warehouse.notes.load(_metadata_key(self._name))["loads"]

    def as_sql(self, base_query: str, log_query: str, added_query: str) -> str:
        """Combine queries for the base, log and added rows into one for the current rows, excluding tombstones."""
        key = self._key
        version = struct_of(*self._version)
        if added_query:
            versioned_keys_query = f"SELECT {key} AS replaced FROM ({base_query}) WHERE {self._has_version}"
            base_query += f" UNION ALL SELECT * EXCEPT ({LOAD_ID}) FROM ({added_query}) ANTI JOIN ({versioned_keys_query}) ON {key} = replaced"
        if not self.pending_loads():
            return (
                f"SELECT * EXCEPT (is_deleted) FROM ({base_query}) WHERE NOT is_deleted"
            )
        return f"""
            WITH base AS ({base_query}),
            log AS (SELECT DISTINCT * EXCEPT ({LOAD_ID}) FROM ({log_query}) WHERE {LOAD_ID} < {self.pending_loads()}),
            offered AS (SELECT *, false AS logged FROM base UNION ALL SELECT *, true FROM log),
            winners AS (SELECT {key} AS winner, max(struct({version}, logged)) AS latest FROM offered GROUP BY 1)
            SELECT * EXCEPT (is_deleted, logged)
            FROM offered ANTI JOIN winners ON {key} = winner AND struct({version}, logged) < latest
            WHERE NOT is_deleted
        """

    def _unreplaced(self, rows: DataFrame, held: DataFrame) -> DataFrame:
        """Return the `rows` whose key has no versioned row in `held`."""
        return anti_join(
            rows, materialize(held.filter(self._has_version).select(self._key))
        )

    def _log(self) -> DataFrame:
        loads = self._warehouse.read(self._name + LOG_SUFFIX)
        return loads.filter(f"{LOAD_ID} < {self.pending_loads()}").drop(LOAD_ID)

    def _set_pending_loads(self, loads: int) -> None:
        layout = {
            "key": self._key,
            "version": self._version,
            "filed_by": self._filed_by,
        }
        self._warehouse.notes.save(
            _metadata_key(self._name), {"layout": layout, "loads": loads}
        )


def _metadata_key(table: str) -> str:
    return f"{table}.versions"
