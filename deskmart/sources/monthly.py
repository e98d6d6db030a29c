"""Month-partitioned Parquet tables with copy-on-write upserts that rewrite only the affected months.

Each month has two partitions, copy 0 and copy 1, and metadata records which is active. An upsert
writes the affected months to their inactive copies and then commits the metadata. Readers therefore
never see a partial change, and an interrupted upsert leaves the table unchanged.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from deskmart.functions.expressions import is_in
from deskmart.functions.times import month_number
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.skew import lookup_join
from deskmart.sources.warehouse import (
    IncompleteTableError,
    Warehouse,
    with_concurrent_writers,
)

# Both copies are stored in a regular warehouse table with this suffix and these partition columns.
COPIES_SUFFIX = "_copies"
PARTITION_COLUMNS = ("copy", "month")


class MonthlyTable:
    """A warehouse table partitioned by the month of its timestamp or date column `filed_by`."""

    def __init__(self, warehouse: Warehouse, name: str, filed_by: str):
        self._warehouse = warehouse
        self._name = name
        self._stored_name = name + COPIES_SUFFIX
        self._month = month_number(filed_by)

    def exists(self) -> bool:
        """Return whether the table exists and is committed."""
        return current_copies(self._warehouse, self._name) is not None

    def months(self) -> list[int]:
        """Return the non-empty months in ascending order."""
        return sorted(current_copies(self._warehouse, self._name) or ())

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `months` (integers such as 202401)."""
        active_copies = current_copies(self._warehouse, self._name)
        if active_copies is None:
            raise IncompleteTableError(self._warehouse.path(self._stored_name))
        return self._rows_in(
            active_copies, active_copies if months is None else months
        ).drop(*PARTITION_COLUMNS)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            partition_fields = [
                StructField(name, IntegerType()) for name in PARTITION_COLUMNS
            ]
            self._warehouse.create_if_absent(
                self._stored_name,
                StructType([*schema, *partition_fields]),
                PARTITION_COLUMNS,
            )
            self._switch_to({})

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._switch_to(None)
        output_df = derive(df, copy="0", month=self._month)
        self._warehouse.replace(
            self._stored_name, with_concurrent_writers(output_df), PARTITION_COLUMNS
        )
        partition_dirs = self._warehouse.folder.entries(
            f"{self._warehouse.files_of(self._stored_name)}/copy=0"
        )
        self._switch_to(
            {
                int(partition_dir.removeprefix("month=")): 0
                for partition_dir in partition_dirs
            }
        )

    def upsert(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all stored rows that match `keys_df` with `df`. Keys with no new rows are deleted.

        Both DataFrames are read more than once and should be materialized.
        """
        active_copies = current_copies(self._warehouse, self._name)
        if active_copies is None:
            self.replace(df)
            return
        updates_df = derive(df, month=self._month)
        affected_months = _find_affected_months(
            self._rows_in(active_copies, active_copies), updates_df, keys_df
        )
        if not affected_months:
            return

        target_copies = {
            month: 1 - active_copies.get(month, 1)
            for month in affected_months
            if affected_months[month]
        }
        unchanged_df = lookup_join(
            self._rows_in(active_copies, affected_months).drop("copy"),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        merged_df = derive(
            unchanged_df.unionByName(updates_df),
            copy=f"int({_has_copy(target_copies, 1)})",
        )
        writer = merged_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*PARTITION_COLUMNS)
        writer.parquet(
            self._warehouse.path(self._warehouse.files_of(self._stored_name)),
            "overwrite",
        )
        self._switch_to(
            {
                month: copy
                for month, copy in active_copies.items()
                if month not in affected_months
            }
            | target_copies
        )

    def _rows_in(self, copies: Mapping[int, int], months: Collection[int]) -> DataFrame:
        selected_copies = {
            month: copy for month, copy in copies.items() if month in months
        }
        return self._warehouse.read(self._stored_name).filter(
            partition_filter(selected_copies)
        )

    def _switch_to(self, copies: Mapping[int, int] | None) -> None:
        self._warehouse.notes.save(f"{self._name}.current", copies)


def current_copies(warehouse: Warehouse, name: str) -> dict[int, int] | None:
    """Return the active copy of each non-empty month, or None if the table is missing or uncommitted."""
    copies = warehouse.notes.load(f"{name}.current")
    if copies is None or not warehouse.has(name + COPIES_SUFFIX):
        return None
    return {int(month): copy for month, copy in copies.items()}


def partition_filter(copies: Mapping[int, int]) -> str:
    """Return a SQL predicate that selects the given copy of each month through partition pruning."""
    return f"if(copy = 0, {_has_copy(copies, 0)}, {_has_copy(copies, 1)})"


def _has_copy(copies: Mapping[int, int], target_copy: int) -> str:
    return is_in(
        "month", [month for month, copy in copies.items() if copy == target_copy]
    )


def _find_affected_months(
    existing_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
) -> dict[int, bool]:
    """Map each month affected by an upsert to whether it still has rows afterwards."""
    joined_df = lookup_join(
        existing_df.select("month", *keys_df.columns),
        derive(keys_df, _replaced="true"),
        keys_df.columns,
        "left",
    )
    flags_df = joined_df.selectExpr(
        "month", "_replaced IS NOT NULL AS changes", "_replaced IS NULL AS remains"
    )
    flags_df = flags_df.union(updates_df.selectExpr("month", "true", "true"))
    months_df = aggregate(
        flags_df, ["month"], changes="bool_or(changes)", keeps_rows="bool_or(remains)"
    )
    return dict(months_df.filter("changes").select("month", "keeps_rows").collect())
