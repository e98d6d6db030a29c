"""The warehouse: named Parquet tables under one directory, with idempotent writes.

Each table has two Parquet directories, `a` and `b`, and metadata recording its schema and which
directory is active. An overwrite goes to the inactive directory, and the metadata is committed only
after the write completes. The last committed data stays readable during a rebuild and after a failed one.
Assumes a single writer per table at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from deskmart.operators.combine import empty_frame
from deskmart.session import new_scratch_dir, clone_session
from deskmart.sources.folders import Folder, MetadataStore

LOAD_ID = "load_id"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 24


class IncompleteTableError(LookupError):
    """The table was never written, or its first write did not finish."""


class Warehouse:
    """Tables under `location`, which may be any path Spark can write to and defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_dir(spark)).rstrip("/")
        self.folder = Folder(spark, self.location)
        self.notes = MetadataStore(self.folder)

    def path(self, name: str) -> str:
        """Return the full path of a file or directory in the warehouse."""
        return f"{self.location}/{name}"

    def claim(self, name: str) -> str:
        """Mark a path as safe to overwrite and return it. Raise FileExistsError if it contains unmanaged files."""
        marker_path = f"_claims/{name}.claim"
        if not self.folder.holds(marker_path):
            if self.folder.entries(name):
                raise FileExistsError(
                    f"{self.path(name)} holds other files; choose another output folder"
                )
            self.folder.write(marker_path, b"")
        return self.path(name)

    def has(self, name: str) -> bool:
        """Return whether the table exists and is committed."""
        return self.notes.load(_metadata_key(name)) is not None

    def tables(self) -> list[str]:
        """List the names of the committed top-level tables."""
        return [
            name
            for name in self.folder.entries()
            if name.isidentifier() and self.has(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table, preserving the column order it was written with."""
        schema = self.schema(name)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(self.files_of(name)))
            .selectExpr(*schema.names)
        )

    def files_of(self, name: str) -> str:
        """Return the table's active data directory, relative to the warehouse."""
        return f"{name}/{self._description(name)['side']}"

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._description(name)["schema"])

    def partitioning(self, name: str) -> list[str]:
        """Return the table's partition columns."""
        return self._description(name)["partition_by"]

    def create_if_absent(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, unless a committed one already exists."""
        if self.has(name):
            return
        self.claim(name)
        if self.folder.entries(name):
            self.replace(name, empty_frame(self.spark, schema), partition_by)
        else:
            self.folder.write(f"{name}/a/_declared", b"")
            self._describe(name, "a", schema, partition_by)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table with `df` and return the stored rows.

        There is no shuffle. Each task writes one file per partition value it sees, so keep cardinality low.
        """
        inactive_dir = (
            "b" if self.has(name) and self._description(name)["side"] == "a" else "a"
        )
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.parquet(f"{self.claim(name)}/{inactive_dir}", "overwrite")
        self._describe(name, inactive_dir, df.schema, partition_by)
        return self.read(name)

    def replace_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an existing table, preserving its schema and partitioning."""
        return self.replace(name, df.to(self.schema(name)), self.partitioning(name))

    def create_log_if_absent(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create a log table for `append` if it does not exist, partitioned by load ID and then `partition_by`."""
        self.create_if_absent(
            name,
            StructType([*schema, StructField(LOAD_ID, LongType())]),
            [LOAD_ID, *partition_by],
        )

    def append(self, name: str, df: DataFrame, load_id: int) -> DataFrame:
        """Append one load and return its stored rows. Rerunning a load overwrites its previous output."""
        self.create_log_if_absent(name, df.schema)
        load_path = self.path(f"{self.files_of(name)}/{LOAD_ID}={load_id}")
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *self.partitioning(name)[1:]
        )
        writer.parquet(load_path, "overwrite")
        return self.spark.read.schema(df.schema).parquet(load_path)

    def _describe(
        self,
        name: str,
        active_dir: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        self.notes.save(
            _metadata_key(name),
            {
                "side": active_dir,
                "schema": schema.jsonValue(),
                "partition_by": list(partition_by),
            },
        )

    def _description(self, name: str) -> dict:
        metadata = self.notes.load(_metadata_key(name))
        if metadata is None:
            raise IncompleteTableError(self.path(name))
        return metadata


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return `df` configured so that partitioned writes keep one file open per partition instead of sorting.

    A task that exceeds the writer limit falls back to sorting its remaining rows. The write runs in
    a separate session, so an `Observation` on `df` will not receive its metrics.
    """
    spark = df.sparkSession
    session = clone_session(
        spark,
        {_OPEN_FILES_SETTING: spark.conf.get(_OPEN_FILES_SETTING, str(_OPEN_FILES))},
    )
    return empty_frame(session, df.schema).union(df)


def _metadata_key(table: str) -> str:
    return f"{table}/_table"
