"""Exact deduplication of an append-only corpus using stateful streaming.

State is stored in RocksDB and never expires. It maps each digest to the ID and locator (file path
and row index) of the first document with that digest. When a later document matches a digest,
both texts are fetched by locator and compared in full, so the result is correct even if
there are hash collisions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, sha2, unhex

from deskmart.llm.corpus import pack_columns, text_or_empty, write_scratch_table
from deskmart.operators.combine import aggregate
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize, new_scratch_dir
from deskmart.sources.folders import Folder
from deskmart.sources.inputs import file_stream, parquet_stream
from deskmart.streaming.runner import run_batches, with_rocksdb_state_store

_LOCATOR_COLUMNS = ["file", "row"]
_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, digest binary, file string, row bigint, batch bigint"
)
_DEDUP_RESULT_SCHEMA = (
    "doc_id bigint, digest binary, file string, row bigint, colliding_text string"
)

# Maximum number of file paths to list in the query plan for file pruning.
_NAMED_FILES = 50_000


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


class StreamingDeduplicator:
    """Find duplicate texts in the Parquet table at `corpus_path`. Files may be added but must not be modified.

    Texts are duplicates if they are identical after collapsing whitespace runs to one space; null equals
    the empty string. The row with the smallest `doc_id` is kept, regardless of arrival order.
    Null IDs sort last, and exactly one row is kept if duplicates also share an ID.

    `folder` stores state and checkpoints. A new instance using the same folder resumes where the
    previous one stopped, including after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        corpus_path: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._corpus = corpus_path
        self._folder = folder
        self._digest = digest

    def catch_up(self) -> None:
        """Process the files added since the last call."""
        streaming_spark = with_rocksdb_state_store(self._spark)
        documents_df = parquet_stream(streaming_spark, self._corpus, _DOCUMENT_SCHEMA)
        digests_df = documents_df.select(
            "doc_id", self._digest(_normalised_text()).alias("digest"), *_locator()
        )
        run_batches(
            digests_df, self._spark, f"{self._folder}/progress", self._log_sightings
        )
        if not Folder(self._spark, self._folder).holds("sightings"):
            return

        occurrences_df = (
            file_stream(streaming_spark)
            .schema(_OCCURRENCE_SCHEMA)
            .parquet(f"{self._folder}/sightings")
        )
        state_df = aggregate(
            occurrences_df,
            ["digest"],
            first="min(struct(batch, doc_id, file, row))",
            seen="count(*)",
        )
        state_updates_df = state_df.select("digest", "first.*", "seen")
        changes_df = occurrences_df.unionByName(
            state_updates_df, allowMissingColumns=True
        )
        run_batches(
            changes_df,
            self._spark,
            f"{self._folder}/state",
            self._log_verdicts,
            "update",
        )

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and the hex `digest` for each row processed so far."""
        return self._grouped().selectExpr(
            "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS digest"
        )

    def without_copies(self) -> DataFrame:
        """Return the corpus with known duplicates removed, preserving all columns."""
        documents_df = self._spark.read.parquet(self._corpus)
        duplicates_df = materialize(
            self._grouped().filter("NOT kept").select(*_LOCATOR_COLUMNS)
        )
        return lookup_join(
            documents_df.select(pack_columns(documents_df), *_locator()),
            duplicates_df,
            _LOCATOR_COLUMNS,
            "anti",
        ).select("document.*")

    def _log_sightings(self, digests_df: DataFrame, batch_id: int) -> None:
        digests_df.write.parquet(
            f"{self._folder}/sightings/batch={batch_id}", mode="overwrite"
        )

    def _log_verdicts(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's dedup results. `changes_df` holds its occurrences and state updates (non-null `seen`)."""
        changes_df = materialize(changes_df)
        occurrences_df = changes_df.filter("seen IS NULL")
        state_updates_df = changes_df.filter("seen IS NOT NULL")
        candidates_df = occurrences_df.join(
            state_updates_df, _LOCATOR_COLUMNS, "anti"
        ).selectExpr(*_LOCATOR_COLUMNS, "false AS is_first")
        first_occurrences_df = state_updates_df.filter("seen > 1").selectExpr(
            *_LOCATOR_COLUMNS, "true AS is_first"
        )
        texts_df = self._fetch(materialize(candidates_df.union(first_occurrences_df)))

        # Grouping by text compares every byte, and partial aggregation shuffles a repeated text only once per task.
        unmatched_df = materialize(
            aggregate(texts_df, ["text"], confirmed="max(is_first)").filter(
                "NOT confirmed"
            )
        )
        collisions_df = (
            texts_df.limit(0)
            if unmatched_df.isEmpty()
            else lookup_join(texts_df, unmatched_df, ["text"], "semi")
        )
        results_df = occurrences_df.join(collisions_df, _LOCATOR_COLUMNS, "left")
        results_df = results_df.selectExpr(
            "doc_id", "digest", *_LOCATOR_COLUMNS, "text AS colliding_text"
        )
        results_df.write.parquet(
            f"{self._folder}/verdicts/batch={batch_id}", mode="overwrite"
        )

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Join each locator to its normalised `text` from the corpus."""
        documents_df = (
            self._spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(self._corpus)
            .select("text", *_locator())
        )
        files = [
            row.file
            for row in locators_df.select("file").distinct().take(_NAMED_FILES + 1)
        ]
        if len(files) <= _NAMED_FILES:
            documents_df = documents_df.filter(col("file").isin(files))
        return lookup_join(documents_df, locators_df, _LOCATOR_COLUMNS).withColumn(
            "text", _normalised_text()
        )

    def _grouped(self) -> DataFrame:
        result_paths = (
            [f"{self._folder}/verdicts"]
            if Folder(self._spark, self._folder).holds("verdicts")
            else []
        )
        results_df = self._spark.read.schema(_DEDUP_RESULT_SCHEMA).parquet(
            *result_paths
        )
        dedup_keys = ["digest", "colliding_text"]
        groups_df = aggregate(
            results_df,
            dedup_keys,
            keeper="min(struct(doc_id IS NULL, doc_id, file, row))",
            size="count(*)",
        )
        return lookup_join(
            results_df, materialize(groups_df.filter("size > 1")), dedup_keys, "left"
        ).selectExpr(
            "*",
            "if(size IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            "size IS NULL OR (file = keeper.file AND row = keeper.row) AS kept",
        )


def deduplicate_table(spark: SparkSession, corpus_path: str) -> StreamingDeduplicator:
    """Run a deduplicator over the whole table at `corpus_path`, with fresh state in a shared scratch directory."""
    deduplicator = StreamingDeduplicator(spark, corpus_path, new_scratch_dir(spark))
    deduplicator.catch_up()
    return deduplicator


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Keep one row per group of duplicate texts, preserving all columns.

    Locators require immutable files, so the rows are first written to a scratch table.
    """
    metadata_df = documents_df.drop("text")
    packed_df = documents_df.select(
        col("doc_id").cast("long"), "text", pack_columns(metadata_df)
    )
    deduplicated_df = deduplicate_table(
        documents_df.sparkSession, write_scratch_table(packed_df)
    ).without_copies()
    return (
        deduplicated_df.select("text", "document.*")
        .select(pack_columns(documents_df))
        .select("document.*")
    )


def _normalised_text() -> Column:
    # The pattern skips single spaces, which avoids nearly all replacements.
    return regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def _locator() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]
