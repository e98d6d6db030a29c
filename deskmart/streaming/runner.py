"""Helpers for running a streaming query over all available data in idempotent micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskmart.operators.combine import empty_frame
from deskmart.session import clone_session
from deskmart.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], object]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Clone the session with a RocksDB state store and changelog checkpointing, for streams with growing state."""
    return clone_session(spark, _ROCKSDB_SETTINGS)


def run_batches(
    stream: DataFrame,
    spark: SparkSession,
    checkpoint_dir: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Call `write_batch` with each available micro-batch of `stream`, bound to `spark`, and its batch ID.

    Spark replays the last batch after a failure, so `write_batch` must be idempotent.
    Batches are not cached and are recomputed on every action.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to `spark`. The stream's own session may have adaptive query
        # execution (AQE), and therefore skew join handling, disabled.
        write_batch(empty_frame(spark, batch_df.schema).union(batch_df), batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Process all available micro-batches, checkpointing in the warehouse under `checkpoint_name`."""
    run_batches(
        stream,
        warehouse.spark,
        warehouse.path(f"checkpoints/{checkpoint_name}"),
        write_batch,
        output_mode,
    )
