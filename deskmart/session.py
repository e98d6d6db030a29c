"""Spark session configuration, the shared checkpoint directory, and safe lineage truncation."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# These settings only affect performance and cleanup, not job results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("deskmart").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` overridden by `settings`, leaving `spark` unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    runtime_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if initial_conf.get(name) != value
    }
    for name, value in {**runtime_conf, **settings}.items():
        session.conf.set(name, value)
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    Clusters must set `spark.checkpoint.dir`. Local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="deskmart-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/deskmart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # A checkpoint retains Spark's size estimate, which every join multiplies. In iterative jobs the
    # estimate would grow until query planning stalls, so drop the statistics once they are unrealistic.
    query_execution = checkpointed_df._jdf.queryExecution()
    if int(str(query_execution.logical().stats().sizeInBytes())) < 2**64:
        return checkpointed_df
    jvm_session = df.sparkSession._jsparkSession
    return DataFrame(
        jvm_session.internalCreateDataFrame(
            query_execution.toRdd(), checkpointed_df._jdf.schema(), False
        ),
        df.sparkSession,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
