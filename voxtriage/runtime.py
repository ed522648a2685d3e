"""Spark runtime utilities: shared scratch space, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxtriage.errors import InvalidInput

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lower than Spark's 64 MB default because executors hold several off-heap copies of each Arrow batch.
ARROW_BATCH_BYTES = 8 << 20

# Cap the task count to bound shuffle size when each task emits a multi-megabyte summary.
# Beyond the cap, larger inputs result in longer tasks.
MAX_SUMMARY_TASKS = 16384

# These settings must be applied at session startup. They do not affect results.
SESSION_SETTINGS = {
    # Jobs generate more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Full explain output and Python call-site capture are slow for plans with hundreds of columns.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.config(map=SESSION_SETTINGS)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``ARROW_BATCH_BYTES``, unless a limit is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise InvalidInput(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="voxtriage-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory without creating it."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, giving downstream plans column pruning and accurate size statistics."""
    staging_dir = scratch_folder(frame.sparkSession, "staged")
    frame.write.parquet(staging_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def spread(stored: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before work that is expensive relative to its input size.

    Counting partitions triggers the plan's shuffles, so only use this on materialized or written DataFrames.
    """
    n_cores = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored
        if stored.rdd.getNumPartitions() >= n_cores
        else stored.repartition(n_cores)
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame (e.g. one row per feature) as a local relation that needs no Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )
