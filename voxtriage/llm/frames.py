"""Shared helpers for corpus operators: applying UDFs to text and joining results back to the source rows."""

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voxtriage.runtime import limit_arrow_batch_size, materialize_as_parquet

# Composite join key of document id and text hash, so rows with duplicate ids don't match each other's results.
ROW_KEY = ["doc", "version"]

# Approximate amount of text that a task converts to Python objects at a time, regardless of Arrow batch size.
SLICE_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_version_hash(id_col: str, text_col: str) -> Column:
    """Hash the text to distinguish rows with the same id. Null ids can be numerous, so they use a 64-bit hash."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(
        F.hash(text_col)
    )


def row_key(id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(id_col).alias("doc"),
        text_version_hash(id_col, text_col).alias("version"),
    ]


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate a struct once per row, and add its fields as columns."""
    struct_col = temp_column_name()
    return (
        df.withColumn(struct_col, struct_expr)
        .withColumns({field: F.col(struct_col)[field] for field in field_names})
        .drop(struct_col)
    )


def join_on_row_key(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``results``, which must be unique on ``ROW_KEY``, onto ``docs``. Unmatched rows get nulls."""
    result_col = temp_column_name()
    version_col = temp_column_name()
    result = F.col(result_col)
    join_condition = result["doc"].eqNullSafe(F.col(id_col)) & (
        result["version"] == F.col(version_col)
    )
    # Hash before the join so the text column is only shuffled if it is used downstream.
    return (
        docs.withColumn(version_col, text_version_hash(id_col, text_col))
        .join(results.select(F.struct("*").alias(result_col)), join_condition, "left")
        .withColumns(
            {field: result[field] for field in results.columns if field not in ROW_KEY}
        )
        .drop(result_col, version_col)
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and let Spark clean up its upstream shuffle files.

    Downstream steps then survive executor loss, get accurate size statistics, and can use skew join optimization on
    the result. Local disks only hold shuffle files for one step at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def sliced_udf(
    result_type: str, make_kernel: Callable[[], Callable[..., list]]
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes slices of about ``SLICE_BYTES`` of its first argument (a string or array).

    ``make_kernel`` is called once per task. The kernel receives one list per argument and returns one value per row.
    Sets the session's Arrow batch size to ``runtime.ARROW_BATCH_BYTES`` unless it is already configured.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            length_func = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            slice_ids = (
                np.cumsum(length_func(columns[0]).fill_null(0).to_numpy())
                // SLICE_BYTES
            )
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, stop in pairwise([*starts, len(slice_ids)]):
                yield pa.array(
                    kernel(*(column[start:stop].to_pylist() for column in columns)),
                    arrow_type,
                )
        # Python workers are reused across tasks, so release this task's model and caches.
        del kernel
        gc.collect()
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)


def text_udf(result_type: str, row_func: Callable) -> Callable[..., Column]:
    """Create a ``sliced_udf`` that calls ``row_func`` with each row's values."""
    return sliced_udf(
        result_type, lambda: lambda *columns: list(map(row_func, *columns))
    )
