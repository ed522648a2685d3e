"""Distributed order statistics and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.runtime import materialize

# Hash keys are uniform, so a hex prefix of this length splits any table into at most 4,096 evenly sized buckets.
BUCKET_DIGITS = 3

# The first letter after the hex digits, so it sorts above every hex key.
HEX_KEY_UPPER_BOUND = "g"


def find_key_cutoff(
    rows: DataFrame, key: Column, quota_fn: Callable[[int], int]
) -> str:
    """Return an exclusive upper bound that selects exactly the lowest ``quota_fn(n)`` of n distinct hex keys.

    Counts keys per prefix bucket, then repeats within the bucket containing the cutoff. This takes three
    aggregations for billions of rows and avoids a global sort.
    """
    keys = rows.select(key.alias("key"))
    prefix = ""
    quota = None
    while True:
        bucket = F.substring("key", 1, len(prefix) + BUCKET_DIGITS).alias("bucket")
        buckets = (
            keys.where(F.col("key").startswith(prefix))
            .groupBy(bucket)
            .count()
            .toArrow()
            .sort_by("bucket")
        )
        offsets = np.cumsum([0, *buckets["count"].to_pylist()])
        quota = quota_fn(int(offsets[-1])) if quota is None else quota
        if quota >= offsets[-1]:
            return HEX_KEY_UPPER_BOUND
        cutoff_idx = int(np.searchsorted(offsets, quota, side="right")) - 1
        cutoff = buckets["bucket"][cutoff_idx].as_py()
        quota = quota - offsets[cutoff_idx]
        if quota == 0 or cutoff == prefix:
            return cutoff
        prefix = cutoff


def with_place(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``place``, the zero-based global row number when ordered by a unique hex hash key."""
    bucketed = rows.withColumn("_bucket", F.substring(key, 1, BUCKET_DIGITS))
    # The unpartitioned window and the broadcast are safe because there is only one row per bucket.
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias(
                "_offset"
            ),
        )
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn("place", F.col("_offset") + rank_in_bucket)
        .drop("_bucket", "_offset")
    )


def with_slice(rows: DataFrame, by: Sequence[str], order: Column) -> DataFrame:
    """Range-partition the rows and add the partition id as ``slice``, which follows ``order`` within each group.

    Spark derives the boundaries from the data, so large groups split evenly even when their values are skewed.
    """
    return rows.repartitionByRange(*by, order).withColumn(
        "slice", F.spark_partition_id()
    )


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add a running total ``<col>_so_far`` and a group total ``<col>_total`` for each of ``sum_cols``.

    Running totals are computed within each range partition, then offset by the total of the preceding partitions.
    Group keys must be non-null, and ``order`` must have no ties.
    """
    # Materialize so that both sides of the join below see the same partition boundaries.
    partitioned = materialize(with_slice(rows, by, order))
    window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(*by, "slice")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *by,
            "slice",
            *[
                (F.sum(name).over(window.orderBy("slice")) - F.col(name)).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ],
            *[F.sum(name).over(window).alias(f"{name}_total") for name in sum_cols],
        )
    )
    slice_window = (
        Window.partitionBy(*by, "slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*by, "slice"])
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far")
                + F.sum(name).over(slice_window)
                for name in sum_cols
            }
        )
        .drop("slice")
    )
