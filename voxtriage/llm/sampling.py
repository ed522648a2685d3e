"""Deterministic hash-based sampling that is stable across task retries and repartitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.llm.frames import checkpoint_to_storage


def hash_to_uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(1 << 53)


def sample_per_group(df: DataFrame, n_rows: int, group_col: str) -> DataFrame:
    """Return up to ``n_rows`` rows per group, choosing those with the lowest ``draw``. The input is scanned twice.

    A ``draw`` threshold derived from the group size prefilters each group, so only slightly more rows than needed are
    sorted.
    """
    return (
        df.join(checkpoint_to_storage(df.groupBy(group_col).count()), group_col)
        .where(F.col("draw") * F.col("count") < 1.2 * n_rows + 100)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(group_col).orderBy("draw"))
        )
        .where(F.col("place") <= n_rows)
        .select(df.columns)
    )
