"""Single-scan Pearson correlation of all feature pairs, using pairwise-complete observations.

``pyspark.ml.stat.Correlation`` doesn't support pairwise deletion of missing values, and Spark can't plan a ``corr``
aggregate for each of several hundred thousand pairs. Instead, each task aggregates its rows into per-pair moments
with four matrix products, one chunk at a time. The moments are shuffled and merged by stripe (a contiguous range
of pairs), so a task's memory use and shuffle output are independent of its row count.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.arrays import chunks, to_matrix
from voxtriage.functions.columns import ROUNDING_TOLERANCE, name_at
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.runtime import MAX_SUMMARY_TASKS, limit_arrow_batch_size

PAIRS_PER_STRIPE = 2048

# Computing moments makes several copies of the rows, so cap the chunk size regardless of the Arrow batch size.
ROWS_PER_BATCH = 1536

# Relative cancellation error that can remain after subtracting the squared mean from a constant's sum of squares.
CANCELLATION_TOLERANCE = 1e-13

# The rows of a moments array: count, both means, both sums of squared deviations, sum of deviation cross products.
N_MOMENTS = 6


@dataclass(frozen=True)
class Cohorts:
    """Overlapping sets of rows that are analysed separately in a single scan.

    ``part`` assigns each row a small zero-based id, such as its fold; ``members[i]`` lists the parts in cohort ``i``.
    """

    part: Column
    members: Sequence[Collection[int]]

    @staticmethod
    def everyone() -> "Cohorts":
        return Cohorts(F.lit(0), [{0}])


def pairwise_correlations(
    matrix: FeatureMatrix, cohorts: Cohorts | None = None
) -> DataFrame:
    """Return one row (cohort, a, b, n, r) per cohort and pair of feature indices a <= b.

    ``n`` counts the rows where both features are finite. ``r`` is null if either is constant on those rows.
    Sets the session's Arrow batch size to ``runtime.ARROW_BATCH_BYTES`` unless it is already configured.
    """
    limit_arrow_batch_size(matrix.spark)
    cohorts = cohorts or Cohorts.everyone()
    width = len(matrix.features)
    members = cohorts.members

    def finalize_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _finalize_stripe(key[0].as_py(), batches, width, members)

    return (
        matrix.rows.select(cohorts.part.cast("int").alias("part"), "values")
        .coalesce(MAX_SUMMARY_TASKS)
        .mapInArrow(
            partial(_compute_partition_moments, width=width),
            "first_pair long, part int, moments binary",
        )
        .groupBy("first_pair")
        .applyInArrow(finalize_group, "cohort int, a int, b int, n long, r double")
    )


def feature_pair_correlations(matrix: FeatureMatrix) -> DataFrame:
    """Return the correlation of each pair of distinct features, with the lower-indexed one as ``feature_a``."""
    return (
        pairwise_correlations(matrix)
        .where("a < b")
        .select(
            name_at(matrix.features, "a").alias("feature_a"),
            name_at(matrix.features, "b").alias("feature_b"),
            "n",
            "r",
        )
    )


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Compute the moments of a batch of rows, with one column per feature pair in the upper triangle."""
    width = values.shape[1]
    is_finite = np.isfinite(values)
    # Centre on the median to keep the sums numerically stable despite large offsets and outliers.
    sorted_values = np.sort(np.where(is_finite, values, np.nan), axis=0)
    median = np.nan_to_num(sorted_values[is_finite.sum(axis=0) // 2, np.arange(width)])
    centred = np.where(is_finite, values - median, 0.0)
    mask = is_finite.astype(float)

    count = mask.T @ mask
    total = centred.T @ mask
    cross_product = centred.T @ centred
    sum_squares = np.square(centred, out=centred).T @ mask
    del centred, mask
    offset = total / np.maximum(count, 1.0)
    sum_sq_dev = sum_squares - total * offset
    sum_sq_dev[sum_sq_dev <= CANCELLATION_TOLERANCE * sum_squares] = 0.0
    cross_product -= total * offset.T
    del total, sum_squares
    mean = offset + median[:, None]
    # If a feature is constant on a pair's rows, its mean must equal that constant exactly in every batch.
    needs_correction = (sum_sq_dev == 0) & (offset != 0)
    for column in np.flatnonzero(needs_correction.any(axis=1)):
        observed = sorted_values[: is_finite[:, column].sum(), column]
        nearest = np.searchsorted(
            (observed[:-1] + observed[1:]) / 2, mean[column, needs_correction[column]]
        )
        mean[column, needs_correction[column]] = observed[nearest]

    upper_triangle = np.triu(np.ones((width, width), dtype=bool))
    moments = np.empty((N_MOMENTS, width * (width + 1) // 2))
    for row, moment in zip(
        moments, (count, mean, mean.T, sum_sq_dev, sum_sq_dev.T, cross_product)
    ):
        row[:] = moment[upper_triangle]
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    merged = left + right
    right_fraction = right[0] / np.maximum(merged[0], 1.0)
    delta = right[1:3] - left[1:3]
    weight = left[0] * right_fraction
    merged[1:3] = np.where(left[0] > 0, left[1:3] + delta * right_fraction, right[1:3])
    merged[3:5] += delta * delta * weight
    merged[5] += delta[0] * delta[1] * weight
    return merged


def _accumulate_moments(
    by_part: dict[int, np.ndarray], part: int, moments: np.ndarray
) -> None:
    by_part[part] = (
        _merge_moments(by_part[part], moments) if part in by_part else moments
    )


def _add_to_stripes(
    stripes: dict[int, dict[int, np.ndarray]], part: int, moments: np.ndarray
) -> None:
    for start in range(0, moments.shape[1], PAIRS_PER_STRIPE):
        _accumulate_moments(
            stripes.setdefault(start, {}),
            part,
            moments[:, start : start + PAIRS_PER_STRIPE].copy(),
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    stripes: dict[int, dict[int, np.ndarray]] = {}
    for batch in batches:
        parts = batch["part"].to_numpy()
        for part in np.unique(parts):
            for indices in chunks(np.flatnonzero(parts == part), ROWS_PER_BATCH):
                _add_to_stripes(
                    stripes,
                    int(part),
                    _compute_moments(to_matrix(batch["values"].take(indices), width)),
                )
    for first_pair, by_part in stripes.items():
        yield pa.record_batch(
            {
                "first_pair": pa.array([first_pair] * len(by_part), pa.int64()),
                "part": pa.array(list(by_part), pa.int32()),
                "moments": [moments.tobytes() for moments in by_part.values()],
            }
        )


def _finalize_stripe(
    first_pair: int,
    batches: Iterator[pa.RecordBatch],
    width: int,
    members: Sequence[Collection[int]],
) -> Iterator[pa.RecordBatch]:
    by_part: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, moments in zip(batch["part"].to_pylist(), batch["moments"]):
            _accumulate_moments(
                by_part, part, np.frombuffer(moments.as_buffer()).reshape(N_MOMENTS, -1)
            )
    zero_moments = np.zeros_like(next(iter(by_part.values())))

    pair_indices = first_pair + np.arange(zero_moments.shape[1])
    row_starts = np.cumsum([0, *range(width, 1, -1)])
    a = np.searchsorted(row_starts, pair_indices, side="right") - 1
    b = a + pair_indices - row_starts[a]

    for cohort, parts in enumerate(members):
        moments = reduce(
            _merge_moments, [by_part.get(part, zero_moments) for part in sorted(parts)]
        )
        count = moments[0]
        means = moments[1:3]
        sum_sq_dev = moments[3:5]
        cross_product = moments[5]
        is_defined = (sum_sq_dev > count * (ROUNDING_TOLERANCE * means) ** 2).all(
            axis=0
        )
        r = np.clip(
            cross_product / np.where(is_defined, np.sqrt(sum_sq_dev).prod(axis=0), 1.0),
            -1.0,
            1.0,
        )
        yield pa.record_batch(
            {
                "cohort": np.full(len(pair_indices), cohort, np.int32),
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "n": count.astype(np.int64),
                "r": pa.array(np.where(a == b, 1.0, r), mask=~is_defined),
            }
        )
