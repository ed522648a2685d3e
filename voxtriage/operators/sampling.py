"""Train/validation splits, fold assignment, sampling and class balancing.

All randomness comes from hashing a seed and an id, so results are reproducible across jobs and independent of
row order, partitioning and task retries.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import random_sort_key
from voxtriage.operators.ranking import find_key_cutoff, with_place
from voxtriage.study import (
    N_FOLDS,
    RESAMPLE_SEED,
    SPLIT_SEED,
    TEST_SIZE,
    TRAINING,
    VALIDATION,
)


@dataclass(frozen=True)
class Holdout:
    """A split defined by a predicate on id: patients whose random sort key is below ``cutoff`` are held out.

    The predicate needs no join and is pushed down below the aggregation, so evaluation shuffles only held-out patients.
    """

    seed: int
    cutoff: str

    def is_validation(self) -> Column:
        return random_sort_key(self.seed) < self.cutoff

    def is_training(self) -> Column:
        return ~self.is_validation()

    def split(self) -> Column:
        return _split_name(self.is_validation())


def _split_name(is_validation: Column) -> Column:
    return F.when(is_validation, VALIDATION).otherwise(TRAINING)


def _exact_fraction(test_size: float) -> Fraction:
    if not 0 < test_size < 1:
        raise InvalidInput(f"test_size has to lie between 0 and 1, not at {test_size}.")
    return Fraction(str(test_size))


def find_holdout(
    patients: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED
) -> Holdout:
    """Return an unstratified split that holds out exactly ceil(test_size * n) of the n patients."""
    fraction = _exact_fraction(test_size)
    return Holdout(
        seed,
        find_key_cutoff(
            patients, random_sort_key(seed), lambda n: math.ceil(fraction * n)
        ),
    )


def is_sampled(patients: DataFrame, size: int, seed: int = SPLIT_SEED) -> Column:
    """Return a predicate on id that selects ``size`` random patients, or all of them if there are fewer."""
    return random_sort_key(seed) < find_key_cutoff(
        patients, random_sort_key(seed), lambda _: size
    )


def class_sizes(patients: DataFrame) -> tuple[int, int]:
    """Return the row counts of class 0 and class 1."""
    return tuple(
        patients.agg(*[F.count_if(F.col("class") == label) for label in (0, 1)]).first()
    )


def with_stratified_split(
    patients: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``split`` column that holds out exactly ceil(test_size * n) patients, stratified by class."""
    sizes = class_sizes(patients)
    n_holdout = math.ceil(_exact_fraction(test_size) * sum(sizes))
    n_holdout_positive = round(Fraction(n_holdout * sizes[1], max(sum(sizes), 1)))
    in_sample_0, in_sample_1 = (
        is_sampled(patients.where(F.col("class") == label), sample_size, seed)
        for label, sample_size in enumerate(
            (n_holdout - n_holdout_positive, n_holdout_positive)
        )
    )
    return patients.withColumn(
        "split",
        _split_name(F.when(F.col("class") == 1, in_sample_1).otherwise(in_sample_0)),
    )


def with_fold(
    patients: DataFrame, n_folds: int = N_FOLDS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``fold``, assigned round-robin in random order so that fold sizes differ by at most one."""
    return (
        with_place(patients, random_sort_key(seed))
        .withColumn("fold", (F.col("place") % n_folds).cast("int"))
        .drop("place")
    )


def sample_patients(
    patients: DataFrame, size: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Sample ``size`` patients without replacement, or all if there are fewer. Each task emits only its top-k rows."""
    return patients.orderBy(random_sort_key(seed)).limit(size)


def balanced_weight(sizes: tuple[int, int]) -> Column:
    """Return sample weights that sum to the row count and give each class present the same total weight."""
    n_classes = sum(size > 0 for size in sizes)
    negative_weight, positive_weight = (
        sum(sizes) / (n_classes * size) if size else 0.0 for size in sizes
    )
    return F.when(F.col("class") == 1, positive_weight).otherwise(negative_weight)


def require_both_classes(sizes: tuple[int, int]) -> None:
    if min(sizes) == 0:
        raise InvalidInput(
            f"Training needs patients of both classes, but has {sizes[0]} of class 0 and {sizes[1]} of class 1."
        )


def with_copies(
    patients: DataFrame, sizes: tuple[int, int], seed: int = RESAMPLE_SEED
) -> DataFrame:
    """Add ``copies``, the replication count that balances the classes by random oversampling.

    Each patient gets 1, plus the number of times they are sampled, with replacement, from the minority class.
    """
    require_both_classes(sizes)
    is_minority = F.col("class") == sizes.index(min(sizes))
    draw_counts = (
        patients.sparkSession.range(max(sizes) - min(sizes))
        .groupBy(
            F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(min(sizes))).alias("place")
        )
        .agg(F.count("*").alias("times_drawn"))
    )
    minority = (
        with_place(patients.where(is_minority), random_sort_key(f"resample {seed}"))
        .join(draw_counts, "place", "left")
        .select(
            *patients.columns, (1 + F.coalesce("times_drawn", F.lit(0))).alias("copies")
        )
    )
    return minority.unionByName(
        patients.where(~is_minority).withColumn("copies", F.lit(1))
    )


def repeat_copies(patients: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, with a zero-based index in ``copy``."""
    return patients.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    ).drop("copies")
