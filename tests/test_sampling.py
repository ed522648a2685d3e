import hashlib
import math
from bisect import bisect_left

import numpy as np
import pytest

from tests import by_hand
from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import random_sort_key
from voxtriage.operators import sampling
from voxtriage.operators.ranking import find_key_cutoff, with_place
from voxtriage.queries import splits


def _make_patients_df(spark, n_patients: int, n_partitions: int = 3):
    return spark.range(n_patients, numPartitions=n_partitions).selectExpr(
        "id", "int(id % 4 > 0) as class"
    )


def test_ranks_match_global_sort_with_many_keys_per_bucket(spark):
    keys = [
        hashlib.md5(f"10:{patient_id}".encode()).hexdigest()
        for patient_id in range(300_000)
    ]
    df = spark.range(len(keys))
    sorted_keys = sorted(keys)
    for target_count in (0, 1, 77_777, 77_778, len(keys)):
        assert (
            bisect_left(
                sorted_keys,
                find_key_cutoff(
                    df, random_sort_key(10), lambda _, count=target_count: count
                ),
            )
            == target_count
        )
    ranks = with_place(df, random_sort_key(10)).toArrow().sort_by("place")
    np.testing.assert_array_equal(ranks["place"], np.arange(len(keys)))
    np.testing.assert_array_equal(ranks["id"], np.argsort(keys))


@pytest.mark.parametrize(
    "size, share, held_out",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (252, 0.2, 51), (100, 0.07, 7)],
)
def test_holdout_size_is_exact(spark, size, share, held_out):
    patients_df = _make_patients_df(spark, size)
    assert (
        patients_df.where(
            sampling.find_holdout(patients_df, share).is_validation()
        ).count()
        == held_out
    )


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_rejects_out_of_range_test_size(spark, share):
    with pytest.raises(InvalidInput, match="test_size"):
        sampling.find_holdout(_make_patients_df(spark, 5), share)


def test_different_seeds_produce_different_splits(spark, odd_dir):
    first, second = (
        set(splits.train_validation_split(spark, odd_dir, seed=seed).collect())
        for seed in (10, 11)
    )
    assert first != second


def test_stratified_split_preserves_class_proportions(spark, odd_dir):
    actual = splits.stratified_split(spark, odd_dir).toPandas()
    patients = by_hand.patients(odd_dir)
    assert dict(zip(actual.id, actual["class"])) == patients["class"].to_dict()
    holdout = actual[actual.split == "validation"]
    assert len(holdout) == math.ceil(len(patients) / 5)
    for label in (0, 1):
        assert (
            abs(
                (holdout["class"] == label).sum()
                - (patients["class"] == label).mean() * len(holdout)
            )
            < 1
        )


def test_sampling_is_independent_of_partitioning(spark):
    def split_and_oversample(n_partitions: int) -> set:
        patients_df = sampling.with_stratified_split(
            _make_patients_df(spark, 400, n_partitions)
        )
        return set(sampling.with_copies(patients_df, (100, 300)).collect())

    assert split_and_oversample(1) == split_and_oversample(7)


def test_oversampling_samples_with_replacement(spark):
    oversampled = sampling.with_copies(
        _make_patients_df(spark, 40_000), (10_000, 30_000)
    ).toPandas()
    extra_copies = oversampled[oversampled["class"] == 0].copies - 1
    assert oversampled.groupby("class").copies.sum().tolist() == [30_000, 30_000]
    assert extra_copies.var() == pytest.approx(2, rel=0.05)
    assert (extra_copies == 0).mean() == pytest.approx(math.exp(-2), abs=0.01)


def test_oversampling_skips_balanced_classes_and_rejects_single_class(spark):
    balanced_df = spark.range(6).selectExpr("id", "int(id % 2) as class")
    assert [
        row.copies for row in sampling.with_copies(balanced_df, (3, 3)).collect()
    ] == [1] * 6
    with pytest.raises(InvalidInput, match="both classes"):
        sampling.with_copies(balanced_df.where("class = 1"), (0, 3))


def test_oversampled_table_contains_exactly_the_training_patients(spark, odd_dir):
    actual = splits.oversample_minority(spark, odd_dir).toPandas()
    patients = by_hand.patients(odd_dir)
    train_patients = patients[~patients.held_out]
    assert dict(zip(actual.id, actual["class"])) == train_patients["class"].to_dict()
    assert (
        actual.groupby("class").copies.sum().tolist()
        == [train_patients["class"].sum()] * 2
    )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_background_sample_is_capped_at_50_validation_patients(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = splits.sample_validation_patients(spark, data_dir).toPandas()
    patients = by_hand.patients(data_dir)
    assert sorted(actual.id) == sorted(patients.index[patients.held_out])
    assert actual.sampled.sum() == min(50, len(actual))
