"""Tests for correlations, feature pruning and quantiles."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from voxtriage.errors import InvalidInput
from voxtriage.functions.arrays import to_lists
from voxtriage.operators.correlation import (
    Cohorts,
    _compute_partition_moments,
    pairwise_correlations,
)
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.patients import diagnosed_patient_means
from voxtriage.operators.selection import (
    CorrelatedPairs,
    select_top_k_features,
    compute_selection_stats,
)
from voxtriage.queries import exploration
from voxtriage.runtime import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING


def test_correlations_match_pandas_for_overlapping_cohorts_across_partitions(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 70)) + rng.normal(size=(400, 1))
    values[rng.random(values.shape) < 0.2] = np.nan
    values[:, 1], values[1:, 2], values[5, 3] = 0.1, np.nan, 1e5
    values[:, 4] = np.where(np.isnan(values[:, 5]), rng.normal(size=400), 0.7)
    pdf = pd.DataFrame(values).add_prefix("x").assign(part=np.arange(400) % 3)
    shifted_df = spark.createDataFrame(pdf.assign(x0=pdf.x0 + 1e6)).repartition(7)
    cohort_parts = [{0}, {1, 2}, {0, 1, 2}]

    matrix = FeatureMatrix.from_wide(shifted_df, list(pdf.columns[:-1]), ["part"])
    actual = pairwise_correlations(
        matrix, Cohorts(F.col("part"), cohort_parts)
    ).toPandas()

    assert len(actual) == 3 * 70 * 71 // 2
    for cohort, pairs in actual.groupby("cohort"):
        cohort_pdf = pdf[pdf.part.isin(cohort_parts[cohort])].drop(columns="part")
        non_null = cohort_pdf.notna().to_numpy(dtype=int)
        np.testing.assert_array_equal(
            pairs.n, (non_null.T @ non_null)[pairs.a, pairs.b]
        )
        np.testing.assert_allclose(
            pairs.r, cohort_pdf.corr().to_numpy()[pairs.a, pairs.b], atol=1e-9
        )


def _measure_scan_peak_bytes(n_rows: int, width: int) -> int:
    values = np.random.default_rng(0).normal(size=(n_rows, width))
    batch = pa.record_batch(
        {"part": np.zeros(n_rows, np.int32), "values": to_lists(values)}
    )
    tracemalloc.start()
    try:
        list(_compute_partition_moments(iter([batch]), width))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_correlation_peak_memory_does_not_scale_with_row_count():
    assert _measure_scan_peak_bytes(20_000, width=200) < 1.2 * _measure_scan_peak_bytes(
        2_000, width=200
    )


def test_arrow_batch_size_is_capped_for_wide_rows_unless_set_in_session(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = spark.range(5000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 750) as `values`"
    )
    matrix = FeatureMatrix(df, [f"x{pos}" for pos in range(750)])
    spark.conf.set(ARROW_BATCH_SETTING, "1000000")
    pairwise_correlations(matrix)
    assert spark.conf.get(ARROW_BATCH_SETTING) == "1000000"
    spark.conf.unset(ARROW_BATCH_SETTING)
    pairwise_correlations(matrix)
    assert (
        df.mapInArrow(measure_batch_sizes, "size long").agg(F.max("size")).first()[0]
        < 1.1 * ARROW_BATCH_BYTES
    )


def test_correlations_match_pandas_when_partition_spans_many_chunks(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(12_000, 6)) + rng.normal(size=(12_000, 1))
    values[rng.random(values.shape) < 0.2] = np.nan
    values[:, 1], values[:9000, 2], values[7000, 3] = 0.1, np.nan, 1e5
    values[:, 4] = np.where(np.isnan(values[:, 5]), rng.normal(size=12_000), 0.7)
    pdf = pd.DataFrame(values).add_prefix("x")
    matrix = FeatureMatrix.from_wide(
        spark.createDataFrame(pdf).coalesce(1), list(pdf.columns)
    )

    pairs = pairwise_correlations(matrix).toPandas()

    non_null = pdf.notna().to_numpy(dtype=int)
    assert len(pairs) == 21
    np.testing.assert_array_equal(pairs.n, (non_null.T @ non_null)[pairs.a, pairs.b])
    np.testing.assert_allclose(
        pairs.r, pdf.corr().to_numpy()[pairs.a, pairs.b], atol=1e-12
    )


def test_rounding_error_in_constant_feature_mean_is_not_treated_as_variance(spark):
    # Patient 12 has nearly all the rows, so their mean has by far the largest rounding error.
    recordings_df = spark.range(500_000, numPartitions=1).selectExpr(
        "least(id, 12) as id"
    )
    recordings_df = recordings_df.selectExpr(
        "id", "0.1D as flat", "0.1D as flat_too", "id as rising", "id % 2 as class"
    )
    [stats] = compute_selection_stats(diagnosed_patient_means(recordings_df))
    assert list(stats.chi2) == ["rising"]
    assert stats.pairs.prune().kept == ["rising", "flat_too", "flat"]


@given(
    st.lists(st.sampled_from([-0.9, 0.0, 0.7, 0.71, 1.0]), min_size=49, max_size=49),
    st.booleans(),
)
def test_pruning_matches_greedy_reference(correlations, absolute):
    names = list("abcdefg")
    r = {
        (a, b): correlations[7 * i + j]
        for i, a in enumerate(names)
        for j, b in enumerate(names)
        if i < j
    }
    candidates, expected = names, []
    while candidates:
        head, *rest = candidates
        expected.insert(0, head)
        candidates = [
            name
            for name in rest
            if (abs(r[head, name]) if absolute else r[head, name]) <= 0.7
        ]
    pairs = CorrelatedPairs(
        names, {b: [(a, r[a, b]) for a in names if a < b] for b in names}
    )
    assert pairs.prune(0.7, absolute).kept == expected


def test_top_k_preserves_order_and_prefers_later_feature_on_ties():
    scores = {"a": 2.0, "b": 1.0, "c": 1.0, "d": 0.0}
    assert select_top_k_features(list("abcde"), scores, 2) == ["a", "c"]
    assert select_top_k_features(list("abcde"), scores, 4) == list("abcd")
    assert select_top_k_features(list("abcde"), scores, 9) == list("abcde")
    with pytest.raises(InvalidInput):
        select_top_k_features(["a"], scores, 0)


def _assert_quantiles_within_a_percent(
    actual: pd.DataFrame, recordings: pd.DataFrame
) -> None:
    assert len(actual) == 2 * (recordings.shape[1] - 2)
    by_class = dict(list(recordings.groupby("class")))
    for feature, label, n_values, *estimates in actual.itertuples(index=False):
        values = (
            by_class[label][feature].to_numpy(dtype=float)
            if label in by_class
            else np.array([])
        )
        values = values[np.isfinite(values)]
        assert n_values == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            if n_values == 0:
                assert np.isnan(estimate)
            else:
                assert estimate in values
                assert (values < estimate).mean() <= quantile + 0.01 and (
                    values <= estimate
                ).mean() >= quantile - 0.01


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approximate_feature_quantiles_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = exploration.approx_feature_quantiles(spark, data_dir).toPandas()
    _assert_quantiles_within_a_percent(actual, by_hand.table(data_dir, "recordings"))
