"""Test tuning, promotion, recalibration and report sections against naive reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from tests.odd_study import SELECTED_FEATURES
from voxtriage.operators.calibration import fit_calibrations, with_calibrated
from voxtriage.plans.catalog import import_models
from voxtriage.queries import folder


@pytest.fixture(scope="module")
def recordings(spark, odd_dir):
    return folder.recordings(spark, odd_dir).select(
        "id", *[f"`{name}`" for name in SELECTED_FEATURES], "twin", "mirror", "class"
    )


def _reference_isotonic_fit(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list[float]]:
    """Fit isotonic regression with the max-min formula, returning the distinct scores and their fitted values."""
    unique_scores = np.unique(scores)
    cum_counts = np.cumsum([0, *((scores == score).sum() for score in unique_scores)])
    cum_positives = np.cumsum(
        [0, *(labels[scores == score].sum() for score in unique_scores)]
    )

    def min_interval_mean(start: int, i: int) -> float:
        return (
            (cum_positives[i + 1 :] - cum_positives[start])
            / (cum_counts[i + 1 :] - cum_counts[start])
        ).min()

    return unique_scores, [
        max(min_interval_mean(start, i) for start in range(i + 1))
        for i in range(len(unique_scores))
    ]


def test_calibrated_probability_is_null_for_empty_training_set(spark):
    scored = spark.createDataFrame(
        [("m", 1, 0.5)], "model string, class int, probability double"
    )
    assert (
        with_calibrated(scored, fit_calibrations(scored.limit(0))).first().calibrated
        is None
    )
