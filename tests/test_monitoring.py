"""Tests for model comparison, drift and repeatability against their statistical definitions."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from voxtriage.operators.drift import weekly_drift
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.queries import exploration, requests, trial


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_paired_auc_difference_matches_brute_force_delong(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores = by_hand.table(data_dir, "trial_scores")
    means = (
        scores[scores["class"].isin([0, 1]) & scores.score.between(0, 1)]
        .groupby(["model", "id"])[["class", "score"]]
        .mean()
    )
    patients_by_model = dict(
        iter(
            means[means["class"].isin([0, 1])].round(12).reset_index().groupby("model")
        )
    )
    actual = {
        row[:2]: row[2:]
        for row in trial.paired_auc_difference(spark, data_dir).collect()
    }
    assert sorted(actual) == list(combinations(sorted(patients_by_model), 2))
    for (model_a, model_b), row in actual.items():
        paired = patients_by_model[model_a].merge(
            patients_by_model[model_b], on=["id", "class"]
        )
        positive, negative = (
            paired[paired["class"] == label][["score_x", "score_y"]].values
            for label in (1, 0)
        )
        concordance = (np.sign(positive[:, None] - negative) + 1) / 2
        expected = [None] * 5
        diff = concordance[..., 0] - concordance[..., 1]
        if diff.size:
            expected[:3] = *concordance.mean(axis=(0, 1)), diff.mean()
        if min(diff.shape) > 1:
            std_error = math.sqrt(
                sum(
                    diff.mean(axis).var(ddof=1) / diff.shape[1 - axis]
                    for axis in (0, 1)
                )
            )
            expected[3:] = std_error, (
                math.erfc(abs(diff.mean()) / std_error / math.sqrt(2))
                if std_error
                else None
            )
        assert row == pytest.approx((*diff.shape, *expected), abs=1e-10)


def test_drift_matches_reference_ks_statistic_and_mean_shift(spark, small_dir):
    recordings = by_hand.table(small_dir, "recordings")
    timestamps = (
        by_hand.table(small_dir, "predict_requests")
        .groupby("request_id")
        .received_at.first()
    )
    valid_ids = (
        requests.validate_requests(spark, small_dir)
        .where("status = 'ok'")
        .select("request_id")
    )
    request_features = (
        requests.request_feature_vectors(spark, small_dir)
        .join(valid_ids, "request_id")
        .toPandas()
    )
    groups = request_features.groupby(
        [
            timestamps[request_features.request_id]
            .dt.to_period("W")
            .dt.start_time.dt.date.values,
            "feature",
        ]
    )
    actual = {
        row[:2]: row[2:] for row in requests.request_drift(spark, small_dir).collect()
    }
    assert len(actual) == len(groups)
    for (week, feature), rows in groups:
        sample, baseline = (
            rows.feature_value.values,
            recordings[feature][np.isfinite(recordings[feature])].values,
        )
        ecdfs = [
            (values <= np.r_[sample, baseline][:, None]).mean(axis=1)
            for values in (sample, baseline)
        ]
        expected = (
            len(sample),
            len(baseline),
            np.abs(np.subtract(*ecdfs)).max(),
            (sample.mean() - baseline.mean()) / baseline.std(),
        )
        assert actual[week, feature] == pytest.approx(expected, abs=1e-9)


def test_drift_handles_constant_or_empty_baseline(spark):
    sunday_night = "timestamp_ntz'2024-03-10 23:59:59' as received_at"
    requests_df = spark.range(4).selectExpr(
        sunday_night, "array(id * 0.1D, 1) as values"
    )
    baseline_df = spark.range(3).selectExpr("array(0.1D, null) as values")
    actual = weekly_drift(
        *(FeatureMatrix(df, ["flat", "never"]) for df in (requests_df, baseline_df))
    )
    monday = pd.Timestamp("2024-03-04").date()
    assert sorted(actual.collect()) == [
        (monday, "flat", 4, 3, 0.5, None),
        (monday, "never", 4, 0, None, None),
    ]


def test_repeatability_matches_one_way_anova(spark, odd_dir):
    recordings = (
        by_hand.table(odd_dir, "recordings")
        .replace([np.inf, -np.inf], np.nan)
        .dropna(subset="id")
    )
    actual = {
        row.feature: row[1:]
        for row in exploration.feature_repeatability(spark, odd_dir).collect()
    }
    assert (
        actual.pop("never") == (0, 0, None, None)
        and len(actual) == len(recordings.columns) - 3
    )
    for feature, row in actual.items():
        values = recordings.set_index("id")[feature].dropna()
        means = values.groupby("id").transform("mean")
        sizes = values.groupby("id").size()
        n, k, icc = len(values), len(sizes), None
        ms_within = ((values - means) ** 2).sum() / (n - k) if n > k else None
        if 1 < k < n and values.nunique() > 1:
            ms_between = ((means - values.mean()) ** 2).sum() / (k - 1)
            m = (n - (sizes**2).sum() / n) / (k - 1)
            icc = (ms_between - ms_within) / (ms_between + (m - 1) * ms_within)
        assert row == pytest.approx(
            (k, n, ms_within and math.sqrt(ms_within), icc), abs=1e-10
        )
