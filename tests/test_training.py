"""Test fitted models against the exact optimum where one exists, and on holdout metrics otherwise."""

import json

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from tests import by_hand
from tests.odd_study import SELECTED_FEATURES, copy_with_transforms
from voxtriage.errors import InvalidInput
from voxtriage.models.logistic import fit_logistic
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.scoring import score
from voxtriage.plans.preprocess import split_patients
from voxtriage.queries import folder, requests, training
from voxtriage.study import MODEL_NAMES


def _load_train_test_split(
    data_dir: str, features: list[str]
) -> tuple[pd.DataFrame, pd.DataFrame]:
    patients = by_hand.patients(data_dir, features)
    return patients[~patients.held_out], patients[patients.held_out]


def _assert_probabilities(actual: pd.DataFrame, expected: pd.Series) -> None:
    assert dict(zip(actual.id, actual.probability)) == pytest.approx(
        expected.to_dict(), abs=1e-4
    )


@pytest.fixture(scope="module")
def odd_training(spark, odd_dir) -> FeatureMatrix:
    return split_patients(folder.recordings(spark, odd_dir), SELECTED_FEATURES).training


@pytest.fixture(scope="module")
def one_class_dir(odd_dir, tmp_path_factory) -> str:
    transforms = {"recordings": lambda table: table.filter(pc.field("class") == 1)}
    return copy_with_transforms(
        odd_dir, tmp_path_factory.mktemp("one_class"), **transforms
    )


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_logistic_regression_converges_to_minimum_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = by_hand.load_feature_names(data_dir)
    actual = (
        training.train_logistic_regression(spark, data_dir)
        .toPandas()
        .sort_values("pos")
    )
    train_df, _ = _load_train_test_split(data_dir, features)
    train_data = train_df[features], train_df["class"]
    assert actual.term.tolist() == ["(intercept)", *features]
    min_loss = by_hand.reference_logistic_loss(
        by_hand.fit_reference_logistic(*train_data), *train_data
    )
    assert by_hand.reference_logistic_loss(
        actual.coefficient.to_numpy(), *train_data
    ) == pytest.approx(min_loss, rel=1e-7)


def test_gradient_is_zero_with_outliers_duplicates_and_redundant_features(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(60) % 3 // 2
    copies = np.arange(60) % 4 + 1
    values = (
        rng.normal(size=(60, 5)) * [1e-6, 1, 1e3, 0, 1]
        + np.outer(labels, [0, 1, 1e4, 0, 0])
        + 5
    )
    values[:, 4], values[2, 1] = values[:, 1], 1e7
    rows = zip(labels.tolist(), copies.tolist(), values.tolist())
    matrix = FeatureMatrix(
        spark.createDataFrame(rows, "class int, copies long, values array<double>"),
        list("abcde"),
    )

    model = fit_logistic(matrix)

    values = values.repeat(copies, axis=0)
    labels = labels.repeat(copies)
    residuals = by_hand.sigmoid(model.intercept + values @ model.weights) - labels
    weighted_residuals = residuals * len(labels) / (2 * np.bincount(labels))[labels]
    np.testing.assert_allclose(
        np.r_[weighted_residuals @ values + model.weights, weighted_residuals.sum()],
        0,
        atol=1e-7,
    )


def test_scaled_logistic_regression_uses_training_min_max(spark, odd_dir):
    train_df, test_df = _load_train_test_split(odd_dir, SELECTED_FEATURES)
    train_min = train_df[SELECTED_FEATURES].min()
    train_max = train_df[SELECTED_FEATURES].max()
    train_df, test_df = (
        ((df[SELECTED_FEATURES] - train_min) / (train_max - train_min)).join(
            df["class"]
        )
        for df in (train_df, test_df)
    )
    actual = training.train_scaled_logistic_regression(spark, odd_dir).toPandas()
    _assert_probabilities(
        actual, by_hand.reference_probabilities(train_df, test_df, SELECTED_FEATURES)
    )


def test_cross_validation_returns_out_of_fold_predictions(spark, odd_dir):
    actual = training.cross_validation(spark, odd_dir).toPandas()
    patients = by_hand.patients(odd_dir, SELECTED_FEATURES)
    for fold, validation_df in patients.groupby("fold"):
        expected = by_hand.reference_probabilities(
            patients[patients.fold != fold], validation_df, SELECTED_FEATURES
        )
        _assert_probabilities(actual[actual.fold == fold], expected)


def test_feature_count_sweep_matches_reference(spark, small_dir):
    actual = training.feature_count_sweep(spark, small_dir).collect()
    assert sorted(row.k for row in actual) == [5, 10, 20, 30, 50]
    for row in actual:
        train_df, test_df = _load_train_test_split(small_dir, row.selected)
        reference_probs = by_hand.reference_probabilities(
            train_df, test_df, row.selected
        )
        assert (len(row.selected), row.n_training, row.n_validation) == (
            row.k,
            len(train_df),
            len(test_df),
        )
        assert row.roc_auc == pytest.approx(
            by_hand.auc(test_df["class"], reference_probs), abs=0.005
        )


def test_learning_curve_reports_expected_split_sizes_and_auc(spark, large_dir):
    features = by_hand.load_feature_names(large_dir)
    (train_df, test_df), actual = (
        _load_train_test_split(large_dir, features),
        training.learning_curve(spark, large_dir).collect(),
    )
    assert len(actual) == 8
    for row in actual:
        assert (row.n_training, row.n_validation) == (
            np.ceil(len(train_df) * row.pct / 100),
            len(test_df),
        )
        if row.model == "random_forest":
            assert row.roc_auc >= 0.8
        else:
            reference_probs = by_hand.reference_probabilities(
                train_df.head(row.n_training), test_df, features
            )
            assert row.roc_auc == pytest.approx(
                by_hand.auc(test_df["class"], reference_probs), abs=0.001
            )


@pytest.fixture(scope="module")
def noisy_patients(spark) -> FeatureMatrix:
    values = ", ".join(f"hash(id, {feature}) / 2e9 + class / 4" for feature in range(9))
    df = spark.range(9000).selectExpr(
        "id", "int(id % 3 > 0) as class", f"array({values}) as values"
    )
    return FeatureMatrix(df, list("abcdefghi"))


@pytest.mark.parametrize(
    "query, floor",
    [(training.train_random_forest, 0.85), (training.train_gradient_boosting, 0.8)],
)
def test_ensembles_meet_minimum_holdout_auc(spark, large_dir, query, floor):
    actual, (_, test_df) = query(spark, large_dir).toPandas(), _load_train_test_split(
        large_dir, by_hand.load_feature_names(large_dir)
    )
    assert dict(zip(actual.id, actual["class"])) == test_df["class"].to_dict()
    assert (
        actual.probability.between(0, 1).all()
        and (actual.prediction == (actual.probability > 0.5)).all()
    )
    assert by_hand.auc(actual["class"], actual.probability) >= floor


def test_train_job_meets_minimum_holdout_auc(spark, large_dir):
    actual = training.train_job(spark, large_dir).toPandas()
    auc_by_model = {
        model: by_hand.auc(group["class"], group.probability)
        for model, group in actual.groupby("model")
    }
    assert set(auc_by_model) == set(MODEL_NAMES) and min(auc_by_model.values()) >= 0.8
    assert set(actual.id) <= set(_load_train_test_split(large_dir, [])[1].index)


def test_trains_single_model_with_custom_options(spark, large_dir):
    actual = training.train_one_model_job(spark, large_dir).toPandas()
    patients = by_hand.patients(large_dir)
    holdout_ids = patients.index[: -(-len(patients) // 4)]
    assert set(actual.id) <= set(holdout_ids) and len(actual) > 0.9 * len(holdout_ids)
    assert (
        set(actual.model) == {"logistic_regression"}
        and by_hand.auc(actual["class"], actual.probability) >= 0.8
    )


def test_retrained_models_score_logged_requests(spark, odd_dir):
    actual = (
        training.retrain_and_serve(spark, odd_dir).toPandas().set_index("request_id")
    )
    baseline = (
        requests.validate_requests(spark, odd_dir).toPandas().set_index("request_id")
    )
    assert (
        actual.status.to_dict()
        == baseline.status.replace("unavailable", "ok").to_dict()
    )

    scored = actual[actual.status == "ok"]
    bodies = (
        by_hand.table(odd_dir, "predict_requests")
        .drop_duplicates()
        .set_index("request_id")
        .body[scored.index]
    )
    features_df = pd.DataFrame(
        [json.loads(body)["features"] for body in bodies], scored.index
    )
    reference_probs = by_hand.reference_probabilities(
        _load_train_test_split(odd_dir, SELECTED_FEATURES)[0],
        features_df,
        SELECTED_FEATURES,
    )
    min_correlations = {
        "logistic_regression": 0.9999,
        "random_forest": 0.6,
        "gradient_boosting": 0.6,
    }
    for model, min_correlation in min_correlations.items():
        assert (
            scored[scored.model == model].probability_positive.corr(reference_probs)
            >= min_correlation
        )


@pytest.mark.parametrize(
    "name",
    [
        "train_job",
        "train_logistic_regression",
        "train_scaled_logistic_regression",
        "train_random_forest",
    ],
)
def test_training_on_single_class_raises_invalid_input(spark, one_class_dir, name):
    with pytest.raises(InvalidInput, match="both classes"):
        getattr(training, name)(spark, one_class_dir)


@pytest.mark.parametrize(
    "name", ["cross_validation", "feature_count_sweep", "learning_curve"]
)
def test_model_studies_return_nulls_for_single_class(spark, one_class_dir, name):
    assert {
        row[-1] for row in getattr(training, name)(spark, one_class_dir).collect()
    } == {None}
