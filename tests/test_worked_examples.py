"""Test results against hand-computed values and for invariance under input transformations."""

import numpy as np
import pytest
from voxtriage.models.classifiers import LINEAR, LinearModel
from voxtriage.operators import importance, metrics, selection
from voxtriage.operators.correlation import feature_pair_correlations
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.patients import diagnosed_patient_means
from voxtriage.plans.selection_studies import selection_stability, trace_preprocessing
from voxtriage.queries import folder
from voxtriage.sources.model_tables import ModelTables


@pytest.fixture(scope="module")
def plain_study(spark):
    """20 patients with two recordings each. ``copy`` is perfectly correlated with ``telling``; ``flat`` is constant."""
    patients = spark.range(40).selectExpr("id div 2 as id", "int(id >= 10) as class")
    return patients.selectExpr(
        "id",
        "class + id / 100 as telling",
        "2 * telling as copy",
        "1.0D as flat",
        "class",
    )


def test_minmax_scaling_and_chi2_match_hand_computed_values(spark):
    # x scales to 0, 1/4, 3/4 and 1. The observed sums are 1/4 (class 0) and 7/4 (class 1); both expected sums are 1.
    rows = [
        (label, [x, 1e3 * x - 5, 7.0])
        for label, x in [(0, 2.0), (0, 3.0), (1, 5.0), (1, 6.0)]
    ]
    patients = FeatureMatrix(
        spark.createDataFrame(rows, "class int, values array<double>"),
        ["x", "rescaled", "flat"],
    )
    scaled = selection.minmax_scale(patients.cells()).sort("pos", "value").collect()
    assert [row.scaled for row in scaled] == [0, 0.25, 0.75, 1] * 2 + [0] * 4
    ranking = (
        selection.chi2_ranking(patients.cells(), patients.features)
        .sort("place")
        .collect()
    )
    assert ranking == [
        ("rescaled", 4, 1.125, 1),
        ("x", 4, 1.125, 2),
        ("flat", 4, None, 3),
    ]


def test_low_variance_feature_with_large_offset_is_not_treated_as_constant(spark):
    recordings = spark.range(300).selectExpr(
        "id div 3 as id", "id * 1e-7D as small", "int(id >= 150) as class"
    )
    recordings = recordings.selectExpr(
        "*", "small + 2e6 as shifted", "2e6 + 0.1D as flat"
    )
    patients = diagnosed_patient_means(recordings).materialize()
    correlations = {
        (row.feature_a, row.feature_b): row.r
        for row in feature_pair_correlations(patients).collect()
    }
    assert correlations == {
        ("small", "shifted"): pytest.approx(1),
        ("small", "flat"): None,
        ("shifted", "flat"): None,
    }
    [chi2] = selection.chi2_by_feature(patients)
    assert chi2 == pytest.approx(
        {"small": chi2["small"], "shifted": chi2["small"]}, rel=1e-3
    )
    max_scaled = (
        selection.minmax_scale(patients.cells())
        .groupBy("feature")
        .max("scaled")
        .collect()
    )
    assert dict(max_scaled) == {"small": 1, "shifted": 1, "flat": 0}


def test_classification_report_and_calibration_match_hand_computed_values(spark):
    rows = [("m", 1, 0.95), ("m", 1, 1.0), ("m", 1, 0.5), ("m", 0, 0.55), ("m", 0, 0.0)]
    scored = spark.createDataFrame(rows, "model string, class int, score double")
    report_rows = metrics.classification_report(
        metrics.confusion_counts(scored)
    ).collect()
    expected = [
        (0.5, 0.5, 0.5, 2),
        (*[2 / 3] * 3, 3),
        (None, None, 0.6, 5),
        (*[7 / 12] * 3, 5),
        (0.6, 0.6, 0.6, 5),
    ]
    assert [row[2:] for row in report_rows] == list(map(pytest.approx, expected))
    bins = metrics.calibration_table(scored).drop("model").sort("bin").collect()
    np.testing.assert_allclose(
        bins, [(0, 1, 0, 0, 0), (5, 2, 0.525, 0.5, 0.27625), (9, 2, 0.975, 1, 0.00125)]
    )


def test_feature_importance_uses_absolute_weights_and_normalized_gain(spark):
    # Normalized gain is a=3/4, b=1/4 in tree 0 and b=1 in tree 1. Tree 2 has no gain and is excluded from the mean.
    nodes = [
        (0, False, "a", 3.0),
        (0, False, "b", 1.0),
        (1, False, "b", 0.1),
        (2, True, "", 0.0),
    ]
    models = [("line", "linear", list("cba")), ("wood", "forest", list("abc"))]
    weights = [("line", "a", -2.0), ("line", "b", 1.0), ("line", "c", 2.0)]
    tables = ModelTables(
        spark.createDataFrame(models, ["model", "kind", "features"]),
        spark.createDataFrame(weights, ["model", "feature", "weight"]),
        spark.createDataFrame(
            [("wood", *node) for node in nodes],
            ["model", "tree", "is_leaf", "feature", "gain"],
        ),
    )
    importance_df = importance.feature_importance(tables)
    assert sorted(importance.top_features(importance_df, 2).collect()) == [
        ("line", 1, "c", 2.0),
        ("line", 2, "a", 2.0),
        ("wood", 1, "b", 0.625),
        ("wood", 2, "a", 0.375),
    ]
    least_important = importance.top_features(importance_df, 1, least=True)
    assert sorted(least_important.collect()) == [
        ("line", 1, "b", 1.0),
        ("wood", 1, "c", 0.0),
    ]


def test_permutation_importance_is_nonzero_only_for_used_feature(spark):
    df = spark.range(2000).selectExpr(
        "id", "int(id % 2) as class", "array(double(id % 2), id) as values"
    )
    model = LinearModel("m", LINEAR, ["used", "ignored"], 0.0, [1.0, 0.0])
    actual = (
        importance.permutation_importance(FeatureMatrix(df, model.features), [model])
        .sort("feature")
        .collect()
    )
    assert actual[0] == ("m", "ignored", 1.0, 0.0) and actual[1][2:] == pytest.approx(
        (0.5, 0.5), abs=0.05
    )


def test_correlated_feature_is_pruned_in_every_fold(plain_study):
    assert selection_stability(plain_study, k=1).collect() == [("telling", 5, 5)]


def test_preprocessing_trace_reports_counts_per_step(spark, plain_study):
    steps = {
        row.step: row[2:]
        for row in trace_preprocessing(plain_study, k=1).steps(spark).collect()
    }
    assert list(steps.values())[:4] == [(3, 10, 30), (3, 5, 15), (2, 5, 15), (1, 5, 15)]
    assert sum(steps["validation"][1:]) == 4 and list(
        np.add(steps["validation"], steps["training"])[1:]
    ) == [5, 15]
    assert steps["oversampled"][1:] == (steps["training"][2],) * 2
