import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.odd_study import SELECTED_FEATURES, copy_with_transforms
from voxtriage.errors import InvalidInput
from voxtriage.models.classifiers import (
    BOOSTED,
    FOREST,
    LINEAR,
    LinearModel,
    Nodes,
    TreeModel,
)
from voxtriage.models.paths import leaf_paths, leaf_bitmasks
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.scoring import _sum_leaf_values
from voxtriage.operators.shapley import (
    ALL_COALITIONS,
    _tree_shap,
    _masked_tree_scores,
    build_coalitions,
    shapley_values,
)
from voxtriage.queries import evaluation, explanation
from voxtriage.sources.model_tables import ModelTableFolder

KEY_COLUMNS = ["model", "id", "feature"]


def _load_holdout_patients(data_dir: str) -> dict[int, dict[str, float]]:
    patients = by_hand.patients(data_dir, SELECTED_FEATURES)
    return patients[patients.held_out][SELECTED_FEATURES].to_dict("index")


def _assert_matches_exact_shapley(
    actual: pd.DataFrame, value_fn, patients: dict
) -> None:
    for patient_id, feature_values in patients.items():
        rows = actual[actual.id == patient_id]
        assert dict(zip(rows.feature, rows.shapley_value)) == pytest.approx(
            by_hand.exact_shapley_values(value_fn, feature_values), abs=1e-12
        )
    assert actual.base_value.tolist() == pytest.approx(
        [value_fn({})] * len(actual), abs=1e-12
    )
    assert (actual[actual.feature == "unused"].shapley_value == 0).all()


def test_forest_shapley_matches_exact_reference(spark, odd_dir):
    actual = explanation.forest_shapley_values(spark, odd_dir).toPandas()
    trees = by_hand.load_trees(odd_dir, "random_forest")
    patients = _load_holdout_patients(odd_dir)
    assert len(actual) == len(patients) * len(SELECTED_FEATURES)

    def evaluate_coalition(coalition: dict) -> float:
        return np.mean(
            [by_hand.expected_tree_output(tree, coalition) for tree in trees]
        )

    _assert_matches_exact_shapley(actual, evaluate_coalition, patients)


def test_shapley_is_exact_with_all_coalitions_and_close_when_sampled(spark, odd_dir):
    patients = _load_holdout_patients(odd_dir)
    models = ModelTableFolder(spark, odd_dir).load([LINEAR, BOOSTED]).models
    df = spark.createDataFrame(
        [
            (patient_id, list(features.values()))
            for patient_id, features in patients.items()
        ],
        ["id", "values"],
    )
    actual = shapley_values(
        FeatureMatrix(df, SELECTED_FEATURES), models, ALL_COALITIONS
    ).toPandas()
    exact = actual.set_index(KEY_COLUMNS).shapley_value
    sampled = (
        explanation.sampled_shapley_values(spark, odd_dir)
        .toPandas()
        .set_index(KEY_COLUMNS)
        .shapley_value
    )
    assert (
        len(sampled) == len(exact)
        and (sampled - exact).abs().sum() < 0.1 * exact.abs().sum()
    )
    background = pd.DataFrame(patients.values())
    assert len(actual) == 2 * len(patients) * len(SELECTED_FEATURES)
    for model, df in actual.groupby("model"):
        predict = by_hand.load_predict_fn(odd_dir, model)
        _assert_matches_exact_shapley(
            df,
            lambda coalition, p=predict: p(background.assign(**coalition)).mean(),
            patients,
        )


def _random_trees(
    kind: str, width: int, depths: list[int], lopsided: bool = False
) -> TreeModel:
    """Build random perfect binary trees with integer thresholds.

    If ``lopsided``, build left-deep trees that split on a different feature at each level instead.
    """
    rng, nodes = np.random.default_rng(0), []

    def build_subtree(tree_id: int, depth: int) -> int:
        node_index = len(nodes)
        nodes.append((tree_id, -1, 0.0, -1, -1, rng.random(), 0.0, rng.integers(1, 9)))
        if depth:
            feature = depth - 1 if lopsided else rng.integers(width)
            threshold = 3.0 if lopsided else rng.integers(-2, 3)
            left = build_subtree(tree_id, depth - 1)
            right = build_subtree(tree_id, 0 if lopsided else depth - 1)
            nodes[node_index] = (
                tree_id,
                feature,
                threshold,
                left,
                right,
                0.0,
                1.0,
                nodes[left][-1] + nodes[right][-1],
            )
        return node_index

    for tree_id, depth in enumerate(depths):
        build_subtree(tree_id, depth)
    features = [f"x{pos}" for pos in range(width)]
    return TreeModel(
        "m", kind, features, 0.0, "", "m", nodes=Nodes(*map(np.array, zip(*nodes)))
    )


def test_tree_shap_reuses_leaf_computation_for_identical_split_outcomes(monkeypatch):
    forest = _random_trees(FOREST, 5, [3, 3])
    rows = np.random.default_rng(1).normal(size=(4000, 5))
    exp_input_sizes, original_exp = [], np.exp
    monkeypatch.setattr(
        np, "exp", lambda x: exp_input_sizes.append(x.size) or original_exp(x)
    )
    shap_values, base_value = _tree_shap(forest, list(leaf_paths(forest)), rows)
    n_leaves, n_outcomes, n_points = 16, 8, 2
    assert 0 < sum(exp_input_sizes) <= n_leaves * n_outcomes * n_points
    np.testing.assert_allclose(
        shap_values.sum(axis=1) + base_value,
        forest.link(_sum_leaf_values(forest, rows)),
        atol=1e-12,
    )


@pytest.mark.parametrize("n_rows", [1, 255, 256])
def test_tree_shap_is_additive_on_empty_and_long_paths_and_at_thresholds(n_rows):
    forest = _random_trees(FOREST, 70, [0, 9, 70], lopsided=True)
    rows = np.random.default_rng(2).normal(scale=2, size=(n_rows, 70)).round()
    shap_values, base_value = _tree_shap(forest, list(leaf_paths(forest)), rows)
    np.testing.assert_allclose(
        shap_values.sum(axis=1) + base_value,
        forest.link(_sum_leaf_values(forest, rows)),
        atol=1e-12,
    )


@pytest.mark.parametrize("depths", [[0], [0, 1, 6, 7], [8] * 9, [2] * 30])
def test_masked_tree_scores_match_direct_scoring(depths):
    model = _random_trees(BOOSTED, 6, depths)
    rng = np.random.default_rng(3)
    rows, background = (rng.integers(-6, 7, size=(n_rows, 6)) / 2 for n_rows in (40, 7))
    masks = np.vstack([np.zeros(6, bool), np.ones(6, bool), rng.random((8, 6)) < 0.5])
    for mask, leaf_sums in zip(
        masks,
        _masked_tree_scores(list(leaf_bitmasks(model)), rows, background, masks),
        strict=True,
    ):
        masked_rows = np.where(mask, rows[:, None], background).reshape(-1, 6)
        np.testing.assert_allclose(
            leaf_sums.ravel(), _sum_leaf_values(model, masked_rows), atol=1e-12
        )


@pytest.mark.parametrize(
    "n_features, n_sets", [(2, 100), (7, 100), (30, 100), (30, 1002), (50, 150)]
)
def test_builds_requested_number_of_coalitions(n_features, n_sets):
    masks, weights = build_coalitions(n_features, n_sets, seed=0)
    assert (
        masks.shape == (n_sets, n_features)
        and len(weights) == n_sets
        and (weights > 0).all()
    )
    assert masks.any(axis=1).all() and not masks.all(axis=1).any()


@pytest.mark.parametrize(
    "n_features, n_sets", [(7, 99), (30, 40), (50, 100), (30, ALL_COALITIONS)]
)
def test_rejects_infeasible_coalition_count(spark, n_features, n_sets):
    model = LinearModel(
        "m", LINEAR, list(map(str, range(n_features))), 0.0, [1.0] * n_features
    )
    with pytest.raises(InvalidInput, match=f"uses {n_features} features"):
        shapley_values(FeatureMatrix(spark.range(0), model.features), [model], n_sets)


@pytest.mark.parametrize("data", ["tiny_dir", "small_dir"])
def test_100_coalitions_approximate_1000_permutations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = by_hand.load_feature_names(data_dir)
    holdout = by_hand.patients(data_dir, features).query("held_out")[features]
    for model, group in (
        explanation.sampled_shapley_values(spark, data_dir).toPandas().groupby("model")
    ):
        predict, sample = by_hand.load_predict_fn(data_dir, model), holdout.tail(6)
        expected = np.array(
            [
                by_hand.shapley_by_permutations(predict, row, holdout.head(50))
                for row in sample.values
            ]
        )
        actual = group.pivot(index="id", columns="feature", values="shapley_value").loc[
            sample.index, features
        ]
        assert np.abs(actual.values - expected).sum() < 0.3 * np.abs(expected).sum()
        assert group.base_value.tolist() == pytest.approx(
            [predict(holdout.head(50)).mean()] * len(group)
        )


@pytest.mark.parametrize(
    "query", [explanation.forest_shapley_values, explanation.sampled_shapley_values]
)
def test_shapley_values_and_base_value_sum_to_probability(spark, small_dir, query):
    per_patient = query(spark, small_dir).toPandas().groupby(["model", "id"])
    totals = per_patient.shapley_value.sum() + per_patient.base_value.first()
    scores = (
        evaluation.score_patients(spark, small_dir)
        .toPandas()
        .set_index(["model", "id"])
    )
    np.testing.assert_allclose(totals, scores.probability[totals.index], atol=1e-10)


@pytest.mark.parametrize(
    "weights, expected",
    [([0.0, 0.0], [0, 0]), ([0.0, 2.0], [0, by_hand.sigmoid(2) - 0.5])],
)
def test_shapley_handles_models_using_zero_or_one_feature(spark, weights, expected):
    df = spark.createDataFrame(
        [(1, [5.0, 1.0]), (2, [7.0, -1.0])], "id long, values array<double>"
    )
    actual = shapley_values(
        FeatureMatrix(df, ["a", "b"]),
        [LinearModel("m", LINEAR, ["a", "b"], 0.0, weights)],
    )
    assert [
        row.shapley_value for row in actual.where("id = 1").sort("pos").collect()
    ] == pytest.approx(expected)


def test_forest_shapley_summary_matches_pandas(spark, odd_dir):
    shap_values = explanation.forest_shapley_values(spark, odd_dir).toPandas()
    shap_values = shap_values.pivot(
        index="id", columns="feature", values="shapley_value"
    )[SELECTED_FEATURES]
    feature_values = pd.DataFrame.from_dict(
        _load_holdout_patients(odd_dir), "index"
    ).drop(columns="unused")
    actual = (
        explanation.shapley_summary(spark, odd_dir)
        .toPandas()
        .set_index("feature")
        .loc[SELECTED_FEATURES]
    )
    np.testing.assert_allclose(
        actual.mean_abs_shapley, shap_values.abs().mean(), atol=1e-12
    )
    np.testing.assert_allclose(actual.mean_shapley, shap_values.mean(), atol=1e-12)
    np.testing.assert_allclose(
        actual.direction,
        feature_values.corrwith(shap_values)[SELECTED_FEATURES],
        atol=1e-9,
    )
    np.testing.assert_array_equal(
        actual.place, shap_values.abs().mean().rank(ascending=False, method="first")
    )


@pytest.mark.parametrize(
    "query", [explanation.shapley_summary, explanation.sampled_shapley_values]
)
def test_empty_input_returns_no_rows(spark, odd_dir, tmp_path, query):
    assert (
        query(
            spark,
            copy_with_transforms(odd_dir, tmp_path, recordings=lambda table: table[:0]),
        ).collect()
        == []
    )
