"""Simple, unoptimized single-machine reference implementations of logic that can't be expressed in SQL."""

import hashlib
import math
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_feature_names(data_dir: str) -> list[str]:
    return table(data_dir, "feature_list").sort_values("pos").feature.tolist()


def patients(data_dir: str, required_columns: list[str] = ()) -> pd.DataFrame:
    """Return the means for each diagnosed patient in shuffled order, with ``held_out`` and ``fold`` columns."""
    means = (
        table(data_dir, "recordings")
        .replace([np.inf, -np.inf], np.nan)
        .groupby("id")
        .mean()
    )
    means.index = means.index.astype(int)
    diagnosed = means.index[means["class"].isin([0, 1])]
    shuffled = means.loc[
        sorted(
            diagnosed,
            key=lambda patient: hashlib.md5(f"10:{patient}".encode()).hexdigest(),
        )
    ]
    positions = np.arange(len(shuffled))
    split = shuffled.copy().assign(
        held_out=positions < math.ceil(len(positions) / 5), fold=positions % 5
    )
    return split.dropna(subset=list(required_columns))


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def sigmoid(score):
    return (1 + np.tanh(score / 2)) / 2


def _weighted_design(features, labels) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    labels = np.asarray(labels, dtype=int)
    return (
        np.c_[np.ones(len(labels)), features],
        labels,
        len(labels) / (2 * np.bincount(labels))[labels],
    )


def reference_logistic_loss(coefficients: np.ndarray, features, labels) -> float:
    """Compute the class-weighted, L2-regularized logistic loss. The first coefficient is the intercept."""
    design, labels, weights = _weighted_design(features, labels)
    return (coefficients[1:] ** 2).sum() / 2 + weights @ np.logaddexp(
        0, (1 - 2 * labels) * (design @ coefficients)
    )


def fit_reference_logistic(features, labels) -> np.ndarray:
    """Fit a logistic regression using a fixed quadratic upper bound on the loss, which is slow but can't overshoot."""
    design, labels, weights = _weighted_design(features, labels)
    penalty = np.r_[0.0, np.ones(design.shape[1] - 1)]
    inverse_hessian_bound = np.linalg.inv(
        (design.T * weights) @ design / 4 + np.diag(penalty)
    )
    coefficients = np.zeros(design.shape[1])
    for _ in range(20_000):
        gradient = (
            weights * (sigmoid(design @ coefficients) - labels)
        ) @ design + penalty * coefficients
        coefficients -= inverse_hessian_bound @ gradient
    return coefficients


def reference_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: list[str]
) -> pd.Series:
    intercept, *weights = fit_reference_logistic(train_df[features], train_df["class"])
    return sigmoid(intercept + test_df[features] @ np.array(weights))


def load_trees(data_dir: str, model: str) -> list[dict]:
    nodes = table(data_dir, "tree_nodes")
    return [
        {row.node: row for row in rows.itertuples()}
        for _, rows in nodes[nodes.model == model].groupby("tree")
    ]


def expected_tree_output(tree: dict, known_features: dict, node_id: int = 0):
    """Return the expected leaf value, using the cover-weighted mean of both children for unknown features."""
    node = tree[node_id]
    if node.is_leaf:
        return node.leaf_value
    left, right = (
        expected_tree_output(tree, known_features, child)
        for child in (node.left_node, node.right_node)
    )
    if node.feature in known_features:
        return np.where(known_features[node.feature] <= node.threshold, left, right)
    return (
        tree[node.left_node].cover * left + tree[node.right_node].cover * right
    ) / node.cover


def load_predict_fn(data_dir: str, model: str) -> Callable[[pd.DataFrame], np.ndarray]:
    """Load a saved linear or boosted model as a function that predicts probabilities."""
    intercept = table(data_dir, "saved_models").set_index("model").intercept[model]
    weights = table(data_dir, "model_weights")
    ensemble = load_trees(data_dir, model)
    coefs = weights[weights.model == model].set_index("feature").weight.to_dict()

    def predict(df: pd.DataFrame) -> np.ndarray:
        features = dict(zip(df.columns, np.ascontiguousarray(df.values.T)))
        terms = [coef * features[name] for name, coef in coefs.items()] + [
            expected_tree_output(t, features) for t in ensemble
        ]
        return sigmoid(intercept + sum(terms))

    return predict


def shapley_by_permutations(
    predict: Callable, patient: np.ndarray, background: pd.DataFrame
) -> np.ndarray:
    """Estimate Shapley values as each feature's mean marginal contribution over about 1,000 random permutations.

    Each permutation replaces a background row's values with the patient's, one feature at a time.
    """
    baselines = np.tile(background.values, (1000 // len(background), 1))
    n_features = len(patient)
    ranks = np.random.default_rng(0).random(baselines.shape).argsort(axis=1)
    inputs = np.where(
        ranks[:, None] < np.arange(n_features + 1)[:, None], patient, baselines[:, None]
    )
    preds = predict(
        pd.DataFrame(inputs.reshape(-1, n_features), columns=background.columns)
    ).reshape(len(baselines), -1)
    return np.take_along_axis(np.diff(preds), ranks, axis=1).mean(axis=0)


def exact_shapley_values(
    value_fn: Callable[[dict[str, float]], float], patient: dict[str, float]
) -> dict[str, float]:
    """Compute exact Shapley values by evaluating ``value_fn`` on every subset of the patient's features."""
    names = list(patient)
    values = dict.fromkeys(patient, 0.0)
    for mask in product([False, True], repeat=len(names)):
        subset = {name: patient[name] for name, present in zip(names, mask) if present}
        scaled_value = value_fn(subset) / len(names)
        for name in names:
            n_others = len(subset) - (name in subset)
            values[name] += (
                scaled_value if name in subset else -scaled_value
            ) / math.comb(len(names) - 1, n_others)
    return values
