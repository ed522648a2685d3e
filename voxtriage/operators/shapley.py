"""Shapley values: how much each feature moves a patient's probability away from a base value.

Patients are spread over the cluster and explained in Arrow batches. The model and the few background patients
travel with the tasks, so the thousands of mixed inputs per patient are never rows, let alone shuffled. Patients who
fare alike in the tests of a leaf or a tree get the same from it, so that is worked out once for all of them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.arrays import chunks, to_lists, to_matrix
from voxtriage.functions.columns import TIE_DECIMALS, name_at, has_nonzero_range
from voxtriage.models.classifiers import FOREST, LinearModel, Model, TreeModel
from voxtriage.models.paths import (
    LeafBitmasks,
    Paths,
    RankedRows,
    leaf_paths,
    leaf_bitmasks,
)
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.sampling import sample_patients
from voxtriage.runtime import spread
from voxtriage.study import BACKGROUND_SIZE, MODEL_SEED

N_COALITIONS = 100

# A smaller budget would leave the regression barely determined, and is refused.
COALITIONS_PER_FEATURE = 3

# The budget that asks for exact values, by trying every set of features.
ALL_COALITIONS = None
MAX_ENUMERATED_FEATURES = 10

MAX_BACKGROUND_SIZE = 1000

# The more patients are explained together, the more of them share the work. This is half a default Arrow batch.
PATIENT_BATCH_SIZE = 5000

# The most pairs of a patient and a background patient that are mixed at a time.
MASKED_SAMPLE_BATCH_SIZE = 250_000

# Maps rows of feature values to their Shapley values and the base value.
Explainer = Callable[[np.ndarray], tuple[np.ndarray, float]]


def _tree_shap(
    forest: TreeModel, bundles: Sequence[Paths], rows: np.ndarray
) -> tuple[np.ndarray, float]:
    """Exact values for the game in which splits on absent features average their children by cover.

    A leaf's worth is a product with one factor per tested feature. If every feature is present with chance t,
    a feature's expected effect is a polynomial in t whose integral over [0, 1] is its Shapley value (Owen,
    1972), and a few Gauss-Legendre points integrate it without error.
    """
    ranked = RankedRows.of(rows)
    values = np.zeros(rows.T.shape)
    base = 0.0
    for paths in bundles:
        base += paths.value @ paths.share.prod(axis=1)
        points, weights = np.polynomial.legendre.leggauss(
            paths.feature.shape[1] // 2 + 1
        )
        chance = (points + 1) / 2
        weights = paths.value[:, None, None] * weights / 2
        share = paths.share[..., None]
        if_failed = share * (1 - chance)
        if_passed = if_failed + chance
        log_gain = np.log(if_passed / if_failed).mT
        log_floor = np.log(if_failed).sum(axis=1)[..., None]
        passing = weights * (1 - share) / if_passed
        failing = -weights / (1 - chance)
        for leaf, (passed, way_of_row) in enumerate(paths.outcomes(ranked)):
            reach = np.exp(log_gain[leaf] @ passed + log_floor[leaf])
            effects = np.where(passed, passing[leaf] @ reach, failing[leaf] @ reach)
            for feature, effect in zip(paths.feature[leaf].tolist(), effects):
                values[feature] += effect.take(way_of_row)
    return forest.link(values.T), forest.link(base)


def _balanced_coalitions(
    n_players: int, size: int, n_sets: int, generator: np.random.Generator
) -> np.ndarray:
    """Masks of equally large sets in which all features, and all pairs of them, occur about equally often."""
    masks = np.zeros((n_sets, n_players), dtype=bool)
    meetings = np.zeros((n_players, n_players))
    for mask in masks:
        cost = meetings.diagonal() + generator.random(n_players)
        for _ in range(size):
            member = np.where(mask, np.inf, cost).argmin()
            mask[member] = True
            cost += 2 * meetings[member]
        meetings += np.outer(mask, mask)
    return masks


def _validate_coalition_count(model: Model, n_sets: int | None) -> None:
    n_players = len(model.used_positions())
    if n_sets is ALL_COALITIONS:
        if n_players > MAX_ENUMERATED_FEATURES:
            raise InvalidInput(
                f"Model {model.name} uses {n_players} features, too many to try all sets of."
            )
    elif n_sets % 2 or n_sets < COALITIONS_PER_FEATURE * n_players:
        raise InvalidInput(
            f"Model {model.name} uses {n_players} features, so n_sets has to be an even number of at least"
            f" {COALITIONS_PER_FEATURE * n_players}, not {n_sets}."
        )


def build_coalitions(
    n_players: int, n_sets: int | None, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Masks of exactly ``n_sets`` feature sets, or of ``ALL_SETS``, and their regression weights.

    The weights follow Lundberg and Lee (2017). The set sizes are Gauss-Legendre points, the sets are balanced, and each
    comes with its complement; this has less than half the error of random sets. Fewer than two features have no sets
    but the empty and the full one.
    """
    if n_sets is ALL_COALITIONS or n_players < 2:
        masks = np.array(list(product([False, True], repeat=n_players)), dtype=bool)[
            1:-1
        ]
        return masks, np.array(
            [1 / math.comb(n_players - 2, size - 1) for size in masks.sum(axis=1)]
        )
    generator = np.random.default_rng(seed)
    n_sizes = max(n_sets // (4 * n_players), 1)
    points, weights = (
        half[:n_sizes] for half in np.polynomial.legendre.leggauss(2 * n_sizes)
    )
    sizes, same_size = np.unique(
        1 + ((points + 1) / 2 * (n_players - 1)).astype(int), return_inverse=True
    )
    counts = np.bincount(same_size[np.arange(n_sets // 2) % n_sizes])
    masks = np.vstack(
        [
            _balanced_coalitions(n_players, size, count, generator)
            for size, count in zip(sizes, counts)
        ]
    )
    weights = np.repeat(
        np.bincount(same_size, weights) / (counts * sizes * (n_players - sizes)), counts
    )
    return np.vstack([masks, ~masks]), np.tile(weights, 2)


def _masked_linear_scores(
    model: LinearModel, rows: np.ndarray, background: np.ndarray, masks: np.ndarray
) -> Iterator[np.ndarray]:
    own, others = (
        ((part - model.origin) * model.slopes).T for part in (rows, background)
    )
    return ((mask @ own)[:, None] + ~mask @ others for mask in masks)


def _masked_tree_scores(
    bundles: Sequence[LeafBitmasks],
    rows: np.ndarray,
    background: np.ndarray,
    masks: np.ndarray,
) -> Iterator[np.ndarray]:
    """Mask by mask, the sum of the leaves that each row reaches when mixed with each background row.

    A mix reaches a leaf if neither side fails a test on the features that it supplies.
    """
    sides = [
        (words, words.reachable(rows, masks), words.reachable(background, ~masks))
        for words in bundles
    ]
    for _ in masks:
        totals = np.zeros((len(rows), len(background)))
        for words, own_side, other_side in sides:
            for word, (own, others) in enumerate(zip(next(own_side), next(other_side))):
                way_of_row, ways = pd.factorize(own)
                totals += words.value_left(word, ways[:, None] & others).take(
                    way_of_row, axis=0
                )
        yield totals


def _build_kernel_explainer(
    model: Model, background: np.ndarray, n_sets: int | None, seed: int
) -> Explainer:
    """Estimates for the game in which absent features take the values of each background patient in turn.

    All patients share the feature sets, so the weighted least-squares fit is one fixed linear map. It only
    redistributes an even split of the total, which therefore stays exact. Unused features get 0.
    """
    players = model.used_positions()
    sets, weights = build_coalitions(len(players), n_sets, seed)
    even = np.full(len(players), 1 / max(len(players), 1))
    root = np.sqrt(weights)
    redistribute = (
        np.linalg.pinv(root[:, None] * (sets - (sets @ even)[:, None]), rcond=1e-10)
        * root
    )
    masks = np.zeros((len(sets) + 2, len(model.features)), dtype=bool)
    masks[1], masks[2:, players] = True, sets
    is_linear = isinstance(model, LinearModel)
    mixes = (
        partial(_masked_linear_scores, model)
        if is_linear
        else partial(_masked_tree_scores, list(leaf_bitmasks(model)))
    )

    def worth_of(rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                model.link(totals).mean(axis=1)
                for totals in mixes(rows, background, masks)
            ]
        )

    def explain(rows: np.ndarray) -> tuple[np.ndarray, float]:
        worth = np.vstack(
            [
                worth_of(some)
                for some in chunks(rows, MASKED_SAMPLE_BATCH_SIZE // len(background))
            ]
        )
        base, values = worth[0, 0], np.zeros(rows.shape)
        even_split = np.outer(worth[:, 1] - base, even)
        values[:, players] = (
            even_split + (worth[:, 2:] - base - even_split @ sets.T) @ redistribute.T
        )
        return values, base

    return explain


def _sample_background(patients: FeatureMatrix, size: int) -> np.ndarray:
    if not 0 < size <= MAX_BACKGROUND_SIZE:
        raise InvalidInput(
            f"A background has 1 to {MAX_BACKGROUND_SIZE} patients, not {size}."
        )
    drawn = sample_patients(patients.rows, size).select("values").collect()
    return np.array([row["values"] for row in drawn])


def shapley_values(
    patients: FeatureMatrix,
    models: Sequence[Model],
    n_sets: int | None = N_COALITIONS,
    background_size: int = BACKGROUND_SIZE,
    seed: int = MODEL_SEED,
) -> DataFrame:
    """One row per model, patient and feature, with the feature's ``value``, ``shapley_value`` and ``base_value``.

    ``patients`` are read more than once, have exactly the models' features and lack none. Forests are explained
    exactly, and other models from ``n_sets`` feature sets, or ``ALL_SETS``, against a background drawn from the
    patients. A budget is used as given or refused.
    """
    for model in models:
        if model.kind != FOREST:
            _validate_coalition_count(model, n_sets)
    width = len(patients.features)
    background = (
        None
        if all(model.kind == FOREST for model in models)
        else _sample_background(patients, background_size)
    )

    def explainer(model: Model) -> Explainer:
        if model.kind == FOREST:
            return partial(_tree_shap, model, list(leaf_paths(model)))
        return _build_kernel_explainer(model, background, n_sets, seed)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explainers = [explainer(model) for model in models]
        for batch in batches:
            for some in chunks(batch, PATIENT_BATCH_SIZE):
                for candidate, explain in enumerate(explainers):
                    values, base = explain(to_matrix(some["values"], width))
                    added = [
                        np.full(len(some), candidate, np.int32),
                        to_lists(values),
                        np.full(len(some), base),
                    ]
                    yield pa.record_batch(
                        [*some.columns, *added],
                        ["id", "values", "candidate", "effects", "base"],
                    )

    inputs = patients.carrying("id").rows
    return (
        spread(inputs)
        .mapInArrow(
            explain_batches,
            f"{inputs.schema.toDDL()}, candidate int, effects array<double>, base double",
        )
        .select("*", F.posexplode("effects").alias("pos", "shapley_value"))
        .select(
            name_at([model.name for model in models], "candidate").alias("model"),
            "id",
            "pos",
            name_at(patients.features).alias("feature"),
            F.get("values", "pos").alias("value"),
            "shapley_value",
            F.col("base").alias("base_value"),
        )
    )


def shapley_summary(explained: DataFrame) -> DataFrame:
    """Rank each model's features by their mean absolute Shapley value.

    ``direction`` is the correlation of a feature with its Shapley values: positive if high values mean risk.
    """
    value = F.col("value")
    effect = F.col("shapley_value")
    both_vary = has_nonzero_range(F.min(value), F.max(value)) & (
        F.round(F.max(effect) - F.min(effect), TIE_DECIMALS) > 0
    )
    correlation = F.try_divide(
        F.covar_pop(value, effect), F.stddev_pop(value) * F.stddev_pop(effect)
    )
    largest_first = Window.partitionBy("model").orderBy(
        F.round("mean_abs_shapley", TIE_DECIMALS).desc(), "pos"
    )
    return (
        explained.groupBy("model", "pos", "feature")
        .agg(
            F.avg(F.abs(effect)).alias("mean_abs_shapley"),
            F.avg(effect).alias("mean_shapley"),
            F.when(both_vary, correlation).alias("direction"),
        )
        .withColumn("place", F.row_number().over(largest_first))
        .select(
            "model", "feature", "place", "mean_abs_shapley", "mean_shapley", "direction"
        )
    )
