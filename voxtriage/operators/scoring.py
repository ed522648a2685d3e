"""Model inference on a feature matrix, without shuffles or joins.

A linear model is evaluated as a single SQL expression. Tree expressions would be too large for codegen, so tree
models use an Arrow UDF that traverses all trees at once with vectorized NumPy operations.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.arrays import chunks, to_matrix
from voxtriage.functions.columns import (
    evaluate_once,
    has_no_nulls,
    logistic,
    name_at,
    double_array_literal,
    predicted_class,
    round_for_display,
    string_array_literal,
)
from voxtriage.models.classifiers import LinearModel, Model, TreeModel
from voxtriage.operators.matrix import FeatureMatrix

TRAVERSAL_BATCH_SIZE = 256


def weighted_deviations(
    values: Column, origin: Sequence[float], weights: Sequence[float]
) -> Column:
    """Compute ``(value - origin) * weight`` element-wise over an array column."""
    deviations = (
        F.zip_with(
            values, double_array_literal(origin), lambda value, base: value - base
        )
        if any(origin)
        else values
    )
    return F.zip_with(
        deviations,
        double_array_literal(weights),
        lambda deviation, weight: deviation * weight,
    )


def decision_score(model: LinearModel, matrix: FeatureMatrix) -> Column:
    """Return the model's log-odds or margin, or null for rows missing any of its features."""
    terms = weighted_deviations(
        matrix.values_of(model.features), model.origin, model.slopes
    )
    return model.intercept + F.aggregate(
        terms, F.lit(0.0), lambda acc, term: acc + term
    )


def _sum_leaf_values(model: TreeModel, rows: np.ndarray) -> np.ndarray:
    """Traverse all trees and return the sum of the leaf values for each row."""
    nodes, flat_values = model.nodes, rows.ravel()
    node_ids = np.tile(model.roots, len(rows))
    row_offsets = np.repeat(np.arange(len(rows)) * rows.shape[1], len(model.roots))
    active = np.flatnonzero(nodes.feature[node_ids] >= 0)
    while len(active):
        split_ids = node_ids[active]
        goes_left = (
            flat_values[row_offsets[active] + nodes.feature[split_ids]]
            <= nodes.threshold[split_ids]
        )
        node_ids[active] = child_ids = np.where(
            goes_left, nodes.left[split_ids], nodes.right[split_ids]
        )
        active = active[nodes.feature[child_ids] >= 0]
    return nodes.value[node_ids].reshape(len(rows), -1).sum(axis=1)


def _tree_probability(model: TreeModel, values: Column) -> Column:
    @F.arrow_udf("double")
    def tree_probability(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        totals = np.zeros(len(vectors))
        if is_valid.any():
            rows = to_matrix(vectors, len(model.features))
            totals[is_valid] = np.concatenate(
                [
                    _sum_leaf_values(model, batch)
                    for batch in chunks(rows, TRAVERSAL_BATCH_SIZE)
                ]
            )
        return pa.array(model.link(totals), mask=~is_valid)

    return tree_probability(values)


def probability(
    model: Model | None, matrix: FeatureMatrix, condition: Column | None = None
) -> Column:
    """Return the probability of class 1, or null if the model or a feature is missing or ``condition`` is not met."""
    condition = F.lit(True) if condition is None else condition
    if model is None:
        return F.lit(None).cast("double")
    if isinstance(model, LinearModel):
        return F.when(condition, logistic(decision_score(model, matrix)))
    values = matrix.values_of(model.features)
    return _tree_probability(model, F.when(condition & has_no_nulls(values), values))


def with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", predicted_class(F.col("probability")))


def score(matrix: FeatureMatrix, model: Model | None) -> DataFrame:
    """Return the passthrough columns with one model's ``probability`` and ``prediction``."""
    return with_prediction(
        matrix.rows.select(
            *matrix.carried, probability(model, matrix).alias("probability")
        )
    )


def score_as_array(matrix: FeatureMatrix, models: Sequence[Model | None]) -> DataFrame:
    """Return the passthrough columns with ``probabilities``, an array with one entry per model."""
    probabilities = F.array(*[probability(model, matrix) for model in models]).cast(
        "array<double>"
    )
    return matrix.rows.select(
        *matrix.carried, evaluate_once(probabilities).alias("probabilities")
    )


def score_by_position(
    matrix: FeatureMatrix, models: Sequence[Model | None]
) -> DataFrame:
    """Return one row per input row and model, with ``probability`` and the model's index as ``candidate``."""
    return score_as_array(matrix, models).select(
        *matrix.carried, F.posexplode("probabilities").alias("candidate", "probability")
    )


def score_all(matrix: FeatureMatrix, models: Sequence[Model]) -> DataFrame:
    """Return one row per input row and model, with ``model``, ``probability`` and ``prediction``."""
    model_name = name_at([model.name for model in models], "candidate").alias("model")
    return with_prediction(
        score_by_position(matrix, models).select(
            model_name, *matrix.carried, "probability"
        )
    )


def predict_from_decision_scores(
    patients: FeatureMatrix, models: Sequence[LinearModel]
) -> DataFrame:
    """Predict the class from the sign of each decision score, with rounded probabilities from the logistic link."""
    scores = F.array(*[decision_score(model, patients) for model in models]).cast(
        "array<double>"
    )
    positive_prob = round_for_display(logistic(F.col("decision_score")))
    return patients.rows.select(
        "id", F.posexplode(scores).alias("pos", "decision_score")
    ).select(
        name_at([model.name for model in models]).alias("model"),
        "id",
        "decision_score",
        (F.col("decision_score") > 0).cast("int").alias("prediction"),
        positive_prob.alias("probability_positive"),
        round_for_display(1 - positive_prob).alias("probability_healthy"),
    )


def recording_agreement(scored: DataFrame) -> DataFrame:
    """Summarize the agreement between recording-level predictions for each model and patient."""
    n_scored = F.count("*")
    n_positive = F.count_if(F.col("prediction") == 1)
    return scored.groupBy("model", "id").agg(
        n_scored.alias("n_scored"),
        n_positive.alias("n_positive"),
        F.avg("probability").alias("mean_probability"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        ((n_positive == 0) | (n_positive == n_scored)).alias("unanimous"),
    )


def false_negative_patients(
    patients: FeatureMatrix, models: Sequence[Model]
) -> DataFrame:
    """Return the positive patients that at least one model predicts as negative, with the names of those models."""
    model_names = string_array_literal([model.name for model in models])
    missed_by = F.filter(
        model_names, lambda _, pos: predicted_class(F.get("probabilities", pos)) == 0
    )
    return (
        score_as_array(patients.where("class = 1"), models)
        .where(predicted_class(F.array_min("probabilities")) == 0)
        .select(
            "id",
            missed_by.alias("missed_by"),
            (predicted_class(F.array_max("probabilities")) == 0).alias("missed_by_all"),
            F.array_min("probabilities").alias("min_probability"),
            F.array_max("probabilities").alias("max_probability"),
        )
    )
