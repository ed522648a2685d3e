"""Class-balanced, L2-regularized logistic regression, fitted by Newton's method over Spark aggregates.

The objective is half the sum of the squared coefficients plus the class-weighted log loss summed over all rows.
Unscaled features span ten orders of magnitude, so Spark ML's quasi-Newton solver needs hundreds of passes.
Newton's method is scale-invariant and needs about ten. Each partition is reduced to a loss, gradient and Hessian,
and only these are shuffled and collected. Multiple fits, such as cross-validation folds, share the same passes.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.arrays import sigmoid, to_matrix
from voxtriage.functions.columns import has_no_nulls, has_nonzero_range
from voxtriage.models.classifiers import LINEAR, LinearModel, Settings
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.sampling import class_sizes, require_both_classes
from voxtriage.operators.scoring import weighted_deviations
from voxtriage.runtime import cached
from voxtriage.study import LOGISTIC_REGRESSION

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1000

# A fit has converged when the next step's predicted relative decrease in the objective is below this tolerance.
TOLERANCE = 1e-10


@dataclass(frozen=True)
class Problem:
    """Specification of one fit on a subset of the features.

    ``copies`` is each row's sample weight; rows with a missing feature are excluded. ``loss_weight`` is the inverse
    regularization strength, usually called C. It multiplies the log loss, so smaller values mean a stronger penalty.
    """

    features: Sequence[str]
    copies: Column
    loss_weight: float = 1.0


@dataclass
class _SolverState:
    """Solver state for one fit. ``point`` holds the coefficients to evaluate next, with the intercept last."""

    positions: list[int]
    class_weights: np.ndarray
    point: np.ndarray
    step: np.ndarray | None = None
    objective: float = np.inf
    converged: bool = False

    def loss_terms(
        self, values: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return a batch's loss, gradient and flattened Hessian as one vector that can be summed across batches."""
        mask = sample_weights > 0
        inputs = np.column_stack([values[mask][:, self.positions], np.ones(mask.sum())])
        labels, weights = (
            labels[mask],
            sample_weights[mask] * self.class_weights[labels[mask]],
        )
        score = inputs @ self.point
        probability = sigmoid(score)
        loss = weights @ np.logaddexp(0.0, np.where(labels == 1, -score, score))
        gradient = (weights * (probability - labels)) @ inputs
        hessian = (inputs.T * (weights * probability * (1 - probability))) @ inputs
        return np.r_[loss, gradient, hessian.ravel()]

    def advance(self, terms: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the previous step if the objective increased."""
        n_params = len(self.point)
        penalty = np.r_[np.ones(n_params - 1), 0.0]
        objective = terms[0] + penalty @ self.point**2 / 2
        if objective > self.objective * (1 + TOLERANCE):
            self.step = self.step / 2
            self.point = self.point - self.step
            return
        gradient = terms[1 : n_params + 1] + penalty * self.point
        hessian = terms[n_params + 1 :].reshape(n_params, n_params) + np.diag(penalty)
        scale = np.diag(hessian) ** -0.5
        self.step = (
            -scale
            * np.linalg.lstsq(
                hessian * np.outer(scale, scale), gradient * scale, rcond=None
            )[0]
        )
        self.point, self.objective = self.point + self.step, objective
        self.converged = -gradient @ self.step <= TOLERANCE * objective


def _compute_partition_terms(
    batches: Iterator[pa.RecordBatch], descents: dict[int, _SolverState], width: int
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        values = to_matrix(batch["values"], width)
        labels = batch["class"].to_numpy()
        for fit_id, state in descents.items():
            totals[fit_id] = totals.get(fit_id, 0.0) + state.loss_terms(
                values, labels, batch[f"copies_{fit_id}"].to_numpy()
            )
    for fit_id, terms in totals.items():
        yield pa.record_batch(
            {
                "fit": np.full(len(terms), fit_id),
                "term": np.arange(len(terms)),
                "amount": terms,
            }
        )


def _run_iteration(
    df: DataFrame, descents: dict[int, _SolverState], width: int
) -> None:
    """Run one solver iteration for all unconverged fits in a single pass over the data."""
    sums = (
        df.mapInArrow(
            partial(_compute_partition_terms, descents=descents, width=width),
            "fit long, term long, amount double",
        )
        .groupBy("fit", "term")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("term")
    )
    fit_ids = sums["fit"].to_numpy()
    terms = sums["amount"].to_numpy()
    if not np.isfinite(terms).all():
        raise InvalidInput(
            "Some feature values are too large to fit a logistic regression on without scaling."
        )
    for fit_id, state in descents.items():
        state.advance(terms[fit_ids == fit_id])


def fit_logistic_problems(
    patients: FeatureMatrix, problems: Sequence[Problem]
) -> list[LinearModel | None]:
    """Fit one model per problem, returning None for any problem whose rows don't include both classes."""
    sample_weights = {
        f"copies_{fit_id}": F.when(
            has_no_nulls(patients.values_of(problem.features)),
            problem.copies.cast("double"),
        )
        for fit_id, problem in enumerate(problems)
    }
    df = patients.rows.select(
        "class",
        "values",
        *[F.zeroifnull(weight).alias(name) for name, weight in sample_weights.items()],
    )
    states: dict[int, _SolverState] = {}
    with cached(df):
        class_counts, n_patients = np.zeros((2, len(problems), 2))
        agg_exprs = [
            F.array(F.sum(name), F.count_if(F.col(name) > 0)) for name in sample_weights
        ]
        for label, *totals in df.groupBy("class").agg(*agg_exprs).collect():
            class_counts[:, label], n_patients[:, label] = np.transpose(totals)
        for fit_id, problem in enumerate(problems):
            if class_counts[fit_id].all():
                initial_coefs = np.zeros(len(problem.features) + 1)
                class_weights = (
                    problem.loss_weight
                    * class_counts[fit_id].mean()
                    / class_counts[fit_id]
                )
                states[fit_id] = _SolverState(
                    patients.positions(problem.features), class_weights, initial_coefs
                )
        for _ in range(MAX_ITERATIONS):
            unconverged = {
                fit_id: state for fit_id, state in states.items() if not state.converged
            }
            if not unconverged:
                break
            _run_iteration(df, unconverged, len(patients.features))
        else:
            logger.warning(
                "Logistic regression was stopped after %d iterations.", MAX_ITERATIONS
            )

    models: list[LinearModel | None] = [None] * len(problems)
    for fit_id, state in states.items():
        *weights, intercept = state.point.tolist()
        settings = Settings(
            class_weight="balanced",
            loss_weight=float(problems[fit_id].loss_weight),
            max_iterations=MAX_ITERATIONS,
            n_training=int(n_patients[fit_id].sum()),
            n_resampled=int(class_counts[fit_id].sum()),
        )
        features = list(problems[fit_id].features)
        models[fit_id] = LinearModel(
            LOGISTIC_REGRESSION, LINEAR, features, intercept, weights, settings=settings
        )
    return models


def fit_logistic(training: FeatureMatrix, loss_weight: float = 1.0) -> LinearModel:
    """Fit on the unscaled features, using the ``copies`` column as the sample weight if present."""
    sample_weight = F.col("copies") if "copies" in training.carried else F.lit(1)
    [model] = fit_logistic_problems(
        training, [Problem(training.features, sample_weight, loss_weight)]
    )
    if model is None:
        require_both_classes(class_sizes(training.complete().rows))
    return model


def fit_scaled_logistic(training: FeatureMatrix) -> LinearModel:
    """Fit on features min-max scaled over the training rows, so that all are regularized equally.

    The model stores the scaling parameters, so it accepts unscaled values like any other model.
    """
    low, high = F.min("value"), F.max("value")
    scale = F.when(has_nonzero_range(low, high), 1 / (high - low)).otherwise(0.0)
    scaling_params = (
        training.with_blank_row()
        .cells()
        .groupBy("pos")
        .agg(F.zeroifnull(low), scale)
        .collect()
    )
    _, offsets, scales = map(list, zip(*sorted(scaling_params)))
    scaled = weighted_deviations(F.col("values"), offsets, scales)
    return replace(
        fit_logistic(training.with_column("values", scaled)),
        offsets=offsets,
        scales=scales,
    )
