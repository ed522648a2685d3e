"""Isotonic calibration: the best-fitting non-decreasing mapping from predicted probability to observed class."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize_as_parquet,
)

# A curve fitted on n patients has at most about n ** (2 / 3) steps, so this is enough for billions of patients.
MAX_KNOTS = 4_000_000


def fit_calibrations(scored_df: DataFrame) -> DataFrame:
    """Fit a curve per ``model`` and return its (``probability``, ``calibrated``) knots. Tied scores are pooled."""
    training_df = materialize_as_parquet(
        scored_df.groupBy("model", "probability").agg(
            F.avg("class").alias("label"), F.count("*").alias("n_patients")
        )
    )

    def fit_knots(model: str) -> list[tuple]:
        regression = IsotonicRegression(
            featuresCol="probability", weightCol="n_patients"
        )
        fitted = regression.fit(training_df.where(F.col("model") == model))
        return [
            (model, *knot)
            for knot in zip(fitted.boundaries.toArray(), fitted.predictions.toArray())
        ]

    fit_jobs = [
        partial(fit_knots, row.model)
        for row in training_df.select("model").distinct().collect()
    ]
    knots = [
        knot
        for model_knots in run_concurrently(scored_df.sparkSession, fit_jobs)
        for knot in model_knots
    ]
    return create_local_dataframe(
        scored_df.sparkSession,
        knots,
        "model string, probability double, calibrated double",
    )


def with_calibrated(scored_df: DataFrame, knots_df: DataFrame) -> DataFrame:
    """Add ``calibrated`` by linear interpolation, clamped to the end knots and null for models without knots."""
    knots_pdf = (
        knots_df.limit(MAX_KNOTS + 1).toArrow().sort_by("probability").to_pandas()
    )
    if len(knots_pdf) > MAX_KNOTS:
        raise InvalidInput(
            f"The calibrations have more than {MAX_KNOTS} knots, too many to send to tasks."
        )
    curves = {
        model: (pdf.probability.to_numpy(), pdf.calibrated.to_numpy())
        for model, pdf in knots_pdf.groupby("model")
    }

    @F.arrow_udf("double")
    def calibrate(models: pa.Array, probabilities: pa.Array) -> pa.Array:
        model_names, scores = (
            column.to_numpy(zero_copy_only=False) for column in (models, probabilities)
        )
        calibrated = np.full(len(scores), np.nan)
        for model, curve in curves.items():
            calibrated[model_names == model] = np.interp(
                scores[model_names == model], *curve
            )
        return pa.array(calibrated.clip(0, 1), from_pandas=True)

    return scored_df.withColumn("calibrated", calibrate("model", "probability"))
