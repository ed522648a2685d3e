"""DeLong's test for the difference between two models' ROC-AUCs on the same patients (DeLong et al., 1988)."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.operators.roc import cumulative_class_counts
from voxtriage.runtime import materialize_as_parquet

_MODEL_PAIR_KEY = ["model_a", "model_b"]


def _two_sided_p_value(z: Column) -> Column:
    """Convert a z-score to a two-sided p-value. Spark has no normal CDF, so a UDF runs on one row per model pair."""

    @F.arrow_udf("double")
    def compute_p_values(z_scores: pa.Array) -> pa.Array:
        p_values = [
            None if score is None else math.erfc(abs(score) / math.sqrt(2))
            for score in z_scores.to_pylist()
        ]
        return pa.array(p_values, pa.float64())

    return compute_p_values(z)


def _with_wins(paired_df: DataFrame) -> DataFrame:
    """Add ``wins_a`` and ``wins_b``: the patient's concordant pair count under each model, with ties as 0.5."""
    long_df = paired_df.select(
        *_MODEL_PAIR_KEY,
        "class",
        F.posexplode(F.array("score_a", "score_b")).alias("side", "score"),
    )
    lower_negatives = (
        F.col("n_negative_total") - F.col("n_negative_so_far") + F.col("n_negative") / 2
    )
    higher_positives = F.col("n_positive_so_far") - F.col("n_positive") / 2
    wins_by_class = F.array(higher_positives, lower_negatives).alias("wins")
    ranks_df = materialize_as_parquet(
        cumulative_class_counts(long_df, [*_MODEL_PAIR_KEY, "side"]).select(
            *_MODEL_PAIR_KEY, "side", "score", wins_by_class
        )
    )
    for index, side in enumerate("ab"):
        side_ranks_df = (
            ranks_df.where(F.col("side") == index)
            .drop("side")
            .withColumnRenamed("score", f"score_{side}")
        )
        joined_df = paired_df.join(side_ranks_df, [*_MODEL_PAIR_KEY, f"score_{side}"])
        paired_df = joined_df.withColumn(
            f"wins_{side}", F.get("wins", F.col("class").cast("int"))
        ).drop("wins")
    return paired_df


def paired_auc_difference(patients_df: DataFrame) -> DataFrame:
    """Compute the ROC-AUCs and DeLong's test for each model pair, using patients matched on id and class.

    ``patients_df`` has one ``score`` and ``class`` per ``model`` and ``id``. Patients are never cross-joined: each
    patient's fraction of concordant pairs is derived from cumulative counts over the distinct scores.
    """
    patients_df = materialize_as_parquet(
        patients_df.select("id", "class", "model", "score")
    )
    left_df, right_df = (
        patients_df.toDF("id", "class", f"model_{side}", f"score_{side}")
        for side in "ab"
    )
    paired_df = _with_wins(
        materialize_as_parquet(
            left_df.join(right_df, ["id", "class"]).where("model_a < model_b")
        )
    )

    wins_diff = F.col("wins_a") - F.col("wins_b")
    is_class = [F.col("class") == label for label in (0, 1)]
    n_negative, n_positive = (F.count_if(condition) for condition in is_class)
    n_pairs = n_positive.cast("double") * n_negative

    def compute_variance_term(label: int) -> Column:
        diff = F.when(is_class[label], wins_diff)
        n_class = F.count_if(is_class[label])
        n_other = F.count_if(~is_class[label])
        variance = F.when(F.min(diff) < F.max(diff), F.var_samp(diff)).otherwise(0.0)
        return F.when(n_class > 1, F.try_divide(variance, n_other**2 * n_class))

    comparison_df = paired_df.groupBy(*_MODEL_PAIR_KEY).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        *[
            F.try_divide(F.sum(f"wins_{side}") / 2, n_pairs).alias(f"auc_{side}")
            for side in "ab"
        ],
        F.try_divide(F.sum(wins_diff) / 2, n_pairs).alias("auc_difference"),
        F.sqrt(compute_variance_term(0) + compute_variance_term(1)).alias("std_error"),
    )
    model_pairs_df = (
        patients_df.agg(F.collect_set("model").alias("models"))
        .select(F.explode("models").alias("model_a"), "models")
        .select("model_a", F.explode("models").alias("model_b"))
        .where("model_a < model_b")
    )
    return (
        model_pairs_df.join(comparison_df, _MODEL_PAIR_KEY, "left")
        .fillna(0, ["n_positive", "n_negative"])
        .withColumn(
            "p_value", _two_sided_p_value(F.try_divide("auc_difference", "std_error"))
        )
    )
