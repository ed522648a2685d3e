"""Feature selection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.functions.columns import name_at
from voxtriage.operators import selection
from voxtriage.operators.correlation import feature_pair_correlations
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.patients import (
    diagnosed_means_long,
    diagnosed_patient_means,
    feature_columns,
)
from voxtriage.plans import selection_studies, steps
from voxtriage.plans.preprocess import preprocess
from voxtriage.queries import folder
from voxtriage.sources.workspace import Workspace
from voxtriage.study import CORRELATION_THRESHOLD


def _load_patient_means(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return diagnosed_patient_means(folder.recordings(spark, data_dir))


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing and return the resulting patient matrix in long format."""
    matrix = preprocess(Workspace.scratch(spark), folder.recordings(spark, data_dir))
    return matrix.cells().selectExpr(
        "id", "feature", "pos", "class", "value as mean_value"
    )


def preprocessing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count and per-class row counts after each step, for a report's methods section."""
    return selection_studies.trace_preprocessing(
        folder.recordings(spark, data_dir)
    ).steps(spark)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every feature pair over the patients with both values present."""
    return feature_pair_correlations(
        _load_patient_means(spark, data_dir).with_blank_row()
    ).withColumnRenamed("n", "n_patients")


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature pairs whose correlation exceeds the threshold.

    The results are exact: sampling is unsafe because a single outlier can dominate a correlation, and the full
    pass costs less than the preceding per-patient aggregation.
    """
    return (
        feature_pair_correlations(_load_patient_means(spark, data_dir))
        .where(F.col("r") > CORRELATION_THRESHOLD)
        .drop("n")
    )


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune by signed correlation, write the pruned patient table, and return the pruning decisions."""
    return steps.prune_features(
        Workspace.scratch(spark), folder.recordings(spark, data_dir)
    )


def drop_correlated_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune by absolute correlation, so features with a strong negative correlation are also dropped."""
    patients = _load_patient_means(spark, data_dir)
    return steps.pruning_decisions(
        spark,
        patients.features,
        selection.find_correlated_pairs(patients)[0].prune(absolute=True),
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the patient means of each feature to [0, 1]."""
    recordings = folder.recordings(spark, data_dir)
    features = feature_columns(recordings)
    scaled = selection.minmax_scale(diagnosed_means_long(recordings, features))
    return scaled.select("id", name_at(features).alias("feature"), "scaled")


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by the chi-squared score of their scaled values against the class label."""
    recordings = folder.recordings(spark, data_dir)
    features = feature_columns(recordings)
    return selection.chi2_ranking(diagnosed_means_long(recordings, features), features)


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 30 highest-scoring features without pruning first, and write the resulting patient table."""
    return steps.keep_best_features(
        Workspace.scratch(spark), folder.recordings(spark, data_dir)
    )


def correlation_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retained and selected features across correlation thresholds."""
    return selection_studies.threshold_sweep(folder.recordings(spark, data_dir))


def leak_free_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature selection on the training set with selection on all patients, which leaks validation labels."""
    return selection_studies.leak_free_selection(folder.recordings(spark, data_dir))


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feature is selected when each of five patient folds is held out in turn."""
    return selection_studies.selection_stability(folder.recordings(spark, data_dir))
