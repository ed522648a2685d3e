"""Preprocess raw recordings into patient-level features for model training and evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import index_of, name_at, string_array_literal
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.patients import (
    diagnosed_means_long,
    diagnosed_patient_means,
    patient_labels,
    feature_columns,
    label_quality_summary,
)
from voxtriage.operators.sampling import Holdout, find_holdout
from voxtriage.operators.selection import compute_selection_stats
from voxtriage.runtime import run_concurrently
from voxtriage.sources.exports import read_export
from voxtriage.sources.inputs import read_recordings
from voxtriage.sources.workspace import Workspace
from voxtriage.study import CORRELATION_THRESHOLD, K_FEATURES, TEST_SIZE

logger = logging.getLogger(__name__)


def build_selected_feature_matrix(
    workspace: Workspace,
    recordings: DataFrame,
    k_features: int = K_FEATURES,
    threshold: float = CORRELATION_THRESHOLD,
    absolute: bool = False,
    holdout: Holdout | None = None,
) -> FeatureMatrix:
    """Run ``preprocess`` without saving the feature list. ``holdout`` patients are excluded from feature selection."""

    def report_label_quality() -> None:
        summary = workspace.table("intake_summary").replace(
            label_quality_summary(recordings)
        )
        logger.info("Intake: %s", summary.first().asDict())

    patients, _ = run_concurrently(
        workspace.spark,
        [
            lambda: diagnosed_patient_means(recordings).materialize(),
            report_label_quality,
        ],
    )
    [stats] = compute_selection_stats(
        patients.where(holdout.is_training()) if holdout else patients, threshold
    )
    features = stats.select(k_features, threshold, absolute)
    matrix_df = workspace.table("patient_matrix").replace(
        patients.select(features).wide()
    )
    logger.info(
        "Selected %d of %d features: %s",
        len(features),
        len(patients.features),
        ", ".join(features),
    )
    return FeatureMatrix.from_wide(matrix_df, features, ["id", "class"])


def preprocess(
    workspace: Workspace,
    data: str | DataFrame,
    k_features: int = K_FEATURES,
    threshold: float = CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> FeatureMatrix:
    """Average recordings per patient, drop correlated features and select the top k remaining.

    Saves the feature list, the patient matrix and a label quality summary, and returns the matrix.
    """
    patients = build_selected_feature_matrix(
        workspace,
        read_recordings(workspace.spark, data),
        k_features,
        threshold,
        absolute,
    )
    workspace.save_features(patients.features)
    return patients


def load_export(
    workspace: Workspace, export: str, k_features: int = K_FEATURES
) -> DataFrame:
    """Infer the schema of a study's CSV export, which may have arbitrary feature names, and preprocess it.

    Writes and returns one row per column: its type, its missing value count, the number of patients with a value, and
    its position among the selected features.
    """
    loaded = read_export(workspace.spark, export)
    features = feature_columns(loaded.recordings)
    selected = preprocess(workspace, loaded.recordings, k_features).features
    counts = (
        diagnosed_means_long(loaded.recordings, features)
        .groupBy("pos")
        .agg(F.count("value").alias("n_patients"))
    )
    column_profile = (
        loaded.columns.join(
            counts.select(name_at(features).alias("column_name"), "n_patients"),
            "column_name",
            "left",
        )
        .withColumn(
            "n_patients",
            F.when(
                ~F.col("column_name").isin("id", "class"), F.zeroifnull("n_patients")
            ),
        )
        .withColumn(
            "selected_pos",
            F.nullif(
                index_of(string_array_literal(selected), F.col("column_name")),
                F.lit(-1),
            ),
        )
    )
    return workspace.table("export_columns").replace(column_profile)


@dataclass(frozen=True)
class SplitPatients:
    """Train/validation split of diagnosed patients. Patients with missing features are dropped after splitting."""

    patients: FeatureMatrix
    holdout: Holdout

    @property
    def training(self) -> FeatureMatrix:
        return self.patients.where(self.holdout.is_training()).complete()

    @property
    def validation(self) -> FeatureMatrix:
        return self.patients.where(self.holdout.is_validation()).complete()


def split_patients(
    recordings: DataFrame,
    features: Sequence[str] | None = None,
    test_size: float = TEST_SIZE,
) -> SplitPatients:
    """Average ``features`` (all by default) per patient, materialize the result for reuse, and split it."""
    steps = [
        lambda: diagnosed_patient_means(recordings, features).materialize(),
        lambda: find_holdout(patient_labels(recordings), test_size),
    ]
    return SplitPatients(*run_concurrently(recordings.sparkSession, steps))


def validation_patients(
    recordings: DataFrame, features: Sequence[str], test_size: float = TEST_SIZE
) -> FeatureMatrix:
    """Return holdout patients, even with missing features. Other patients are filtered out before the shuffle."""
    holdout = find_holdout(patient_labels(recordings), test_size)
    return diagnosed_patient_means(recordings, features).where(holdout.is_validation())
