"""Queries for splitting and sampling patients for training and validation."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.operators import sampling
from voxtriage.operators.patients import patient_labels
from voxtriage.plans import steps
from voxtriage.queries import folder
from voxtriage.runtime import materialize
from voxtriage.sources.workspace import Workspace
from voxtriage.study import SPLIT_SEED, TEST_SIZE


def _load_patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(patient_labels(folder.recordings(spark, data_dir)))


def train_validation_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = TEST_SIZE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Return the deterministic, exact-size split shared by training, evaluation and reporting."""
    patients = _load_patient_labels(spark, data_dir)
    return patients.withColumn(
        "split", sampling.find_holdout(patients, test_size, seed).split()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split patients into training and validation sets, preserving class proportions."""
    return sampling.with_stratified_split(_load_patient_labels(spark, data_dir))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class to match the majority, write the training table and count rows per patient."""
    return steps.oversample_training(
        Workspace.scratch(spark), folder.recordings(spark, data_dir)
    )


def split_and_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and validation tables for the saved feature list and report their class balance."""
    return steps.split_and_resample(
        folder.workspace_with_features(spark, data_dir),
        folder.recordings(spark, data_dir),
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training patient so that both classes have the same total weight."""
    patients = _load_patient_labels(spark, data_dir)
    training = patients.where(sampling.find_holdout(patients).is_training())
    return training.withColumn(
        "weight", sampling.balanced_weight(sampling.class_sizes(training))
    )


def sample_validation_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 validation patients as background data for model explanations and write their means."""
    return steps.draw_background(
        Workspace.scratch(spark), folder.recordings(spark, data_dir)
    )
