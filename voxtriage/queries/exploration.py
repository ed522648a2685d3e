"""Exploration and profiling queries over the raw recordings."""

from pyspark.sql import DataFrame, SparkSession

from voxtriage.operators import patients, profile
from voxtriage.plans.explore import explore
from voxtriage.plans.report import report_data
from voxtriage.plans.steps import average_patients
from voxtriage.queries import folder
from voxtriage.sources.workspace import Workspace


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the table's shape, missing value count and class balance."""
    return explore(Workspace.scratch(spark), folder.recordings(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count and range of every column."""
    recordings = folder.recordings(spark, data_dir)
    return profile.column_profile(recordings, recordings.columns)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of recordings in each class."""
    return profile.class_distribution(folder.recordings(spark, data_dir))


def correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the first 20 numeric columns."""
    return profile.correlation_heatmap(folder.recordings(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three approximate percentiles per feature and class to show skewness and class separation."""
    return profile.class_quantiles(folder.recordings(spark, data_dir))


def patient_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose recordings have no class label or conflicting labels."""
    return patients.label_problems(folder.recordings(spark, data_dir))


def patient_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-patient means and return them in long format with the number of values averaged."""
    recordings = folder.recordings(spark, data_dir)
    means_df = average_patients(Workspace.scratch(spark), recordings)
    return patients.unpivot_patient_means(means_df, patients.non_id_columns(recordings))


def feature_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's repeatability across recordings of the same patient."""
    return profile.repeatability(folder.recordings(spark, data_dir))


def report_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's section on data and preprocessing, and return its overview."""
    return report_data(Workspace.scratch(spark), folder.recordings(spark, data_dir))
