"""Individual preprocessing steps as standalone jobs that write their intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.functions.columns import has_no_nulls
from voxtriage.operators.patients import (
    diagnosed_patient_means,
    patient_labels,
    mean_blocks,
    non_id_columns,
    patient_table,
)
from voxtriage.operators.sampling import (
    class_sizes,
    find_holdout,
    is_sampled,
    repeat_copies,
    with_copies,
)
from voxtriage.operators.selection import (
    PruningResult,
    select_top_k_features,
    chi2_by_feature,
    find_correlated_pairs,
)
from voxtriage.plans.preprocess import split_patients
from voxtriage.runtime import materialize, create_local_dataframe
from voxtriage.sources.inputs import read_recordings
from voxtriage.sources.workspace import Workspace
from voxtriage.study import (
    BACKGROUND_SIZE,
    CORRELATION_THRESHOLD,
    K_FEATURES,
    TEST_SIZE,
    TRAINING,
    VALIDATION,
)


def average_patients(workspace: Workspace, data: str | DataFrame) -> DataFrame:
    """Write and return a table with the per-patient mean of every column."""
    recordings = read_recordings(workspace.spark, data)
    columns = non_id_columns(recordings)
    return workspace.table("patients").replace(
        patient_table(mean_blocks(recordings, columns), columns)
    )


def pruning_decisions(
    spark: SparkSession, features: Sequence[str], pruning: PruningResult
) -> DataFrame:
    """Return each feature's new position if kept, or the correlated feature that caused it to be dropped."""
    new_pos = {feature: pos for pos, feature in enumerate(pruning.kept)}
    rows = [
        (
            name,
            name in new_pos,
            new_pos.get(name),
            *pruning.dropped.get(name, (None, None)),
        )
        for name in features
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, kept boolean, new_pos int, dropped_by string, r double",
    )


def prune_features(
    workspace: Workspace,
    data: str | DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> DataFrame:
    """Drop correlated features, write the pruned patient table, and return the pruning decisions."""
    patients = diagnosed_patient_means(
        read_recordings(workspace.spark, data)
    ).materialize()
    [pairs] = find_correlated_pairs(patients, threshold)
    pruning = pairs.prune(threshold, absolute)
    workspace.publish(pruned_patients=patients.select(pruning.kept).wide())
    return pruning_decisions(workspace.spark, patients.features, pruning)


def keep_best_features(
    workspace: Workspace, data: str | DataFrame, k_features: int = K_FEATURES
) -> DataFrame:
    """Write the patient table with the top k features by chi-squared score (no pruning) and return their scores."""
    patients = diagnosed_patient_means(
        read_recordings(workspace.spark, data)
    ).materialize()
    [chi2] = chi2_by_feature(patients)
    top_features = select_top_k_features(patients.features, chi2, k_features)
    workspace.publish(selected_patients=patients.select(top_features).wide())
    rows = [
        (feature, pos, chi2.get(feature)) for pos, feature in enumerate(top_features)
    ]
    return create_local_dataframe(
        workspace.spark, rows, "feature string, pos int, chi2 double"
    )


def oversample_training(
    workspace: Workspace, data: str | DataFrame, test_size: float = TEST_SIZE
) -> DataFrame:
    """Balance the training set by oversampling the minority class, write it, and return row counts per patient."""
    recordings = read_recordings(workspace.spark, data)
    labels = materialize(patient_labels(recordings))
    training = labels.where(find_holdout(labels, test_size).is_training())
    # Sampling only needs ids, so the wide feature rows stay out of its shuffles.
    copy_counts = materialize(
        with_copies(training, class_sizes(training)).select("id", "copies")
    )
    resampled = (
        diagnosed_patient_means(recordings)
        .join(copy_counts, "id")
        .transform(repeat_copies)
    )
    output_df = workspace.table("resampled_training").replace(resampled.wide())
    return output_df.groupBy("id", "class").agg(F.count("*").alias("copies"))


def split_and_resample(
    workspace: Workspace, data: str | DataFrame, test_size: float = TEST_SIZE
) -> DataFrame:
    """Write the oversampled training set and the validation set for the saved features, and return their counts."""
    split = split_patients(
        read_recordings(workspace.spark, data), workspace.load_features(), test_size
    )
    resampled = split.training.transform(
        with_copies, class_sizes(split.training.rows)
    ).transform(repeat_copies)
    outputs = workspace.publish(
        training=resampled.wide(), validation=split.validation.wide()
    )

    zero_counts = [
        (name, label, 0, 0, 0) for name in (TRAINING, VALIDATION) for label in (0, 1)
    ]
    incomplete = split.patients.rows.where(~has_no_nulls(F.col("values"))).withColumn(
        "split", split.holdout.split()
    )
    return (
        create_local_dataframe(
            workspace.spark,
            zero_counts,
            "split string, class int, n_patients int, n_rows int, n_incomplete int",
        )
        .union(
            outputs["training"].selectExpr(
                f"'{TRAINING}'", "class", "int(copy = 0)", "1", "0"
            )
        )
        .union(
            outputs["validation"].selectExpr(f"'{VALIDATION}'", "class", "1", "1", "0")
        )
        .union(incomplete.selectExpr("split", "class", "0", "0", "1"))
        .groupBy("split", "class")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_patients", "n_rows", "n_incomplete")
            ]
        )
    )


def draw_background(
    workspace: Workspace,
    data: str | DataFrame,
    test_size: float = TEST_SIZE,
    size: int = BACKGROUND_SIZE,
) -> DataFrame:
    """Write the means of a random validation sample and return all validation patients with a ``sampled`` flag."""
    recordings = read_recordings(workspace.spark, data)
    labels = materialize(patient_labels(recordings))
    is_validation = find_holdout(labels, test_size).is_validation()
    # The sample is a predicate on id, so all other recordings are filtered out during the scan.
    in_sample = is_validation & is_sampled(labels.where(is_validation), size)
    workspace.publish(
        background=diagnosed_patient_means(recordings).where(in_sample).wide()
    )
    return labels.where(is_validation).withColumn("sampled", in_sample)
