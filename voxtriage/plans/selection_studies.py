"""Sensitivity of feature selection to its parameters and to the patient sample.

Each study scans the wide patient matrix as often as a single selection does, however many selections it compares.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.operators.correlation import Cohorts
from voxtriage.operators.patients import diagnosed_patient_means, patient_labels
from voxtriage.operators.sampling import class_sizes, with_fold
from voxtriage.operators.selection import compute_selection_stats
from voxtriage.plans.preprocess import SplitPatients, split_patients
from voxtriage.runtime import run_concurrently, create_local_dataframe
from voxtriage.study import CORRELATION_THRESHOLD, K_FEATURES, N_FOLDS

THRESHOLD_PERCENTS = (50, 60, 70, 80, 90)


@dataclass(frozen=True)
class PreprocessingFunnel:
    """Feature and row counts after each preprocessing step. Row counts are (class 0, class 1) pairs."""

    n_features: int
    n_kept: int
    selected: list[str]
    recordings: tuple[int, int]
    patients: tuple[int, int]
    validation: tuple[int, int]
    training: tuple[int, int]

    def steps(self, spark: SparkSession) -> DataFrame:
        """Return feature and per-class row counts for each step, from recordings to the oversampled training set."""
        n_selected = len(self.selected)
        steps = [
            ("recordings", self.n_features, *self.recordings),
            ("patients", self.n_features, *self.patients),
            ("uncorrelated", self.n_kept, *self.patients),
            ("selected", n_selected, *self.patients),
            ("validation", n_selected, *self.validation),
            ("training", n_selected, *self.training),
            (
                "oversampled",
                n_selected,
                *[max(self.training) if size else 0 for size in self.training],
            ),
        ]
        schema = (
            "place int, step string, n_features int, n_class_0 long, n_class_1 long"
        )
        return create_local_dataframe(
            spark, [(step_no, *step) for step_no, step in enumerate(steps, 1)], schema
        )


def trace_preprocessing(
    recordings: DataFrame, k: int = K_FEATURES
) -> PreprocessingFunnel:
    split = split_patients(recordings)
    [stats] = compute_selection_stats(split.patients)
    selected = stats.select(k)
    selected_split = SplitPatients(split.patients.select(selected), split.holdout)
    step_dfs = [
        recordings,
        split.patients.rows,
        selected_split.validation.rows,
        selected_split.training.rows,
    ]
    sizes = run_concurrently(
        split.patients.spark, [partial(class_sizes, df) for df in step_dfs]
    )
    return PreprocessingFunnel(
        len(split.patients.features), len(stats.pairs.prune().kept), selected, *sizes
    )


def threshold_sweep(
    recordings: DataFrame,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    k: int = K_FEATURES,
) -> DataFrame:
    """Per correlation threshold, return the retained feature count, the selection and its overlap with the default."""
    min_threshold = min(min(percents) / 100, CORRELATION_THRESHOLD)
    [stats] = compute_selection_stats(
        diagnosed_patient_means(recordings).materialize(), min_threshold
    )
    baseline, rows = set(stats.select(k)), []
    for percent in percents:
        selected = stats.select(k, percent / 100)
        rows.append(
            (
                percent,
                len(stats.pairs.prune(percent / 100).kept),
                selected,
                len(baseline & set(selected)),
            )
        )
    schema = "threshold_pct int, n_kept int, selected array<string>, n_shared int"
    return create_local_dataframe(recordings.sparkSession, rows, schema)


def leak_free_selection(recordings: DataFrame, k: int = K_FEATURES) -> DataFrame:
    """Compare each feature's position when selecting on training patients only and on all patients."""
    split = split_patients(recordings)
    cohort_stats = compute_selection_stats(
        split.patients,
        cohorts=Cohorts(split.holdout.is_validation().cast("int"), [{0}, {0, 1}]),
    )
    training_pos, all_pos = (
        {feature: pos for pos, feature in enumerate(stats.select(k))}
        for stats in cohort_stats
    )
    rows = [
        (feature, training_pos.get(feature), all_pos.get(feature))
        for feature in training_pos | all_pos
    ]
    return create_local_dataframe(
        recordings.sparkSession, rows, "feature string, training_pos int, all_pos int"
    )


def selection_stability(
    recordings: DataFrame, k: int = K_FEATURES, n_folds: int = N_FOLDS
) -> DataFrame:
    """Count how often a feature passes correlation pruning, and is selected, when each fold is held out in turn."""
    folds = with_fold(patient_labels(recordings), n_folds).select("id", "fold")
    patients = diagnosed_patient_means(recordings).join(folds, "id").materialize()
    training_cohorts = Cohorts(
        F.col("fold"), [set(range(n_folds)) - {fold} for fold in range(n_folds)]
    )
    times_selected, times_kept = Counter(), Counter()
    for stats in compute_selection_stats(patients, cohorts=training_cohorts):
        times_selected.update(stats.select(k))
        times_kept.update(stats.pairs.prune().kept)
    rows = [
        (feature, count, times_kept[feature])
        for feature, count in times_selected.most_common()
    ]
    return create_local_dataframe(
        recordings.sparkSession,
        rows,
        "feature string, times_selected int, times_kept int",
    )
