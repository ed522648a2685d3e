"""Classification metrics derived from confusion matrix counts.

A scored DataFrame has the true ``class`` (0 or 1) and a ``score`` (the probability of class 1). ``group_cols``
lists the grouping columns, such as the model; all groups are evaluated in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.functions.columns import (
    TIE_DECIMALS,
    predicted_class,
    ratio_or_zero,
    round_for_display,
)
from voxtriage.study import CLASS_LABELS

MODEL_GROUP_KEYS = ("model",)
HEADLINE_METRICS = ("accuracy", "f1", "roc_auc")

# Maps each confusion matrix cell to its (true class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def is_valid_score_row() -> Column:
    """Check that a logged row has a confirmed diagnosis and a score in [0, 1]."""
    return F.col("class").isin(0, 1) & F.col("score").between(0.0, 1.0)


def confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, with invalid rows counted as ``n_skipped``."""
    prediction = F.when(is_valid_score_row(), predicted_class(F.col("score")))
    return scored_df.groupBy(*group_cols).agg(
        *[
            F.count_if((F.col("class") == actual) & (prediction == predicted)).alias(
                cell
            )
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ],
        F.count_if(prediction.isNull()).alias("n_skipped"),
    )


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``accuracy``, ``sensitivity``, ``specificity`` and the ``f1`` of the affected class."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return counts_df.withColumns(
        {
            "n_rows": tn + fp + fn + tp,
            "accuracy": F.try_divide(tn + tp, tn + fp + fn + tp),
            "sensitivity": F.try_divide(tp, tp + fn),
            "specificity": F.try_divide(tn, tn + fp),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def round_headline_metrics(df: DataFrame) -> DataFrame:
    """Round any headline metric columns present in the DataFrame."""
    return df.withColumns(
        {
            name: round_for_display(name)
            for name in HEADLINE_METRICS
            if name in df.columns
        }
    )


def confusion_matrix(
    counts_df: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Unpivot confusion counts to four rows per group, including zero counts."""
    cells = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *group_cols,
        f"stack({len(CONFUSION_CELLS)}, {cells}) as (true_class, predicted_class, n_rows)",
    )


def classification_report(
    counts_df: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Return each group's per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    n_healthy = tn + fp
    n_affected = fn + tp
    total = tn + fp + fn + tp

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    healthy = compute_class_metrics(tn, fn, fp)
    affected = compute_class_metrics(tp, fp, fn)
    weighted = [
        ratio_or_zero(h * n_healthy + a * n_affected, total)
        for h, a in zip(healthy, affected)
    ]
    rows = {
        CLASS_LABELS[0]: [*healthy, n_healthy],
        CLASS_LABELS[1]: [*affected, n_affected],
        "accuracy": [F.lit(None), F.lit(None), ratio_or_zero(tn + tp, total), total],
        "macro avg": [*[(h + a) / 2 for h, a in zip(healthy, affected)], total],
        "weighted avg": [*weighted, total],
    }
    stacked = F.stack(
        F.lit(len(rows)),
        *[cell for name, row in rows.items() for cell in (F.lit(name), *row)],
    )
    return counts_df.select(
        *group_cols,
        stacked.alias(
            "row_name", "precision_score", "recall_score", "f1_score", "support"
        ),
    )


def calibration_table(
    scored_df: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS, n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score for each score bin."""
    score = F.col("score")
    # Multiplying by the number of bins would round some scores just below a bin edge into the next bin.
    bin_index = sum((score >= i / n_bins).cast("int") for i in range(n_bins)) - 1
    return scored_df.groupBy(*group_cols, bin_index.alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg(score).alias("mean_score"),
        F.avg("class").alias("positive_share"),
        F.avg((score - F.col("class")) ** 2).alias("brier"),
    )


def average_scores_by_patient(
    scored_df: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Return a scored DataFrame with each patient's mean score, excluding patients with conflicting diagnoses."""
    return (
        scored_df.where("id is not null")
        .groupBy(*group_cols, "id")
        .agg(
            F.round(F.avg("score"), TIE_DECIMALS).alias("score"),
            F.avg("class").alias("class"),
        )
        .where(F.col("class").isin(0.0, 1.0))
    )


def leaderboard(metrics_df: DataFrame) -> DataFrame:
    """Add ``place`` and ``is_best`` by ROC-AUC, breaking ties by name. The global window has only one row per model."""
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("roc_auc"), "model"))
    return metrics_df.withColumn("place", rank).withColumn(
        "is_best", F.col("place") == 1
    )


def metric_comparison(metrics_df: DataFrame) -> DataFrame:
    """Return one row per model and headline metric, with the difference from the best model's value."""
    best_value = F.max("metric_value").over(Window.partitionBy("metric"))
    return metrics_df.unpivot(
        "model", HEADLINE_METRICS, "metric", "metric_value"
    ).withColumn("behind_best", round_for_display(best_value - F.col("metric_value")))
