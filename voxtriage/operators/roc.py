"""Rank-based metrics: ROC curves, ROC-AUC and screening thresholds.

Rows are first counted per distinct score, so ties cannot cause skew. The distinct scores are then
range-partitioned and ranked in parallel, so no single task has to hold all of a model's scores.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import predicted_class
from voxtriage.operators.metrics import MODEL_GROUP_KEYS, with_classification_metrics
from voxtriage.operators.ranking import with_running_totals, with_slice
from voxtriage.runtime import materialize, materialize_as_parquet
from voxtriage.study import RESAMPLE_SEED

AUC_TOLERANCE = 0.002

# The log-odds of a double lie between -745 and 37, so a group has fewer than 51,000 bins at this resolution.
BINS_PER_LOG_ODDS = 64
SUB_BINS_PER_BIN = 1024

BOOTSTRAP_DRAWS = 1000
BOOTSTRAP_BANDS_PER_CLASS = 256
MIN_BOOTSTRAP_CLASS_SIZE = 20

_CLASS_COUNTS = ("n_positive", "n_negative")


def _count_classes() -> list[Column]:
    return [
        F.count_if(F.col("class") == label).alias(name)
        for label, name in zip((1, 0), _CLASS_COUNTS)
    ]


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _n_pairs() -> Column:
    """Return the number of positive/negative pairs, as a double to avoid 64-bit integer overflow."""
    return F.col("n_positive").cast("double") * F.col("n_negative")


def _score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, "score").agg(*_count_classes())


def _with_concordant_pairs(bands: DataFrame, asc_window: WindowSpec) -> DataFrame:
    """Increment ``wins`` by the concordant pairs between each score band's positives and lower bands' negatives."""
    n_below = F.sum("n_negative").over(
        asc_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_negative")
    return bands.withColumn(
        "wins", F.col("wins") + F.col("n_positive").cast("double") * n_below
    )


def binary_metrics(
    scored: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Compute class sizes, confusion counts, derived rates and the exact ``roc_auc`` per group in one pass.

    ROC-AUC is the fraction of positive/negative pairs in which the positive scores higher. Ties count as half.
    """
    prediction = predicted_class(F.col("score"))
    scores = with_slice(_score_counts(scored, by), by, F.col("score")).withColumns(
        {
            "wins": _n_pairs() / 2,
            "tp": prediction * F.col("n_positive"),
            "fp": prediction * F.col("n_negative"),
        }
    )
    totals = _sums(*_CLASS_COUNTS, "wins", "tp", "fp")
    slice_window = Window.partitionBy(*by, "slice").orderBy("score")
    group_window = Window.partitionBy(*by).orderBy("slice")
    slice_totals = (
        _with_concordant_pairs(scores, slice_window).groupBy(*by, "slice").agg(*totals)
    )
    group_totals = (
        _with_concordant_pairs(slice_totals, group_window).groupBy(*by).agg(*totals)
    )
    return with_classification_metrics(
        group_totals.select(
            *by,
            *_CLASS_COUNTS,
            (F.col("n_negative") - F.col("fp")).alias("tn"),
            "fp",
            (F.col("n_positive") - F.col("tp")).alias("fn"),
            "tp",
            F.try_divide("wins", _n_pairs()).alias("roc_auc"),
        )
    )


def _histogram(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*by, "bin").agg(
        *_count_classes(), F.min("score").alias("low"), F.max("score").alias("high")
    )


def _bins_to_refine(bins: DataFrame, by: Sequence[str], tolerance: float) -> DataFrame:
    """Return the bins that exceed their share of the tolerance, in groups whose total error bound exceeds it.

    Each such bin holds more than a ``tolerance`` fraction of both classes, so a group has fewer than 1 / tolerance.
    """
    group_window = Window.partitionBy(*by)
    positive_frac, negative_frac = (
        F.try_divide(name, F.sum(name).over(group_window)) for name in _CLASS_COUNTS
    )
    error_bound = F.when(
        F.col("low") < F.col("high"), positive_frac * negative_frac / 2
    )
    return (
        bins.withColumns(
            {
                "doubt": error_bound,
                "allowed": tolerance * (positive_frac + negative_frac) / 2,
            }
        )
        .withColumn("is_crowded", F.sum("doubt").over(group_window) > tolerance)
        .where(F.col("is_crowded") & (F.col("doubt") > F.col("allowed")))
        .select(*by, "bin", "low", "high")
    )


def approximate_auc(
    scored: DataFrame,
    by: Sequence[str] = MODEL_GROUP_KEYS,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Estimate ROC-AUC to within ``tolerance`` from a log-odds histogram, without ranking the scores.

    Only pairs in the same bin can be misordered, so the histogram provides its own error bound. While the bound
    exceeds the tolerance, high-error bins are subdivided between their min and max scores, at one scan per iteration.
    """
    if tolerance <= 0:
        raise InvalidInput(
            "An estimate needs a tolerance above 0; binary_metrics gives the exact area."
        )
    score = F.col("score")
    log_odds = (
        F.when(score <= 0, -750.0)
        .when(score >= 1, 40.0)
        .otherwise(F.log(score) - F.log1p(-score))
    )
    rows = scored.select(
        *by,
        "class",
        "score",
        F.array(F.floor(log_odds * BINS_PER_LOG_ODDS)).alias("bin"),
    )
    bins = materialize(_histogram(rows, by))
    while not (coarse_bins := _bins_to_refine(bins, by, tolerance)).isEmpty():
        coarse_bins = materialize_as_parquet(coarse_bins)
        sub_bin = F.floor(
            (score - F.col("low")) / (F.col("high") - F.col("low")) * SUB_BINS_PER_BIN
        )
        rows = (
            rows.join(coarse_bins, [*by, "bin"])
            .withColumn("bin", F.array_append("bin", sub_bin))
            .drop("low", "high")
        )
        bins = materialize(
            bins.join(coarse_bins, [*by, "bin"], "left_anti").unionByName(
                _histogram(rows, by)
            )
        )
    return (
        _with_concordant_pairs(
            bins.withColumn("wins", _n_pairs() / 2),
            Window.partitionBy(*by).orderBy("low"),
        )
        .groupBy(*by)
        .agg(*_sums(*_CLASS_COUNTS, "wins"))
        .select(*by, *_CLASS_COUNTS, F.try_divide("wins", _n_pairs()).alias("roc_auc"))
    )


def cumulative_class_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score, with cumulative counts at or above that score and group totals."""
    return with_running_totals(
        _score_counts(scored, by), by, F.desc("score"), _CLASS_COUNTS
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS) -> DataFrame:
    """Return one ROC point per distinct score, with true and false positive counts and rates at or above it."""
    return cumulative_class_counts(scored, by).selectExpr(
        *by,
        "score as threshold",
        "n_positive_so_far as tp",
        "n_negative_so_far as fp",
        "try_divide(n_positive_so_far, n_positive_total) as tpr",
        "try_divide(n_negative_so_far, n_negative_total) as fpr",
    )


def screening_threshold(
    scored: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS, sensitivity: float = 0.95
) -> DataFrame:
    """Return the highest threshold that reaches the target sensitivity, with the resulting counts and rates."""
    cumulative_tp = F.col("n_positive_so_far")
    n_positive = F.col("n_positive_total")
    tp = F.min(cumulative_tp)
    fp = F.min("n_negative_so_far")
    n_negative = F.min("n_negative_total")
    return (
        cumulative_class_counts(scored, by)
        .where(
            (n_positive > 0) & (cumulative_tp >= n_positive * Decimal(str(sensitivity)))
        )
        .groupBy(*by)
        .agg(
            F.max("score").alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            (tp / F.min(n_positive)).alias("sensitivity"),
            F.try_divide(n_negative - fp, n_negative).alias("specificity"),
        )
    )


def _bootstrap_auc_offsets(
    positives: np.ndarray, negatives: np.ndarray, n_draws: int, seed: int
) -> np.ndarray:
    """Return the offsets of the 2.5th and 97.5th bootstrap percentiles from the observed AUC.

    ``positives`` and ``negatives`` hold the counts per score band, in descending score order.
    """
    rng = np.random.default_rng(seed)
    positive_fracs, negative_fracs = (
        np.vstack(
            [counts, rng.multinomial(counts.sum(), counts / counts.sum(), n_draws)]
        )
        / counts.sum()
        for counts in (positives, negatives)
    )
    aucs = (negative_fracs * (positive_fracs.cumsum(axis=1) - positive_fracs / 2)).sum(
        axis=1
    )
    return np.quantile(aucs[1:], [0.025, 0.975]) - aucs[0]


def bootstrap_auc(
    scored: DataFrame,
    by: Sequence[str] = MODEL_GROUP_KEYS,
    n_draws: int = BOOTSTRAP_DRAWS,
    seed: int = RESAMPLE_SEED,
) -> DataFrame:
    """Compute the exact ROC-AUC with a 95% confidence interval from a bootstrap stratified by class.

    Resampling only changes the row count at each score. Each group is therefore aggregated into a few hundred
    bands of adjacent scores, and a resample is one multinomial draw over the bands instead of a scan of the data.
    """

    @F.arrow_udf("array<double>")
    def compute_ci_offsets(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        groups = zip(
            positives.to_numpy(zero_copy_only=False),
            negatives.to_numpy(zero_copy_only=False),
        )
        return pa.array(
            [_bootstrap_auc_offsets(*bands, n_draws, seed) for bands in groups],
            pa.list_(pa.float64()),
        )

    band = sum(
        F.floor(
            (F.col(f"{name}_so_far") - F.col(name))
            / F.col(f"{name}_total")
            * BOOTSTRAP_BANDS_PER_CLASS
        )
        for name in _CLASS_COUNTS
    )
    negatives_below = (
        F.col("n_negative_total") - F.col("n_negative_so_far") + F.col("n_negative") / 2
    )
    sorted_bands = F.sort_array(F.collect_list(F.struct("band", *_CLASS_COUNTS)))
    group_totals = (
        cumulative_class_counts(scored, by)
        .where(
            F.least("n_positive_total", "n_negative_total") >= MIN_BOOTSTRAP_CLASS_SIZE
        )
        .groupBy(*by, band.alias("band"))
        .agg(
            *_sums(*_CLASS_COUNTS),
            F.sum(F.col("n_positive") * negatives_below).alias("wins"),
        )
        .groupBy(*by)
        .agg(*_sums(*_CLASS_COUNTS, "wins"), sorted_bands.alias("bands"))
        .withColumn(
            "shifts", compute_ci_offsets("bands.n_positive", "bands.n_negative")
        )
    )
    auc = F.col("wins") / _n_pairs()
    return group_totals.select(
        *by,
        (F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
        auc.alias("roc_auc"),
        F.greatest(F.least(auc + F.col("shifts")[0], auc), F.lit(0.0)).alias("auc_low"),
        F.least(F.greatest(auc + F.col("shifts")[1], auc), F.lit(1.0)).alias(
            "auc_high"
        ),
    )
