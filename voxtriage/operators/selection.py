"""Feature selection: prune correlated features, then keep those with the highest chi-squared score.

All statistics are computed in Spark. Only the results, whose size depends on the number of columns, are
collected to the driver, which needs the selected columns to build the next query plan.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import (
    TIE_DECIMALS,
    name_at,
    min_max_scale,
    has_nonzero_range,
)
from voxtriage.operators.correlation import Cohorts, pairwise_correlations
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.runtime import run_concurrently
from voxtriage.study import CORRELATION_THRESHOLD, K_FEATURES


def minmax_scale(cells: DataFrame) -> DataFrame:
    """Add ``scaled`` to long-format (pos, value) rows by min-max scaling each feature to [0, 1]."""
    ranges = cells.groupBy("pos").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    # The ranges are small enough to broadcast: one row per feature.
    return (
        cells.join(F.broadcast(ranges), "pos")
        .withColumn(
            "scaled", min_max_scale(F.col("value"), F.col("low"), F.col("high"))
        )
        .drop("low", "high")
    )


def chi2_scores(cells: DataFrame, cohorts: Cohorts | None = None) -> DataFrame:
    """Score long-format (class, pos, value) rows, returning one (cohort, pos, n, chi2) row per cohort and feature.

    Min-max scaled values are treated as frequencies, and chi2 compares each class's observed total with the total
    expected from its fraction of the rows. This differs from Spark ML's test for categorical features.
    For two classes the sum of (observed - expected)^2 / expected reduces to

        n0 * n1 * (mean1 - mean0)^2 / ((max - min) * (n0 * (mean0 - min) + n1 * (mean1 - min)))

    so no separate scaling pass is needed. Constant features get a null score.
    """
    cohorts = cohorts or Cohorts.everyone()
    class_values = [F.when(F.col("class") == label, F.col("value")) for label in (0, 1)]
    part_stats = cells.groupBy(cohorts.part.alias("part"), "pos").agg(
        *[
            F.count(value).alias(f"n{label}")
            for label, value in enumerate(class_values)
        ],
        *[
            F.sum(value).alias(f"sum{label}")
            for label, value in enumerate(class_values)
        ],
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    memberships = F.array(*[F.col("part").isin(*parts) for parts in cohorts.members])
    cohort_stats = (
        part_stats.select("*", F.posexplode(memberships).alias("cohort", "is_member"))
        .where("is_member")
        .groupBy("cohort", "pos")
        .agg(
            *[F.sum(name).alias(name) for name in ("n0", "n1", "sum0", "sum1")],
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    n0 = F.col("n0")
    n1 = F.col("n1")
    low = F.col("low")
    high = F.col("high")
    mean0 = F.try_divide("sum0", n0)
    mean1 = F.try_divide("sum1", n1)
    shifted_sum = n0 * (mean0 - low) + n1 * (mean1 - low)
    chi2 = F.coalesce(
        F.try_divide((mean1 - mean0) ** 2 * n0 * n1, (high - low) * shifted_sum),
        F.lit(0.0),
    )
    return cohort_stats.select(
        "cohort",
        "pos",
        (n0 + n1).alias("n"),
        F.when(has_nonzero_range(low, high), chi2).alias("chi2"),
    )


def chi2_ranking(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's chi2 score and rank (``place``). Null scores rank last, and ties go to the later column."""
    feature_positions = cells.sparkSession.range(
        len(features), numPartitions=1
    ).selectExpr("int(id) as pos")
    # The unpartitioned window is safe because there is only one row per feature.
    rank_window = Window.orderBy(
        F.round("chi2", TIE_DECIMALS).desc_nulls_last(), F.desc("pos")
    )
    return feature_positions.join(chi2_scores(cells), "pos", "left").select(
        name_at(features).alias("feature"),
        F.zeroifnull("n").alias("n_patients"),
        "chi2",
        F.row_number().over(rank_window).alias("place"),
    )


def chi2_by_feature(
    patients: FeatureMatrix, cohorts: Cohorts | None = None
) -> list[dict[str, float]]:
    """Collect a mapping of feature name to chi2 score for each cohort, omitting null scores."""
    cohorts = cohorts or Cohorts.everyone()
    scores = [{} for _ in cohorts.members]
    for row in (
        chi2_scores(patients.cells(), cohorts).where("chi2 is not null").collect()
    ):
        scores[row.cohort][patients.features[row.pos]] = row.chi2
    return scores


@dataclass(frozen=True)
class PruningResult:
    """The result of correlation pruning.

    ``kept`` is in reverse schema order. ``dropped`` maps a feature to the kept feature it correlates with and their r.
    """

    kept: list[str]
    dropped: dict[str, tuple[str, float]]


@dataclass(frozen=True)
class CorrelatedPairs:
    """Highly correlated pairs. ``earlier`` maps each feature to its (preceding feature, r) pairs, in schema order."""

    features: Sequence[str]
    earlier: dict[str, list[tuple[str, float]]]

    def prune(
        self, threshold: float = CORRELATION_THRESHOLD, absolute: bool = False
    ) -> PruningResult:
        """Greedily drop each feature whose correlation with an earlier kept feature exceeds the threshold."""
        dropped: dict[str, tuple[str, float]] = {}
        for feature in self.features:
            for other, r in self.earlier.get(feature, ()):
                if (
                    other not in dropped
                    and round(abs(r) if absolute else r, TIE_DECIMALS) > threshold
                ):
                    dropped[feature] = (other, r)
                    break
        return PruningResult(
            [feature for feature in reversed(self.features) if feature not in dropped],
            dropped,
        )


def find_correlated_pairs(
    matrix: FeatureMatrix,
    min_corr: float = CORRELATION_THRESHOLD,
    cohorts: Cohorts | None = None,
) -> list[CorrelatedPairs]:
    """Collect the pairs with ``|r| > min_corr`` per cohort, which is enough to prune at that threshold or higher."""
    cohorts = cohorts or Cohorts.everyone()
    names = matrix.features
    pairs = pairwise_correlations(matrix, cohorts).where(
        (F.col("a") < F.col("b")) & (F.abs("r") > min_corr)
    )
    pairs_by_cohort = [defaultdict(list) for _ in cohorts.members]
    for pair in pairs.drop("n").toArrow().sort_by("a").to_pylist():
        pairs_by_cohort[pair["cohort"]][names[pair["b"]]].append(
            (names[pair["a"]], pair["r"])
        )
    return [
        CorrelatedPairs(names, dict(cohort_pairs)) for cohort_pairs in pairs_by_cohort
    ]


@dataclass(frozen=True)
class FeatureSelectionStats:
    """Precomputed statistics for one cohort, reusable across feature selections without rescanning the data."""

    pairs: CorrelatedPairs
    chi2: dict[str, float]

    def select(
        self,
        k: int = K_FEATURES,
        threshold: float = CORRELATION_THRESHOLD,
        absolute: bool = False,
    ) -> list[str]:
        return select_top_k_features(
            self.pairs.prune(threshold, absolute).kept, self.chi2, k
        )


def select_top_k_features(
    candidates: Sequence[str], chi2: dict[str, float], k: int
) -> list[str]:
    """Return the top k candidates by chi2, in input order. Unscored ones rank last, and ties go to the later one."""
    if k < 1:
        raise InvalidInput(f"At least one feature has to be selected, not {k}.")
    sorted_by_score = sorted(
        candidates, key=lambda feature: round(chi2.get(feature, -1.0), TIE_DECIMALS)
    )
    top_k = set(sorted_by_score[-k:])
    return [feature for feature in candidates if feature in top_k]


def compute_selection_stats(
    patients: FeatureMatrix,
    min_corr: float = CORRELATION_THRESHOLD,
    cohorts: Cohorts | None = None,
) -> list[FeatureSelectionStats]:
    """Compute selection statistics per cohort, valid for thresholds of at least ``min_corr``, in two scans total."""
    pairs, scores = run_concurrently(
        patients.spark,
        [
            lambda: find_correlated_pairs(patients, min_corr, cohorts),
            lambda: chi2_by_feature(patients, cohorts),
        ],
    )
    return [FeatureSelectionStats(*cohort_stats) for cohort_stats in zip(pairs, scores)]
