"""Feature drift between scoring requests and the models' baseline data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import name_at
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.ranking import with_running_totals
from voxtriage.runtime import materialize_as_parquet


def weekly_drift(requests: FeatureMatrix, baseline: FeatureMatrix) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance and mean shift per feature and week of ``received_at``.

    The shift is in baseline standard deviations. Two empirical CDFs differ most at or just before a step of one of
    them, so the baseline is ranked once rather than once per week, and then looked up at the request values.
    """
    day = F.col("received_at").cast("date")
    value = F.col("value")
    group_keys = ["week_start", "pos"]
    request_counts_df = materialize_as_parquet(
        requests.cells()
        .groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"), "pos", "value")
        .agg(F.count("*").alias("asked"))
    )
    baseline_df = baseline.cells().where(value.isNotNull())
    counts_df = baseline_df.select("pos", "value", F.lit(1).alias("known")).union(
        request_counts_df.select("pos", "value", F.lit(0))
    )
    counts_df = counts_df.groupBy("pos", "value").agg(F.sum("known").alias("known"))
    ranks_df = with_running_totals(counts_df, ["pos"], value, ["known"])
    cumulative_df = with_running_totals(
        request_counts_df.join(ranks_df, ["pos", "value"]), group_keys, value, ["asked"]
    )

    def compute_cdf_distance(left_limit: bool) -> Column:
        request_cdf, baseline_cdf = (
            F.try_divide(
                F.col(f"{side}_so_far") - (F.col(side) if left_limit else 0),
                f"{side}_total",
            )
            for side in ("asked", "known")
        )
        return F.abs(request_cdf - baseline_cdf)

    weekly_df = cumulative_df.groupBy(*group_keys).agg(
        F.sum("asked").alias("n_requests"),
        F.max("known_total").alias("n_baseline"),
        F.max(
            F.greatest(
                compute_cdf_distance(left_limit=False),
                compute_cdf_distance(left_limit=True),
            )
        ).alias("ks_distance"),
        F.sum(value * (F.col("asked") / F.col("asked_total"))).alias("week_mean"),
    )
    stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value))
    baseline_stats_df = baseline_df.groupBy("pos").agg(
        F.avg(value).alias("mean"), stddev.alias("spread")
    )
    return weekly_df.join(baseline_stats_df, "pos", "left").select(
        "week_start",
        name_at(requests.features).alias("feature"),
        "n_requests",
        "n_baseline",
        "ks_distance",
        F.try_divide(F.col("week_mean") - F.col("mean"), "spread").alias("mean_shift"),
    )
