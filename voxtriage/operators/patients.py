"""Aggregate recordings to patient level by averaging the finite values of each column.

Recordings are grouped by patient and column block. Partial aggregation before the shuffle handles skew, so a
patient with a third of all recordings costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import (
    evaluate_once,
    finite_or_null,
    pack_doubles,
    sql_array,
)
from voxtriage.operators.blocks import split_column_blocks
from voxtriage.operators.matrix import FeatureMatrix, require_columns

# At three aggregation buffer fields per column, this keeps a block within the 100-field whole-stage codegen limit.
BLOCK_WIDTH = 31

# Upper bound on the relative error of one double-precision addition.
ROUNDING_ERROR = 1.2e-16


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def feature_columns(recordings: DataFrame) -> list[str]:
    """Return all columns except id and class, in schema order, after validating that they are numeric."""
    require_columns(recordings, ["id", "class"])
    features = [name for name in recordings.columns if name not in ("id", "class")]
    if not features:
        raise InvalidInput("The recordings have no columns besides id and class.")
    non_numeric = sorted(set(features) - set(numeric_columns(recordings)))
    if non_numeric:
        raise InvalidInput(
            f"Features have to be numbers; drop or convert {', '.join(non_numeric)}."
        )
    return features


def non_id_columns(recordings: DataFrame) -> list[str]:
    """Return all columns except id, in schema order."""
    return [name for name in recordings.columns if name != "id"]


def aggregate_blocks(
    recordings: DataFrame,
    columns: Sequence[str],
    width: int = BLOCK_WIDTH,
    **agg_funcs: str,
) -> DataFrame:
    """Aggregate by patient and block: mean class, ``n_recordings`` and one array per named SQL aggregate function."""
    width = min(len(columns), width)
    array_aggs = [
        sql_array(f"{func}(c{i})" for i in range(width)).alias(name)
        for name, func in agg_funcs.items()
    ]
    return (
        split_column_blocks(recordings, ["id", "class"], columns, width)
        .where("id is not null")
        .groupBy("id", "first_pos")
        .agg(
            F.avg(finite_or_null(F.col("class"))).alias("class"),
            F.count("*").alias("n_recordings"),
            *array_aggs,
        )
    )


def exact_mean_blocks(recordings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``aggregate_blocks`` with the means as ``values``, ensuring the mean of identical values is exact.

    Summing n values can accumulate n rounding errors, which would make a constant feature vary between patients.
    A mean within that tolerance of the maximum is replaced by the maximum.
    """

    def snap_to_max(mean: Column, high: Column) -> Column:
        return F.when(
            high - mean <= F.col("n_recordings") * ROUNDING_ERROR * F.abs(high), high
        ).otherwise(mean)

    blocks = aggregate_blocks(recordings, columns, values="avg", highs="max")
    return blocks.withColumn(
        "values", evaluate_once(F.zip_with("values", "highs", snap_to_max))
    ).drop("highs")


def join_blocks(blocks: DataFrame, n_columns: int) -> DataFrame:
    """Concatenate each patient's blocks into one row with arrays of length ``n_columns``."""
    if n_columns <= BLOCK_WIDTH:
        return blocks.drop("first_pos")
    scalar_cols = ["class", "n_recordings"]
    array_cols = [
        name for name in blocks.columns if name not in ("id", "first_pos", *scalar_cols)
    ]
    # The collected list is bounded: one entry per block, regardless of the number of recordings.
    sorted_blocks = F.sort_array(F.collect_list(F.struct("first_pos", *array_cols)))
    flattened_cols = [
        F.slice(F.flatten(F.col("blocks")[name]), 1, n_columns).alias(name)
        for name in array_cols
    ]
    return (
        blocks.repartition("id")
        .groupBy("id")
        .agg(
            *[F.first(name).alias(name) for name in scalar_cols],
            sorted_blocks.alias("blocks"),
        )
        .select("id", *scalar_cols, *flattened_cols)
    )


def _filter_valid_class(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("class").isin(0.0, 1.0)).withColumn(
        "class", F.col("class").cast("int")
    )


def all_patient_means(recordings: DataFrame, features: Sequence[str]) -> FeatureMatrix:
    """Return feature means for every patient. ``class`` is the mean label, which is fractional if labels conflict."""
    means = join_blocks(exact_mean_blocks(recordings, features), len(features))
    return FeatureMatrix(means.drop("n_recordings"), features)


def diagnosed_patient_means(
    recordings: DataFrame, features: Sequence[str] | None = None
) -> FeatureMatrix:
    """Return feature means for patients whose recordings agree on class 0 or 1. Defaults to all features."""
    features = feature_columns(recordings) if features is None else features
    return all_patient_means(recordings, features).transform(_filter_valid_class)


def diagnosed_means_long(recordings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``diagnosed_patient_means`` in long format (id, class, pos, value), with no ``join_blocks`` shuffle."""
    return (
        _filter_valid_class(exact_mean_blocks(recordings, features))
        .select(
            "id",
            "class",
            "first_pos",
            F.posexplode_outer("values").alias("shift", "value"),
        )
        .selectExpr("id", "class", "first_pos + shift as pos", "value")
        .where(F.col("pos") < len(features))
    )


def class_stats_by_patient(recordings: DataFrame) -> DataFrame:
    """Return the mean class, recording count and label counts for each id, including the null id."""
    require_columns(recordings, ["id", "class"])
    label = finite_or_null(F.col("class"))
    return recordings.groupBy("id").agg(
        F.avg(label).alias("mean_class"),
        F.count("*").alias("n_recordings"),
        F.count_if(label == 1).alias("n_class_1"),
        F.count_if(label == 0).alias("n_class_0"),
        F.count_if(label.isNull()).alias("n_unlabelled"),
    )


def patient_labels(recordings: DataFrame) -> DataFrame:
    """Return the id and class of diagnosed patients, reading only those two columns."""
    patients = (
        class_stats_by_patient(recordings)
        .where("id is not null")
        .select("id", F.col("mean_class").alias("class"))
    )
    return _filter_valid_class(patients)


def _label_status() -> Column:
    mean_class = F.col("mean_class")
    return (
        F.when(F.col("id").isNull(), "no_id")
        .when(mean_class.isNull(), "no_class")
        .when(mean_class.isin(0.0, 1.0), "diagnosed")
        .otherwise("unclear_class")
    )


def label_problems(recordings: DataFrame) -> DataFrame:
    """Return the patients excluded from training because of missing or conflicting labels."""
    class_stats = class_stats_by_patient(recordings)
    return class_stats.select(
        "id", _label_status().alias("problem"), *class_stats.columns[1:]
    ).where(F.col("problem").isin("no_class", "unclear_class"))


def label_quality_summary(recordings: DataFrame) -> DataFrame:
    """Return a single-row summary of label quality, with counts of the data excluded from training."""
    status = _label_status()
    return class_stats_by_patient(recordings).agg(
        F.zeroifnull(F.sum("n_recordings")).alias("n_recordings"),
        F.zeroifnull(F.sum(F.when(status == "no_id", F.col("n_recordings")))).alias(
            "n_without_id"
        ),
        F.count_if(status == "diagnosed").alias("n_diagnosed"),
        F.count_if(status == "no_class").alias("n_no_class"),
        F.count_if(status == "unclear_class").alias("n_unclear_class"),
    )


def mean_blocks(recordings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate the means and counts for ``patient_table``. Kept separate so a stream can hold them as state."""
    return aggregate_blocks(recordings, columns, values="avg", _counts="count")


def patient_table(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per patient with one column per mean. ``_counts`` holds the number of values in each mean."""
    return FeatureMatrix(
        join_blocks(blocks, len(columns)).select("id", "_counts", "values"), columns
    ).wide()


def unpivot_patient_means(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot a patient table to one row per patient and column: ``column_name``, ``n_values`` and ``mean_value``."""
    cells = FeatureMatrix(
        wide_df.select("id", "_counts", pack_doubles(columns).alias("values")), columns
    ).cells()
    return cells.selectExpr(
        "id",
        "feature as column_name",
        "_counts[pos] as n_values",
        "value as mean_value",
    )
