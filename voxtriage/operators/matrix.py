"""The feature matrix representation shared by the operators."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import (
    finite_or_null_sql,
    has_no_nulls,
    name_at,
    quoted,
    sql_array,
    string_array_literal,
)
from voxtriage.runtime import materialize


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise InvalidInput(f"The table has no column named {', '.join(missing)}.")


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame whose array column ``values`` holds one finite double or null for each name in ``features``.

    Packing hundreds of features into one array keeps plans small and preserves whole-stage code generation, which
    Spark disables beyond 100 columns. All other columns, such as id and class, are passed through.
    """

    rows: DataFrame
    features: Sequence[str]

    @staticmethod
    def from_wide(
        df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str] = ()
    ) -> "FeatureMatrix":
        """Pack the feature columns into an array, replacing NaN and infinite values with null."""
        require_columns(df, [*passthrough_cols, *features])
        values = sql_array(finite_or_null_sql(quoted(name)) for name in features).cast(
            "array<double>"
        )
        return FeatureMatrix(
            df.select(*passthrough_cols, values.alias("values")), features
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def carried(self) -> list[str]:
        return [name for name in self.rows.columns if name != "values"]

    def transform(
        self, func: Callable[..., DataFrame], *args, **kwargs
    ) -> "FeatureMatrix":
        """Apply a DataFrame transformation that leaves ``values`` unchanged."""
        return FeatureMatrix(func(self.rows, *args, **kwargs), self.features)

    def where(self, condition: Column | str) -> "FeatureMatrix":
        return FeatureMatrix(self.rows.where(condition), self.features)

    def with_column(self, name: str, value: Column) -> "FeatureMatrix":
        return FeatureMatrix(self.rows.withColumn(name, value), self.features)

    def carrying(self, *columns: str) -> "FeatureMatrix":
        return FeatureMatrix(self.rows.select(*columns, "values"), self.features)

    def join(self, narrow_df: DataFrame, key: str) -> "FeatureMatrix":
        """Join a narrow DataFrame on a key unique to each row on both sides. A hash join avoids sorting wide rows."""
        return FeatureMatrix(
            self.rows.join(narrow_df.hint("shuffle_hash"), key), self.features
        )

    def complete(self) -> "FeatureMatrix":
        """Drop rows with any missing feature. Values are never imputed."""
        return self.where(has_no_nulls(F.col("values")))

    def with_blank_row(self) -> "FeatureMatrix":
        """Append an all-null row so that per-feature statistics include every feature even for empty input."""
        null_values = F.array_repeat(F.lit(None).cast("double"), len(self.features))
        null_row_df = self.spark.range(1, numPartitions=1).select(
            null_values.alias("values")
        )
        return FeatureMatrix(
            self.rows.unionByName(null_row_df, allowMissingColumns=True), self.features
        )

    def materialize(self) -> "FeatureMatrix":
        return self.transform(materialize)

    def positions(self, features: Sequence[str]) -> list[int]:
        position_by_name = {name: pos for pos, name in enumerate(self.features)}
        return [position_by_name[name] for name in features]

    def value_of(self, feature: str) -> Column:
        return F.col("values")[self.features.index(feature)]

    def values_of(self, features: Sequence[str]) -> Column:
        if list(features) == list(self.features):
            return F.col("values")
        return sql_array(f"`values`[{pos}]" for pos in self.positions(features))

    def lacking(self, features: Sequence[str] | None = None) -> Column:
        """Return the names of each row's null features among ``features`` (default: all), preserving order."""
        names = self.features if features is None else features
        return F.filter(
            string_array_literal(names),
            lambda _, pos: F.get(self.values_of(names), pos).isNull(),
        )

    def select(self, features: Sequence[str]) -> "FeatureMatrix":
        """Keep only the given features, in the given order."""
        return FeatureMatrix(
            self.rows.withColumn("values", self.values_of(features)), list(features)
        )

    def cells(self) -> DataFrame:
        """Explode to one row per input row and feature, with ``pos``, ``value`` and ``feature`` columns."""
        # posexplode_outer stops the optimizer from recomputing the array just to check that it is non-empty.
        long_df = self.rows.select(
            *self.carried, F.posexplode_outer("values").alias("pos", "value")
        )
        return long_df.withColumn("feature", name_at(self.features))

    def wide(self) -> DataFrame:
        """Unpack to one column per feature, with ``class`` last to match the recording table schema."""
        leading_cols = [quoted(name) for name in self.carried if name != "class"]
        feature_exprs = [
            f"`values`[{pos}] as {quoted(name)}"
            for pos, name in enumerate(self.features)
        ]
        trailing_cols = ["class"] if "class" in self.carried else []
        return self.rows.selectExpr(*leading_cols, *feature_exprs, *trailing_cols)
