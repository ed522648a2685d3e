"""Read a study's CSV export, inferring the schema from files that share a common header.

For files with mismatched headers or malformed lines, use the ingest job, which tracks the status of every line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import name_at, quoted, sql_array
from voxtriage.operators.matrix import require_columns
from voxtriage.runtime import materialize, materialize_as_parquet
from voxtriage.sources.uploads import INTEGER_PATTERN, MISSING_TOKENS, NUMBER_PATTERN


@dataclass(frozen=True)
class CsvExport:
    """Typed ``recordings``, stored as Parquet for repeated scans, and ``columns``, with one metadata row per column."""

    recordings: DataFrame
    columns: DataFrame


def _column_types(raw_df: DataFrame) -> DataFrame:
    """Compute ``n_missing``, ``inferred_type`` and ``is_whole`` for each column across all files.

    ``is_whole`` is true if every non-missing value is a whole number that fits in 64 bits.
    """
    field = F.col("field")
    is_missing = field.isNull() | field.isin(*MISSING_TOKENS)
    fits_64_bits = F.substring_index(field, ".", 1).try_cast("long").isNotNull()
    # Tools without nullable integers write 7 as "7.0" if the column has any missing values.
    is_whole = field.rlike(rf"\A{INTEGER_PATTERN}(?:\.0*)?\z") & fits_64_bits
    kind = (
        F.when(is_missing, "missing")
        .when(is_whole, F.when(field.contains("."), "whole").otherwise("integer"))
        .when(
            field.rlike(rf"\A(?:{NUMBER_PATTERN}|[+-]?(?i:inf|infinity))\z"), "number"
        )
        .otherwise("text")
    )
    counts = (
        raw_df.select(
            F.posexplode(sql_array(map(quoted, raw_df.columns))).alias("pos", "field")
        )
        .groupBy("pos", kind.alias("kind"))
        .count()
    )

    def count_values(*kinds: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind").isin(*kinds), F.col("count"))))

    inferred_type = F.when(count_values("text") > 0, "string").when(
        count_values("missing", "whole", "number") > 0, "double"
    )
    column_positions = raw_df.sparkSession.range(
        len(raw_df.columns), numPartitions=1
    ).selectExpr("int(id) as pos")
    return (
        column_positions.join(counts, "pos", "left")
        .groupBy(name_at(raw_df.columns).alias("column_name"), "pos")
        .agg(
            count_values("missing").alias("n_missing"),
            inferred_type.otherwise("bigint").alias("inferred_type"),
            (count_values("number", "text") == 0).alias("is_whole"),
        )
    )


def read_export(spark: SparkSession, path: str) -> CsvExport:
    """Read a CSV file or directory with headers and cast each column to its inferred type.

    Only missing-value tokens become null; other text is never coerced to null. IDs remain strings unless all are
    whole numbers. Non-numeric values in any other column raise ``InvalidInput`` with the column's name.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    require_columns(raw_df, ["id", "class"])
    column_types = materialize(_column_types(raw_df))
    schema_rows = sorted(column_types.collect(), key=lambda row: row.pos)
    non_numeric_columns = [
        row.column_name
        for row in schema_rows
        if row.inferred_type == "string" and row.column_name != "id"
    ]
    if non_numeric_columns:
        raise InvalidInput(
            f"Features and class have to be numbers; drop or convert {', '.join(non_numeric_columns)}."
        )

    def build_cast_expr(column: Row) -> str:
        name = quoted(column.column_name)
        sql_type = column.inferred_type
        if column.column_name == "id":
            sql_type = "bigint" if column.is_whole else "string"
        value = f"substring_index({name}, '.', 1)" if sql_type == "bigint" else name
        return f"if({name} in {MISSING_TOKENS}, null, cast({value} as {sql_type})) as {name}"

    return CsvExport(
        materialize_as_parquet(raw_df.selectExpr(*map(build_cast_expr, schema_rows))),
        column_types.drop("is_whole"),
    )
