"""Parse uploaded CSV files. Each input row holds one file with its own header.

Spark's CSV reader applies one schema to all files and parses numbers leniently, so lines are split and validated
with SQL functions. Headers are resolved once per chunk; each line takes two regex passes regardless of width.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import (
    evaluate_once,
    index_of,
    is_finite,
    string_array_literal,
)
from voxtriage.operators.matrix import FeatureMatrix

OK = "ok"
BAD_WIDTH = "bad_width"
BAD_NUMBER = "bad_number"
NO_ID = "no_id"

LINES_PER_PIECE = 1000

# Field values treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"

# Both patterns expect a comma before every field, including the first.
_MISSING_FIELD_PATTERN = rf", *+(?:{'|'.join(MISSING_TOKENS)}) *+(?=,|\z)"
_INVALID_FIELD_PATTERN = rf",(?! *+(?:{NUMBER_PATTERN}|NaN) *+(?:,|\z))"


def deduplicate_and_chunk_uploads(uploads_df: DataFrame) -> DataFrame:
    """Deduplicate uploads and split them into chunks so that large files can be parsed in parallel.

    Each chunk replaces ``content`` with the file's ``header`` and ``n_lines``, and the data ``lines`` starting at
    ``first_line``. Every file yields at least one chunk. Each partition is deduplicated before the shuffle.
    """
    all_lines = F.array_remove(F.split(F.coalesce("content", F.lit("")), "\r?\n"), "")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest("n_lines", F.lit(1)), F.lit(LINES_PER_PIECE)
    )

    def build_chunk(start: Column) -> Column:
        return F.struct(
            start.alias("first_line"),
            F.slice("all_lines", start + 1, LINES_PER_PIECE).alias("lines"),
        )

    return (
        uploads_df.withColumn("all_lines", evaluate_once(all_lines))
        .withColumns(
            {
                "header": F.get("all_lines", 0),
                "n_lines": F.greatest(F.size("all_lines") - 1, F.lit(0)),
            }
        )
        .select("*", F.inline(F.transform(chunk_starts, build_chunk)))
        .drop("content", "all_lines")
        .dropDuplicates(["upload_id", "first_line"])
    )


def upload_metadata(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.where("first_line = 1").drop("first_line", "lines")


def _with_header_names(chunks_df: DataFrame) -> DataFrame:
    names = F.transform(F.split("header", ","), lambda name: F.trim(name))
    return chunks_df.where("header is not null").withColumn(
        "header", evaluate_once(names)
    )


def _strict_cast(field: Column, pattern: str, sql_type: str) -> Column:
    """Cast values matching ``pattern``, otherwise return null. A plain cast also accepts 'inf', '1.5d' and hex."""
    return F.when(field.rlike(rf"\A{pattern}\z"), field.try_cast(sql_type))


def _number_at(slot: Column) -> Column:
    return F.nanvl(F.get("numbers", slot), F.lit(None))


def _header_indices(names: Sequence[str]) -> Column:
    """Return (name, first header index or null) entries for ``names`` in order, then for the other header columns."""
    distinct_names = F.array_distinct("header")
    first_indices = F.when(
        F.size(distinct_names) == F.size("header"),
        F.sequence(F.lit(0), F.size("header") - 1),
    ).otherwise(F.transform(distinct_names, lambda name: index_of("header", name)))
    requested_map = F.map_from_arrays(
        string_array_literal(names), F.array_repeat(F.lit(0), len(names))
    )
    # map_zip_with matches keys by hash, which avoids scanning the header once per name.
    return F.map_entries(
        F.map_zip_with(
            requested_map,
            F.map_from_arrays(distinct_names, first_indices),
            lambda name, _, index: index,
        )
    )


def _lines_with_column_indices(
    chunks_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Explode chunks into one row per data ``line``, with its header's ``width`` and column indices."""
    names = [*features, "id", "class"]
    indices = F.col("located.value")
    header_layout = F.struct(
        F.size("header").alias("width"),
        F.slice(indices, 1, len(features)).alias("slots"),
        indices[names.index("id")].alias("id_slot"),
        indices[names.index("class")].alias("class_slot"),
        F.map_from_entries(F.slice("located", len(names) + 1, F.size("header"))).alias(
            "others"
        ),
    )
    return (
        _with_header_names(chunks_df)
        .withColumn("located", evaluate_once(_header_indices(names)))
        .select("upload_id", "first_line", "lines", F.inline(F.array(header_layout)))
        .select("*", F.posexplode("lines").alias("line_no", "line"))
        .withColumn("line_no", F.col("first_line") + F.col("line_no"))
    )


def parse_uploads(chunks_df: DataFrame, features: Sequence[str]) -> FeatureMatrix:
    """Parse chunks into one row per data line, resolving ``features`` by header name.

    Each row has ``line_no``, the raw ``line`` and ``status``. Accepted lines also have ``id``,
    ``class``, ``n_missing`` and ``other_columns``, a map of the unrequested columns. ``slots`` holds each
    feature's header index, or null if the file has no such column.
    """
    normalized_line = F.regexp_replace(
        F.concat(F.lit(","), "line"), _MISSING_FIELD_PATTERN, ",NaN"
    )
    numbers = F.when(
        ~F.col("filled").rlike(_INVALID_FIELD_PATTERN),
        F.col("fields").try_cast("array<double>"),
    )
    has_overflow = F.array_contains("numbers", math.inf) | F.array_contains(
        "numbers", -math.inf
    )
    patient_id = _strict_cast(
        F.trim(F.get("fields", "id_slot")), INTEGER_PATTERN, "long"
    )
    status = (
        F.when(F.size("fields") != F.col("width"), BAD_WIDTH)
        .when(F.isnull("numbers") | has_overflow, BAD_NUMBER)
        .when(patient_id.isNull(), NO_ID)
        .otherwise(OK)
    )
    parsed_df = (
        _lines_with_column_indices(chunks_df, features)
        .withColumn("filled", evaluate_once(normalized_line))
        .withColumn("fields", evaluate_once(F.split(F.substr("filled", F.lit(2)), ",")))
        .withColumn("numbers", evaluate_once(numbers))
        .select(
            "upload_id",
            "line_no",
            "line",
            status.alias("status"),
            patient_id.alias("id"),
            _number_at(F.col("class_slot")).alias("class"),
            (F.col("width") - F.size(F.array_remove("numbers", math.nan))).alias(
                "n_missing"
            ),
            F.transform_values("others", lambda _, slot: _number_at(slot)).alias(
                "other_columns"
            ),
            "slots",
            F.transform("slots", _number_at).alias("values"),
        )
    )
    return FeatureMatrix(parsed_df, features)


def accepted_lines(
    chunks_df: DataFrame, features: Sequence[str], passthrough_columns: Sequence[str]
) -> FeatureMatrix:
    """Return the valid lines with the values of ``features`` and the ``passthrough_columns``."""
    return (
        parse_uploads(chunks_df, features)
        .where(F.col("status") == OK)
        .carrying(*passthrough_columns)
    )


def infer_column_types(chunks_df: DataFrame) -> DataFrame:
    """Infer the narrowest data type for each column of each upload.

    Lines with the wrong field count are ignored. Integer columns with missing values are inferred as double,
    and columns with no data rows as string.
    """
    field, is_data = F.col("field"), F.col("is_data")
    n_lines = F.count_if(is_data)
    n_missing = F.count_if(is_data & field.isin(*MISSING_TOKENS))
    n_numbers = F.count_if(
        is_data & is_finite(_strict_cast(field, NUMBER_PATTERN, "double"))
    )
    n_integers = F.count_if(
        is_data & _strict_cast(field, INTEGER_PATTERN, "long").isNotNull()
    )
    inferred_type = (
        F.when((n_lines == 0) | (n_numbers + n_missing < n_lines), "string")
        .when(n_integers == n_lines, "bigint")
        .otherwise("double")
    )
    # A null sentinel line represents the header, so a file with no valid lines still reports its columns.
    return (
        _with_header_names(chunks_df)
        .select(
            "upload_id",
            "header",
            F.explode(F.array_append("lines", F.lit(None))).alias("line"),
        )
        .withColumn("fields", evaluate_once(F.coalesce(F.split("line", ","), "header")))
        .where(F.size("fields") == F.size("header"))
        .selectExpr(
            "upload_id",
            "header",
            "line is not null as is_data",
            "posexplode(fields) as (pos, field)",
        )
        .withColumn("field", F.trim(field))
        .groupBy("upload_id", "pos", F.get("header", "pos").alias("column_name"))
        .agg(
            inferred_type.alias("inferred_type"),
            n_lines.alias("n_lines"),
            n_missing.alias("n_missing"),
        )
    )
