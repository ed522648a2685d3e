"""Parse prediction requests: ``{"model": "<name>", "features": {"<feature>": <number>, ...}}``.

Bodies are parsed in the JVM. Spark's JSON maps retain duplicate keys, so names and numbers are stored as
reversed arrays, which makes a lookup resolve to the last occurrence of a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import (
    bind_once,
    evaluate_once,
    finite_or_null,
    index_of,
    string_array_literal,
)
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.study import DEFAULT_MODEL

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_BODY_SCHEMA = "model variant, features map<string,double>, misfit string"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"


def _request_struct(model: Column, names: Column, numbers: Column) -> Column:
    return F.struct(
        model.alias("model"),
        F.reverse(names).alias("names"),
        F.reverse(numbers).alias("numbers"),
    )


def _parse_typed_body(typed_body: Column) -> Column:
    # The variant type distinguishes an explicit JSON null from a missing field.
    model = F.when(typed_body["model"].isNull(), DEFAULT_MODEL).otherwise(
        typed_body["model"].try_cast("string")
    )
    return _request_struct(
        model, F.map_keys(typed_body["features"]), F.map_values(typed_body["features"])
    )


def _parse_untyped_body(body: Column) -> Column:
    """Parse a body containing a wrongly typed value, which a later duplicate key may still override.

    This slower, rarely used fallback reads fields as strings. Prefixing every JSON string with a marker first
    distinguishes "1.5" from 1.5, and "{}" from {}.
    """

    def parse_entries(text: Column) -> Column:
        return F.map_entries(
            F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
        )

    def strip_marker(text: Column) -> Column:
        return F.substr(text, F.lit(len(_STRING_MARKER) + 1))

    def build_request(entries: Column) -> Column:
        def get_last_entry(name: str) -> Column:
            return F.try_element_at(
                F.filter(entries, lambda entry: entry["key"] == _STRING_MARKER + name),
                F.lit(-1),
            )

        model = F.when(get_last_entry("model").isNull(), DEFAULT_MODEL).otherwise(
            strip_marker(get_last_entry("model")["value"])
        )
        return bind_once(
            parse_entries(get_last_entry("features")["value"]),
            lambda features: _request_struct(
                model,
                F.transform(features["key"], strip_marker),
                features["value"].try_cast("array<double>"),
            ),
        )

    return bind_once(
        parse_entries(F.regexp_replace(body, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')),
        build_request,
    )


def _is_one_json_value(body: Column) -> Column:
    """Check that the body is exactly one JSON value, since ``from_json`` ignores trailing content.

    Wrapping the body in an array exposes trailing content unless an unmatched "]" closes the array early,
    so bodies containing "]" get a second check.
    """

    def get_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), body, F.lit(suffix)))

    return (get_array_length("]") == 1) & (
        ~body.contains("]") | (get_array_length(",0]") == 2)
    )


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> FeatureMatrix:
    """Parse each request body, adding ``well_formed``, the requested ``model`` and the ``values`` of ``features``.

    A body is well formed if it is a JSON object whose ``features`` field is an object of finite numbers.
    """
    body, typed_body = F.col("body"), F.col("typed")
    names = F.col("names")
    numbers = F.col("numbers")
    expected_names = string_array_literal(features)
    request = F.when(
        typed_body["misfit"].isNull(), _parse_typed_body(typed_body)
    ).otherwise(_parse_untyped_body(body))
    invalid_values = F.filter(
        numbers,
        lambda number, i: finite_or_null(number).isNull()
        & (index_of(names, F.get(names, i)) == i),
    )
    well_formed = F.coalesce(
        (F.size(invalid_values) == 0) & _is_one_json_value(body), F.lit(False)
    )
    # Fast path: most callers send exactly the expected features in order, which avoids a lookup per feature.
    values = F.when(names == F.reverse(expected_names), F.reverse(numbers)).otherwise(
        F.transform(expected_names, lambda name: F.get(numbers, index_of(names, name)))
    )
    parse_result = F.struct(well_formed.alias("well_formed"), values.alias("values"))
    return FeatureMatrix(
        requests_df.withColumn(
            "typed",
            evaluate_once(F.from_json(body, _BODY_SCHEMA, _STRICT_JSON_OPTIONS)),
        )
        .select(*requests_df.columns, F.inline(F.array(request)))
        .select(*requests_df.columns, "model", F.inline(F.array(parse_result))),
        features,
    )
