"""Column expression helpers. None of them raises on edge-case values, regardless of ANSI mode."""

import json
import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtriage.study import CLASS_LABELS

# Relative tolerance for comparing means, which can differ by a few ULPs depending on summation order.
ROUNDING_TOLERANCE = 1e-15

# Statistics that match to this many decimal places are treated as ties, regardless of summation order.
TIE_DECIMALS = 12


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_array(exprs: Iterable[str]) -> Column:
    """Build an array from SQL expressions. Sending one string to the JVM is far faster than hundreds of Column calls."""
    return F.expr(f"array({', '.join(exprs)})")


def pack_doubles(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single array of doubles."""
    return sql_array(map(quoted, columns)).cast("array<double>")


def string_array_literal(strings: Sequence[str]) -> Column:
    """Build a constant string array as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(strings))), "array<string>")


def double_array_literal(numbers: Iterable[float]) -> Column:
    """Build a constant array of finite doubles without loss of precision."""
    return sql_array(f"{float(number)!r}D" for number in numbers).cast("array<double>")


def name_at(names: Sequence[str], index_col: str = "pos") -> Column:
    """Look up a name by index, so that only indices are shuffled and names can be added at the end."""
    return F.get(string_array_literal(names), index_col)


def index_of(items: Column | str, item: Column | str) -> Column:
    """Return the zero-based index of an item's first occurrence, or -1 if absent (``get`` returns null for -1)."""
    return F.array_position(items, item).cast("int") - 1


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def finite_or_null_sql(value: str) -> str:
    """Return the SQL equivalent of ``finite_or_null``, with the result cast to double."""
    return f"if(abs(double({value})) < double('inf'), double({value}), null)"


def has_no_nulls(values: Column) -> Column:
    """Check that an array of finite doubles contains no nulls.

    When there is no match, ``array_contains`` returns null if any element is null, and false otherwise.
    Unlike ``forall``, it supports codegen.
    """
    return F.array_contains(values, math.inf).isNotNull()


def has_nonzero_range(low: Column, high: Column) -> Column:
    """Check whether a range exceeds the floating-point rounding error of its bounds."""
    return high - low > ROUNDING_TOLERANCE * F.greatest(F.abs(low), F.abs(high))


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Apply min-max scaling without clipping. Constant features scale to 0, and nulls are preserved."""
    return F.when(
        value.isNotNull(),
        F.when(has_nonzero_range(low, high), (value - low) / (high - low)).otherwise(
            0.0
        ),
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded to one decimal place, or null if the total is 0."""
    return F.round(F.try_divide(part * 100.0, total), 1)


def round_for_display(value: Column | str) -> Column:
    """Round a metric or probability half up to four decimal places for display."""
    return F.round(value, 4)


def logistic(logit: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-logit))


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0. Exactly 0.5 is classified as healthy."""
    return (probability > 0.5).cast("int")


def class_label(diagnosis: Column) -> Column:
    return F.when(diagnosis == 0, CLASS_LABELS[0]).when(diagnosis == 1, CLASS_LABELS[1])


def display_name(name: Column) -> Column:
    return F.initcap(F.translate(name, "_", " "))


def random_sort_key(seed: int | str, id_col: str = "id") -> Column:
    """Return a deterministic, uniformly distributed sort key: the hex MD5 of ``<seed>:<id>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a wall-clock timestamp to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so the optimizer does not inline it into downstream filters and lambdas."""
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive value once in a branch where it can't be a separate column."""
    return F.transform(F.array(value), func)[0]
