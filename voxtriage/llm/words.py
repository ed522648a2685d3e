"""Words of a text and spans of words, in built-in functions only.

A span runs from word ``start`` up to but not including word ``stop``, both counted from 0.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.functions.columns import bind_once
from voxtriage.llm.frames import ROW_KEY

# The characters between words, as the inside of a regular expression's character class. They are listed one by one,
# because Java then looks them up in a table, several times faster than it tests ranges.
ASCII_NON_ALPHANUMERIC = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else, which gives the same result under every locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column | str, separators: str) -> Column:
    """The runs of other characters than the separators; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def merge_spans(spans: DataFrame, *summaries: Column) -> DataFrame:
    """One row per document, with its overlapping and touching spans joined into the ordered array ``spans``.

    ``summaries`` are aggregates over the parts of a merged span, and become further fields of it.
    """
    in_order = Window.partitionBy(*ROW_KEY).orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        spans.withColumn("after_gap", F.col("start") > reached)
        .withColumn(
            "span",
            F.count_if("after_gap").over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*ROW_KEY, "span")
        .agg(
            F.struct(
                F.min("start").alias("start"), F.max("stop").alias("stop"), *summaries
            ).alias("merged")
        )
    )
    return merged.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("merged")).alias("spans")
    )


def count_covered_words(spans: Column) -> Column:
    """The number of words in merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def remove_spans(text: Column, spans: Column, separators: str) -> Column:
    """A text less the words in merged spans, each with the separators after it. Everything else stays as written."""

    def kept_before(words: Column, span_no: Column) -> Column:
        start = F.coalesce(F.get(spans, span_no - 1)["stop"], F.lit(0))
        stop = F.coalesce(F.get(spans, span_no)["start"], F.size(words))
        return F.when(
            start < stop,
            F.array_join(
                F.transform(F.sequence(start, stop - 1), lambda at: words[at]), ""
            ),
        )

    kept = bind_once(
        F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0),
        lambda words: F.transform(
            F.sequence(F.lit(0), F.size(spans)),
            lambda span_no: kept_before(words, span_no),
        ),
    )
    opening = F.regexp_extract(text, f"^[{separators}]*", 0)
    return F.when(
        F.size(spans) > 0, F.concat(opening, F.array_join(kept, ""))
    ).otherwise(text)
