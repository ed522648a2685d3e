"""Licence recognition by sentences and rules (German et al., 2010), in built-in functions and without a shuffle.

A text is cut into normalised sentences, each sentence becomes the identifier of a known licence sentence or a mark for
"other", and ordered rules are matched against that sequence of identifiers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import bind_once
from voxtriage.llm.frames import with_struct_fields
from voxtriage.llm.license_rules import (
    CATEGORY_PATTERNS,
    GRANT_PATTERN,
    NAME_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
)

# This many other sentences, such as the numbers of clauses, may stand between two sentences of a rule.
MAX_GAP = 3

_UNKNOWN_SENTENCE_ID = "_"
_LICENSE_NAME_PREFIX = "names:"


def _expand_rule_pattern(pattern: str) -> str:
    """A pattern of the rule book for text in which gaps may be line breaks. It ends with a whole word."""
    return (
        "(?:"
        + pattern.replace(" ... ", r"\s[\s\S]{0,600}?").replace(" ", r"\s++")
        + r")(?!\S)"
    )


def _normalise_text(text: Column) -> Column:
    """Lower-case words and numbers, with a line break wherever a sentence may end."""
    lines = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"[.!?;:](?!\S)|\r", "\n"
    )
    return F.regexp_replace(lines, r"[^\p{L}\p{N}\n ]+", " ")


def _first_matching_key(value: Column, patterns: dict[str, str]) -> Column:
    """The key of the first pattern that is found in the value, or null."""
    return F.coalesce(
        *[F.when(value.rlike(pattern), key) for key, pattern in patterns.items()]
    )


def _extract_sentence_ids(text: Column) -> Column:
    """One identifier per sentence. A known sentence may run over several lines; any other ends with its line."""
    known = _expand_rule_pattern(
        "|".join(
            [
                *SENTENCE_PATTERNS.values(),
                f"{GRANT_PATTERN}(?:{'|'.join(NAME_PATTERNS.values())})",
            ]
        )
    )
    sentences = F.regexp_extract_all(
        _normalise_text(text), F.lit(rf"(?=\S)({known})?[^\n]*"), 1
    )
    patterns = {
        **SENTENCE_PATTERNS,
        **{
            _LICENSE_NAME_PREFIX + name: GRANT_PATTERN + pattern
            for name, pattern in NAME_PATTERNS.items()
        },
    }
    anchored = {
        name: "^" + _expand_rule_pattern(pattern) for name, pattern in patterns.items()
    }
    return F.transform(
        sentences,
        lambda found: F.when(found == "", _UNKNOWN_SENTENCE_ID).otherwise(
            _first_matching_key(found, anchored)
        ),
    )


def _match_licenses(sentence_ids: Column) -> Column:
    sequence = F.array_join(sentence_ids, " ")
    for name, sentences in RULES:
        rule = f"(?: {_UNKNOWN_SENTENCE_ID}){{0,{MAX_GAP}}} ".join(sentences)
        sequence = F.regexp_replace(sequence, rule, _LICENSE_NAME_PREFIX + name)
    return F.array_distinct(
        F.regexp_extract_all(sequence, F.lit(rf"{_LICENSE_NAME_PREFIX}(\S+)"), 1)
    )


def scan_licenses(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``licenses`` and the known ``license_sentences``, both in order of appearance, and ``license_category``.

    The whole text is scanned, whatever its length. Case, punctuation, comment marks and line wrapping don't matter,
    and a sentence that merely mentions or denies a licence isn't a known one. A licence is listed once. The category is
    that of the most restrictive one, ``unknown`` if there are licence sentences but they complete no rule, and
    otherwise ``none``, as for null and empty texts. Equal texts get equal results. An empty table gives no rows;
    columns named like the added ones are replaced.
    """

    def findings(ids: Column) -> Column:
        known = F.array_remove(ids, _UNKNOWN_SENTENCE_ID)
        return F.struct(
            _match_licenses(ids).alias("licenses"), known.alias("license_sentences")
        )

    scanned = with_struct_fields(
        docs,
        bind_once(_extract_sentence_ids(F.col(text_col)), findings),
        ["licenses", "license_sentences"],
    )
    without_license = F.when(F.size("license_sentences") > 0, "unknown").otherwise(
        "none"
    )
    category = F.coalesce(
        _first_matching_key(F.array_join("licenses", " "), CATEGORY_PATTERNS),
        without_license,
    )
    return scanned.withColumn("license_category", category)
