"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    has_efficient_native_plan,
    random_text,
    collect_and_check_passthrough,
)
from voxtriage.llm import decontamination, queries, queries_sql
from voxtriage.llm.decontamination import (
    benchmark_ngrams,
    decontaminate,
    mark_contamination,
)

QUESTION = "Which of the 12 moons of Zorb is the farthest from its équator?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"Again: {QUESTION}"),
    (2, "Ho, ho!"),
    (3, None),
    (4, "?"),
    (None, "no id"),
]
ROWS = [
    (
        1,
        f"  Before.\n{QUESTION.replace(' ', ' - ').replace('Zorb', 'ZORB')}\nAfter, Words.",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[3:]).replace("é", "É")),
    (4, "ho ho ho hum ho"),
    (5, None),
    (6, ""),
    (None, "No_id here"),
    (None, "clean"),
    *[(7, QUESTION)] * 2,
    (7, "same id, other text"),
    (8, f"{random_text(80_000, 0)} {QUESTION}"),
    (9, "ho ho hum " * 3000),
]


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def _brute_force_contamination(text: str | None) -> tuple:
    tokens = _tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        length = min(len(_tokenize(item)), 10)
        ngrams = {
            tuple(_tokenize(item)[start : start + length])
            for start in range(len(_tokenize(item)) - length + 1)
        }
        for start in range(len(tokens) if length else 0):
            if tuple(tokens[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return len(hit_positions), tuple(sorted(item_ids - {None})), bool(hit_positions)


def _make_ngrams_df(spark, items=BENCHMARK_ITEMS):
    return benchmark_ngrams(spark.createDataFrame(items, "item_id long, text string"))


def _assert_equals_brute_force(spark, **options) -> None:
    marked_df = mark_contamination(
        make_documents_df(spark, ROWS, "items", "n_hit", "contaminated"),
        _make_ngrams_df(spark),
        **options,
    )
    rows = collect_and_check_passthrough(marked_df)
    actual = [
        (row.doc_id, row.n_hit, tuple(row["items"]), row.contaminated) for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *_brute_force_contamination(text)) for doc_id, text in ROWS
    )
    assert has_efficient_native_plan(marked_df)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500])
def test_edge_case_rows_with_single_or_multiple_broadcasts(spark, broadcast_bytes):
    _assert_equals_brute_force(spark, broadcast_bytes=broadcast_bytes)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_hashes",
        lambda words: F.transform(words, lambda word: F.length(word) % 2),
    )
    _assert_equals_brute_force(spark)


def test_removes_contaminated_documents_or_spans(spark):
    docs = make_documents_df(spark, ROWS, "hit_spans")
    ngrams = _make_ngrams_df(spark)
    clean_rows = [row for row in ROWS if not _brute_force_contamination(row[1])[0]]
    trimmed_rows = [
        (1, "  Before.\nAfter, Words."),
        (4, "hum ho"),
        (None, "here"),
        (7, ""),
        (7, ""),
    ]
    trimmed_rows += [(8, f"{random_text(80_000, 0)} "), (9, "hum " * 3000)]
    for mode, expected in [
        ("documents", clean_rows),
        ("spans", clean_rows + trimmed_rows),
    ]:
        result_df = decontaminate(docs, ngrams, mode)
        assert result_df.columns == docs.columns
        assert Counter(
            row[:2] for row in collect_and_check_passthrough(result_df)
        ) == Counter(expected)


def test_handles_empty_input(spark):
    assert (
        mark_contamination(
            make_documents_df(spark, []), _make_ngrams_df(spark)
        ).collect()
        == []
    )
    assert (
        decontaminate(
            make_documents_df(spark, ROWS[:4]), _make_ngrams_df(spark, [])
        ).count()
        == 4
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, small_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, small_dir).toArrow(), expected)
