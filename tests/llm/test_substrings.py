import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    collect_and_check_passthrough,
    random_words,
)
from voxtriage.errors import InvalidInput
from voxtriage.llm import queries, queries_sql
from voxtriage.llm.substrings import _Matcher, remove_repeats


def _split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def _brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = _split_words(text)
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    deduped = Counter()
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        deduped[
            doc_id,
            len(removed),
            tuple(
                word for i, word in enumerate(_split_words(text)) if i not in removed
            ),
        ] += 1
    return deduped


def _assert_equals_brute_force(spark, rows: list[tuple], length: int) -> list:
    actual = collect_and_check_passthrough(
        remove_repeats(make_documents_df(spark, rows, "repeats", "n_removed"), length)
    )
    actual_counts = Counter(
        (row.doc_id, row.n_removed, tuple(_split_words(row.text))) for row in actual
    )
    assert actual_counts == _brute_force_dedup(rows, length)
    return actual


@pytest.mark.parametrize("length, alphabet", [(13, "ab"), (4, "abcdefghi")])
def test_matches_brute_force_with_frequent_anchor_collisions(spark, length, alphabet):
    rng = random.Random(length)
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(30)]
    actual = _assert_equals_brute_force(spark, list(enumerate(texts, -10)), length)
    assert (
        0.2
        < sum(row.n_removed for row in actual)
        / sum(len(_split_words(text)) for text in texts)
        < 0.8
    )


def test_edge_case_rows(spark):
    passage = random_text(60, "passage")
    long_text = random_words(60_000, "long")
    edited = [word if i % 997 else "edit" for i, word in enumerate(long_text)]
    rows = [
        (1, f"{random_text(20, 1)} {passage}"),
        (
            2,
            f"\t{random_text(5, 2)}\n\n{passage.replace(' ', chr(13) + chr(11))}  the\u00a0end \n",
        ),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, " ".join(passage.split()[:12])),
        (7, f"{random_text(30, 7)} {random_text(30, 7)}"),
        (8, passage.upper()),
        (None, passage),
        (None, random_text(40, 9)),
        (9, random_text(40, 9)),
        *[(10, f"{passage} twice")] * 2,
        (10, f"same id but {passage}"),
        (11, " ".join(long_text)),
        (12, " ".join(edited[70:])),
        (13, "spam " * 500),
        (14, "spam " * 14),
        *[
            (100 + i, f"{random_text(3, i)} {passage} {random_text(3, -i)}")
            for i in range(150)
        ],
    ]
    actual = {row.doc_id: row for row in _assert_equals_brute_force(spark, rows, 13)}
    assert actual[2].text == f"\t{random_text(5, 2)}\n\nthe\u00a0end \n"
    assert actual[2].repeats == [(5, 65, 1)]
    assert {span.stop - span.start for span in actual[12].repeats[1:-1]} == {996}
    for doc_id in (1, 3, 4, 5, 6, 7, 8, 9, 11, 13):
        assert (actual[doc_id].text, actual[doc_id].repeats) == (dict(rows)[doc_id], [])


@given(
    st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=60), st.integers(1, 20)
)
def test_window_anchor_is_independent_of_surrounding_text(words, length):
    matcher = _Matcher(length)
    anchors = set(zip(*matcher.anchors(b" ".join(words))))
    for start in range(len(words) - length + 1):
        [anchor], [position] = matcher.anchors(b" ".join(words[start : start + length]))
        assert (anchor, start + position) in anchors


def test_handles_empty_input_and_rejects_zero_length(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InvalidInput):
        remove_repeats(make_documents_df(spark, []), 0)


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.SUBSTRING_DEDUP, small_dir)
    assert_same_rows(queries.substring_dedup(spark, small_dir).toArrow(), expected)
