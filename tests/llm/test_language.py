import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    random_text,
    collect_and_check_passthrough,
)
from voxtriage.errors import InvalidInput
from voxtriage.llm import language, queries
from voxtriage.llm.language import (
    Automaton,
    CrossParser,
    fit_languages,
    identify_languages,
    build_suffix_automaton,
)

LABELLED_ROWS = [
    (random_text(80, i, lang), lang)
    for lang in SYLLABLES
    for i in range(40 if lang == "north" else 8)
]


def _make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def automata(spark):
    return fit_languages(_make_labelled_df(spark, LABELLED_ROWS), max_training_rows=20)


def _assert_phrases_are_longest_substrings(training_text: bytes, text: bytes) -> None:
    expected, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in training_text
        )
        expected, remaining = expected + 1, remaining[max(match_length, 1) :]
    transitions = build_suffix_automaton(training_text)
    assert np.count_nonzero(transitions) <= 3 * len(training_text)
    segment = np.frombuffer(text + bytes(3), np.uint8)[:, None]
    for table in (transitions, transitions.astype(np.int32)):
        assert CrossParser(Automaton("x", len(training_text), table)).count_phrases(
            segment
        ) == [expected]


@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=60)
)
def test_phrases_are_longest_substrings_of_training_text(training_text, text):
    _assert_phrases_are_longest_substrings(training_text.encode(), text.encode())


@given(
    *[
        st.lists(
            st.sampled_from([1, 2, 3, 32, 127, 128, 254, 255]), min_size=1, max_size=200
        ).map(bytes)
    ]
    * 2
)
def test_states_overlapping_in_table_preserve_their_transitions(training_text, text):
    _assert_phrases_are_longest_substrings(training_text, text + training_text + text)


def test_edge_case_rows(spark, automata):
    cases = [
        *[(random_text(15, "unseen", lang), lang) for lang in SYLLABLES],
        (random_text(15, "shouted", "east").upper().replace(" ", "!! | "), "east"),
        (
            random_text(300, "opening", "north")
            + random_text(100_000, "rest", "south"),
            "south",
        ),
        (None, "und"),
        ("", "und"),
        ("12 + 30 = 42 \0 ²", "und"),
    ]
    rows = [(None, text) for text, _ in cases * 2] + [
        (1, "これはどの言語にも似ていない文です")
    ]
    actual = collect_and_check_passthrough(
        identify_languages(
            make_documents_df(spark, rows, "lang_pred", "score"), automata
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        if row.doc_id == 1:
            assert row.lang_pred in SYLLABLES and row.score < 1e-6
        else:
            assert row.lang_pred == dict(cases)[row.text]
            assert row.score == pytest.approx(float(row.lang_pred != "und"), abs=0.01)


def test_model_ignores_duplicates_row_order_and_invalid_rows(spark, automata):
    noisy_rows = [
        *LABELLED_ROWS[::-1],
        *[LABELLED_ROWS[3]] * 100,
        (None, "west"),
        ("123", "west"),
        (random_text(50, 0), None),
    ]
    refitted = fit_languages(
        _make_labelled_df(spark, noisy_rows).repartition(5), max_training_rows=20
    )
    np.testing.assert_equal(
        [vars(automaton) for automaton in refitted],
        [vars(automaton) for automaton in automata],
    )


def test_ties_are_broken_by_language_name(spark):
    tied_automata = fit_languages(
        _make_labelled_df(
            spark, [(random_text(200, 1), "b"), (random_text(200, 1), "a")]
        )
    )
    [row] = identify_languages(
        make_documents_df(spark, [(1, random_text(100, 1))]), tied_automata
    ).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_enforces_model_size_limits(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_TOTAL_BYTES", 3000)
    assert [
        automaton.specimen_bytes
        for automaton in fit_languages(_make_labelled_df(spark, LABELLED_ROWS))
    ] == [1000] * 3
    monkeypatch.setattr(language, "MAX_TABLE_ENTRIES", 3000)
    with pytest.raises(InvalidInput, match="specimen_bytes"):
        fit_languages(_make_labelled_df(spark, LABELLED_ROWS))
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(InvalidInput, match="3 values"):
        fit_languages(_make_labelled_df(spark, LABELLED_ROWS))


def test_handles_empty_input(spark, automata):
    assert fit_languages(_make_labelled_df(spark, [])) == []
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), [])
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), automata).collect() == []


def test_held_out_accuracy(spark, small_dir):
    labels_df = queries.table(spark, small_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_id(spark, small_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
