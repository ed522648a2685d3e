import pytest

import corpus_pipeline
from tests.llm.corpus import (
    random_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from voxtriage.llm import queries
from voxtriage.llm.pieces import Vocabulary
from voxtriage.runtime import materialize_as_parquet

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OPERATOR_COLUMNS = [
    "score",
    "lang_pred",
    "fingerprint",
    "repeats",
    "n_removed",
    "hit_spans",
    "items",
]

# A synthetic benchmark item, and a passage shared by several documents.
ITEM = random_text(12, "item")
PASSAGE = random_text(60, "passage")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    texts = {
        **{doc_id: random_text(150, doc_id) for doc_id in range(30)},
        30: f"{random_text(100, 30)}\n{PASSAGE}",
        31: random_text(40_000, "long"),
        None: random_text(100, "no id"),
        40: None,
        41: "",
        42: "1 2 3",
        43: random_text(100, "unlabelled language", "east"),
        50: random_text(150, 0).upper(),
        51: f"{random_text(40_000, 'long')} more",
        60: PASSAGE,
        61: f"{PASSAGE}\n{random_text(100, 61)}",
        70: f"{random_text(100, 70)} {ITEM.title()}",
    }
    rows = [
        (key, text, "north" if key in range(25) else None, None, len(text or ""))
        for key, text in texts.items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[1]], SCHEMA), *OPERATOR_COLUMNS
    ).coalesce(3)
    remaining_ids, schema = set(texts), docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 42, 43}, {50, 51}, {60}, {70}]
    ):
        docs, remaining_ids = (
            materialize_as_parquet(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs.dtypes == schema
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    actual = collect_and_check_passthrough(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    )
    expected = {**texts, 61: random_text(100, 61)}
    decode = Vocabulary.load().decode
    assert len(actual) == len(remaining_ids)
    for row in actual:
        assert (decode(row.token_ids), row.n_chars) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
        )
        assert all(row[name] == name for name in OPERATOR_COLUMNS)


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input_and_all_null_row(spark, data_dir, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], SCHEMA).coalesce(1), data_dir).collect()
        == []
    )
    actual = stage(
        spark, spark.createDataFrame([(None,) * 5], SCHEMA).coalesce(1), data_dir
    ).collect()
    assert [set(row) for row in actual] == ([] if name == "language_id" else [{None}])


def test_end_to_end_run_keeps_most_documents_and_removes_duplicates(
    spark, tiny_dir, tmp_path
):
    corpus_pipeline.main([tiny_dir, str(tmp_path / "tokens")])
    actual = spark.read.parquet(str(tmp_path / "tokens")).collect()
    assert 0.8 < len(actual) / queries.table(spark, tiny_dir, "documents").count() < 1
    assert len({tuple(row.token_ids) for row in actual}) == len(actual)
