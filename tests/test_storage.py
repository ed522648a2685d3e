"""Tests for output tables, model persistence and recording readers."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import by_hand
from tests.compare import assert_same_rows
from tests.odd_study import copy_with_transforms
from voxtriage.errors import ArtifactMissing, InvalidInput
from voxtriage.operators.patients import diagnosed_patient_means
from voxtriage.plans.catalog import list_features, list_models
from voxtriage.sources import model_tables, tables
from voxtriage.sources.inputs import read_recordings
from voxtriage.sources.model_tables import ModelTableFolder
from voxtriage.sources.workspace import load_model
from voxtriage.study import STANDARD_FEATURES


def _make_key_value_df(spark, **values):
    return spark.createDataFrame(values.items(), "key string, value int").coalesce(1)


def test_replace_overwrites_rows_unless_write_fails(spark, workspace):
    table = workspace.table("t")
    with pytest.raises(ArtifactMissing):
        table.read()
    table.replace(_make_key_value_df(spark, a=1))
    table.replace(_make_key_value_df(spark, b=2))
    with pytest.raises(PySparkException):
        table.replace(_make_key_value_df(spark, c=3).where("raise_error(key) is null"))
    assert dict(table.read().collect()) == {"b": 2}
    table.replace(_make_key_value_df(spark, d=4))
    assert dict(table.read().collect()) == {"d": 4}


def test_appending_same_version_again_overwrites_it(spark, workspace):
    table = workspace.table("t")
    for version, rows in [(0, {"a": 1}), (1, {"b": 2}), (1, {"b": 3})]:
        table.append(_make_key_value_df(spark, **rows), version)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 3)]
    assert table.read(before=1).collect() == [("a", 1)]


def test_upsert_keeps_latest_row_and_compacts_accumulated_deltas(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_CHECK", 2)
    table = workspace.table("t", keys=["key"])
    for version in (0, 1, 2, 2, 3):
        table.upsert(
            _make_key_value_df(
                spark, **{"always": version, f"only_{version}": version}
            ),
            version,
        )
        assert len(table.live_versions()) <= 2
    assert sorted(table.read().collect()) == [
        ("always", 3),
        *[(f"only_{version}", version) for version in range(4)],
    ]


def test_small_deltas_do_not_rewrite_large_table(spark, workspace, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_CHECK", 1)
    table = workspace.table("t", keys=["key"])
    table.replace(spark.range(10_000).selectExpr("string(id) as key", "0 as value"))
    table.upsert(_make_key_value_df(spark, **{"7": 1}), 1)
    assert [version.is_full for version in table.live_versions()] == [True, False]
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (10_000, 1)


def test_small_deltas_are_compacted_at_max_deltas(spark, workspace, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_CHECK", 1)
    monkeypatch.setattr(tables, "MAX_DELTAS", 3)
    table = workspace.table("t", keys=["key"])
    table.replace(spark.range(10_000).selectExpr("string(id) as key", "0 as value"))
    for version in range(1, 9):
        table.upsert(_make_key_value_df(spark, **{str(version): 1}), version)
        assert len(table.live_versions()) <= 3
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (10_000, 8)


def test_models_round_trip_exactly(spark, workspace, odd_dir):
    saved = ModelTableFolder(spark, odd_dir).load()
    workspace.save(saved.features, saved.models)
    workspace.save(saved.features, saved.models)
    loaded = workspace.load()
    assert (loaded.features, loaded.names) == (saved.features, saved.names)
    for actual, expected in zip(loaded.models, saved.models):
        np.testing.assert_equal(
            vars(actual) | {"node_table": None}, vars(expected) | {"node_table": None}
        )


def test_model_directory_handles_unrelated_files_and_special_characters(
    spark, workspace, odd_dir, tmp_path
):
    assert list_models(workspace).collect() == []
    model = replace(
        ModelTableFolder(spark, odd_dir).load().get("margin"), name="../trial: 50%"
    )
    workspace.save_model(model)
    Path(workspace.path, "models", "notes.txt").write_text("not a model")
    Path(workspace.path, "models", "folder.model.json").mkdir()
    assert (
        workspace.model_names()
        == [row.model for row in list_models(workspace).collect()]
        == [model.name]
    )
    assert workspace.load_model(model.name) == model

    copied_path = shutil.copy(
        workspace.model_path(model.name), tmp_path / "candidate.model.json"
    )
    assert load_model(spark, str(copied_path)).name == "candidate"


def test_error_message_names_missing_artifact(workspace):
    with pytest.raises(ArtifactMissing, match="feature list"):
        list_features(workspace)
    with pytest.raises(ArtifactMissing, match="random_forest"):
        workspace.load_model("random_forest")


def test_rejects_model_exceeding_node_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(model_tables, "MAX_MODEL_NODES", 20)
    with pytest.raises(InvalidInput, match="too many"):
        ModelTableFolder(spark, odd_dir).load()


def test_rejects_models_exceeding_combined_node_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("voxtriage.models.classifiers.MAX_SET_NODES", 20)
    with pytest.raises(InvalidInput, match="together"):
        ModelTableFolder(spark, odd_dir).load()


def test_rejects_tree_with_missing_node(spark, odd_dir, tmp_path):
    corrupt_dir = copy_with_transforms(
        odd_dir, tmp_path, tree_nodes=lambda nodes: nodes[1:]
    )
    with pytest.raises(InvalidInput, match="child"):
        ModelTableFolder(spark, corrupt_dir).load()


def test_csv_and_parquet_produce_same_patient_means(spark, odd_dir, tmp_path):
    recordings = by_hand.table(odd_dir, "recordings")
    recordings[:200].astype({"id": "Int64"}).to_csv(
        tmp_path / "first.csv", index=False, na_rep="NA"
    )
    recordings[200:].to_csv(tmp_path / "second.csv.gz", index=False)
    from_csv, from_parquet = (
        diagnosed_patient_means(read_recordings(spark, path)).cells().toArrow()
        for path in (str(tmp_path), f"{odd_dir}/recordings.parquet")
    )
    assert_same_rows(from_csv, from_parquet)


@pytest.mark.parametrize("column", ["id", "class"])
def test_recordings_require_id_and_class_columns(spark, column):
    with pytest.raises(InvalidInput, match=f"no column named {column}"):
        read_recordings(
            spark,
            spark.range(1).selectExpr("id", "1.0 as x", "1 as class").drop(column),
        )


def test_standard_features_match_study_schema(small_dir):
    assert pq.read_schema(f"{small_dir}/recordings.parquet").names == [
        "id",
        *STANDARD_FEATURES,
        "class",
    ]
