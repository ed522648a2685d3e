"""Tests for how training, failures and feature list changes affect the predictions of deployed models."""

import json
from dataclasses import replace

import pytest
from tests.odd_study import SELECTED_FEATURES
from voxtriage.plans.catalog import import_models
from voxtriage.plans.predict import predict, screen_uploads
from voxtriage.queries import folder


@pytest.fixture
def in_service(workspace, odd_dir):
    import_models(workspace, odd_dir)
    return workspace


@pytest.fixture(scope="module")
def recordings(spark, odd_dir):
    return folder.recordings(spark, odd_dir).select(
        "id", *[f"`{name}`" for name in SELECTED_FEATURES], "mirror", "class"
    )


def test_saved_tree_model_is_independent_of_source_node_table(in_service):
    forest = in_service.load_model("random_forest")
    in_service.save_model(replace(forest, name="_spare"))
    forest_copy = in_service.load_model("_spare")
    assert (
        forest_copy.node_table.startswith(in_service.path)
        and forest_copy.node_table != forest.node_table
    )
    assert forest_copy.nodes.value.tolist() == forest.nodes.value.tolist()
