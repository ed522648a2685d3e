"""Tests for loading recordings from a study's CSV exports and from uploads with extra columns."""

import pytest

from tests import by_hand
from tests.compare import assert_same_rows
from tests.odd_study import START_TIME
from voxtriage.cli import main
from voxtriage.errors import InvalidInput
from voxtriage.operators.patients import diagnosed_patient_means
from voxtriage.plans import ingest
from voxtriage.plans.preprocess import preprocess
from voxtriage.sources import tables
from voxtriage.sources.exports import read_export
from voxtriage.sources.inputs import UPLOAD_SCHEMA
from voxtriage.sources.workspace import Workspace


def _write_export(export_dir, *texts: str) -> str:
    for i, text in enumerate(texts):
        (export_dir / f"{i}.csv").write_text(text)
    return str(export_dir)


def _make_uploads_df(spark, texts: dict[int, str]):
    return spark.createDataFrame(
        [(upload_id, START_TIME, "site", text) for upload_id, text in texts.items()],
        UPLOAD_SCHEMA,
    )


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    header = "id,Count,gaps,late,wide,never,class\n"
    bodies = [
        "007, 1,1,1,1,,0\n",
        "",
        '"p,2",-2,NA,-inf,99999999999999999999,None,1\nNA,3,3,3,3,,1',
    ]
    files = [header + body for body in bodies]
    loaded = read_export(spark, _write_export(tmp_path, *files))
    assert sorted(
        loaded.columns.select(
            "pos", "column_name", "inferred_type", "n_missing"
        ).collect()
    ) == [
        (0, "id", "string", 1),
        (1, "Count", "bigint", 0),
        (2, "gaps", "double", 1),
        (3, "late", "double", 0),
        (4, "wide", "double", 0),
        (5, "never", "double", 3),
        (6, "class", "bigint", 0),
    ]
    assert loaded.recordings.sort("Count").collect() == [
        ("p,2", -2, None, float("-inf"), 1e20, None, 1),
        ("007", 1, 1.0, 1.0, 1.0, None, 0),
        (None, 3, 3.0, 3.0, 3.0, None, 1),
    ]


@pytest.mark.parametrize(
    "text, message",
    [
        ("id,x,site,class\n1,1,2,0\n2,2,north,1", "convert site"),
        ("id,x\n1,1", "named class"),
        ("ID,class\n1,1", "named id"),
    ],
)
def test_invalid_export_raises_with_column_name(spark, tmp_path, text, message):
    with pytest.raises(InvalidInput, match=message):
        read_export(spark, _write_export(tmp_path, text))


def test_export_with_string_ids_and_custom_columns_matches_table_input(
    spark, workspace, odd_dir, tmp_path_factory
):
    rows = by_hand.table(odd_dir, "recordings").iloc[:, [*range(16), -1]]
    rows = rows.rename(
        columns=lambda name: name if name in ("id", "class") else name.upper()
    )
    rows["id"] = rows.id.map(
        lambda patient_id: f"p{patient_id:.0f}", na_action="ignore"
    )
    export_dir = _write_export(
        tmp_path_factory.mktemp("export"),
        *[rows[i::2].to_csv(index=False, na_rep="NA") for i in (0, 1)],
    )

    assert (
        main(
            [
                "load-csv",
                "--workspace",
                workspace.path,
                "--export",
                export_dir,
                "--k-features",
                "4",
            ]
        )
        == 0
    )

    recordings_df = spark.createDataFrame(
        rows.astype({"id": object}).where(rows.notna(), None)
    )
    expected = preprocess(Workspace.scratch(spark), recordings_df, k_features=4)
    assert_same_rows(
        workspace.table("patient_matrix").read().toArrow(), expected.wide().toArrow()
    )
    columns = (
        workspace.table("export_columns").read().toPandas().set_index("column_name")
    )
    assert (
        columns.selected_pos.dropna().sort_values().index.tolist()
        == workspace.load_features()
        == expected.features
    )
    assert columns.n_missing.to_dict() == rows.isna().sum().to_dict()
    patient_counts = (
        diagnosed_patient_means(recordings_df)
        .cells()
        .toPandas()
        .groupby("feature")
        .value.count()
    )
    assert columns.n_patients.dropna().to_dict() == patient_counts.to_dict()


def test_ingest_preserves_extra_columns(spark, workspace):
    texts = {
        1: "id,PPE,new.1,class\n1,0.5,2,1",
        2: "id,ppe,empty,New.1,class\n2,0.25,NA,3,0",
    }
    ingest.ingest(workspace, _make_uploads_df(spark, texts), ["ppe", "dfa"])
    recordings = ingest.ingested_recordings(workspace)
    assert recordings.columns == ["id", "ppe", "dfa", "New.1", "class"]
    assert sorted(recordings.collect()) == [
        (1, 0.5, None, 2.0, 1.0),
        (2, 0.25, None, 3.0, 0.0),
    ]


def test_ledger_is_compacted_without_data_loss(spark, workspace, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_CHECK", 2)
    monkeypatch.setattr(tables, "MAX_DELTAS", 2)
    for max_upload_id in range(5):
        ingest.ingest(
            workspace,
            _make_uploads_df(
                spark, dict.fromkeys(range(max_upload_id + 1), "id,x\n1,1")
            ),
            ["x"],
        )
        assert len(workspace.table(ingest.LEDGER).live_versions()) <= 2
    assert ingest.ingested_recordings(workspace).count() == 5
