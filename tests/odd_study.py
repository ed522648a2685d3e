"""A small test study with edge cases in every table. All data, including the corrupt records, is synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SELECTED_FEATURES = ["tiny", "gender", "signal", "huge", "unused", "odd name.1"]
START_TIME = datetime(2024, 3, 9, 22, 30)


def recordings(n_patients: int = 150) -> pa.Table:
    """Generate recordings with 110 features, to span two scans and four blocks. Patient 7 has a third of the rows."""
    rng = np.random.default_rng(1)
    patient = np.r_[np.repeat(np.arange(n_patients), 2), np.full(n_patients, 7)].astype(
        int
    )
    diagnosis = (rng.random(n_patients) < 0.7).astype(int)[patient]

    def sample_noise() -> np.ndarray:
        return rng.normal(size=n_patients)[patient] + 0.2 * rng.normal(
            size=len(patient)
        )

    signal = sample_noise() + 2 * diagnosis
    latent_a = sample_noise()
    latent_b = sample_noise()
    features = {
        "gender": patient % 2,
        "signal": signal,
        "twin": signal.copy(),
        "mirror": -signal + 0.1 * sample_noise(),
        "chain_a": latent_a,
        "chain_b": latent_a + 0.8 * latent_b,
        "chain_c": latent_b + 0.4 * latent_a,
        "constant": np.full(len(patient), 3.0),
        "never": np.full(len(patient), np.nan),
        "tiny": 1e-6 * (sample_noise() + diagnosis),
        "huge": 1e4 + 300 * (sample_noise() - diagnosis),
        "unused": sample_noise(),
        "odd name.1": np.exp(sample_noise()),
        "once": np.where(patient == 3, 1.5, np.nan),
        "affected_only": np.where(diagnosis == 1, sample_noise(), np.nan),
        **{f"noise_{i}": sample_noise() + diagnosis * i / 200 for i in range(95)},
    }
    columns = {"id": pa.array(patient - 2, mask=rng.random(len(patient)) < 0.02)}
    for name, values in features.items():
        if values.dtype == float:
            corrupt_mask = rng.random(len(patient)) < 0.03
            values = np.where(
                corrupt_mask,
                rng.choice([np.nan, np.inf, -np.inf], len(patient)),
                values,
            )
        columns[name] = pa.array(values, mask=rng.random(len(patient)) < 0.08)
    diagnosis[40:41] ^= 1
    columns["class"] = pa.array(
        diagnosis, mask=(patient == 30) | (rng.random(len(patient)) < 0.03)
    )
    table = pa.table(columns)
    return pa.concat_tables([table, table.slice(0, 5)])


def _make_upload_texts() -> list[str | None]:
    header = ",".join(["id", *SELECTED_FEATURES, "class"])
    return [
        f"{header}\n1,1e-6,1,.5,+10000.,0,2E0,1\n\n900,NA,0,null,,None,N/A,nan\n900,0,0,0,0,0,0,0.5\n",
        f"\r\n{header}\r\n 5 , 0 ,1,2, 9000 ,4,5, \r\n 5 , 0 ,1,2, 9000 ,4,5, \r\n{header}\r\n",
        f"{header}\n1,2\n1,0,0,0,0,0,0,1,9\n   \n1,inf,0,0,0,0,0,1\n1,1.5d,0,0,0,0,0,1\n1,0x1p3,0,0,0,0,0,1",
        f"{header}\n1,1e999,0,0,0,0,0,1\n1,\t1,0,0,0,0,0,1\n1,٣,0,0,0,0,0,1\n1,0,0,0,0,0,0,1\r",
        f"{header}\n1.0,0,0,0,0,0,0,1\n,0,0,0,0,0,0,1\n9223372036854775808,0,0,0,0,0,0,1\n+007,0,0,0,0,0,0,1",
        "class,signal, id ,signal,SIGNAL,id\n0,1,-9223372036854775808,2,3,x\n0,1,901,2,3,4.5",
        "signal,class\n1,1",
        header,
        "\n\n",
        "",
        None,
    ]


def _make_request_bodies() -> list[str | None]:
    rng = np.random.default_rng(2)
    vectors = rng.normal(
        [0, 0.5, 1, 1e4, 0, 1],
        [2e-6, 0.5, 2, 600, 1, 1],
        size=(40, len(SELECTED_FEATURES)),
    ).tolist()
    models = [
        {},
        {"model": "random_forest"},
        {"model": "logistic_regression"},
        {"model": "gradient_boosting"},
    ]
    well_formed = [
        json.dumps({"features": dict(zip(SELECTED_FEATURES, row)), **models[i % 4]})
        for i, row in enumerate(vectors)
    ]
    members = json.dumps(
        dict(zip(SELECTED_FEATURES[::-1], [1, 0, 9800, 1.0, 1, 1e-06]))
    )[1:-1]
    return [
        *well_formed,
        f'\n{{"note": [1, {{"a": "]"}}],\n "features": {{{members}, "extra": -0.0}}}} ',
        f'{{"features": {{"signal": "replaced", {members}, "\\u0073ignal": 1e3}}}}',
        f'{{"model": 2, "features": [], "model": "random_forest", "features": {{{members}}}}}',
        f'{{"features": {{{members}}}, "features": 1}}',
        *[
            f'{{"features": {{{members}}}, "model": {name}}}'
            for name in ("null", "2", '"margin"', '"Random_Forest"')
        ],
        *[
            f'{{"features": {{{members}, "x": {value}}}}}'
            for value in ("null", '"1"', "true", "[1]", "{}", '"NaN"')
        ],
        f'{{"features": {{{members}}}}} trailing',
        f'{{"features": {{{members}}}',
        json.dumps({"features": f"{{{members}}}"}),
        '{"features": {}}',
        '{"features": {"Signal": 1, "tiny ": 2, "huge": 3}}',
        "[]",
        "null",
        "",
        None,
    ]


def _make_log_table(
    id_col: str, sender_col: str, payload_col: str, payloads: list[str | None]
) -> pa.Table:
    """Build a log with one row per payload, plus duplicates of the first row that make up a third of the log."""
    table = pa.table(
        {
            id_col: pa.array(range(len(payloads)), pa.int64()),
            "received_at": [
                START_TIME + timedelta(minutes=25 * i) for i in range(len(payloads))
            ],
            sender_col: [
                ["clinic", "CLINIC", "clínic", None][i % 4]
                for i in range(len(payloads))
            ],
            payload_col: payloads,
        }
    )
    return pa.concat_tables([table, table.take([0] * (len(payloads) // 2))])


def _make_trial_scores() -> pa.Table:
    rng, rows = np.random.default_rng(3), []
    scorers = {
        "fine": lambda label: 0.3 * label + 0.7 * rng.random(),
        "Fine": lambda label: round(0.2 * label + 0.8 * rng.random(), 1),
        "constant": lambda label: 0.5,
        "inverted": lambda label: 1.0 - label,
        "useless": lambda label: [None, -1.0, np.nan, np.inf][rng.integers(4)],
    }
    for model, scorer in scorers.items():
        for patient in [*range(90), *[5] * 45, None]:
            label = int((patient or 0) % 3 > 0)
            rows.append((model, patient, label, scorer(label)))
    rows += [
        ("fine", 1, 0, 0.9),
        ("fine", 2, None, 0.4),
        ("fine", 2, 2, 0.4),
        ("fine", 3, 0, -0.0),
    ]
    rows.append(("affected_only", 1, 1, 1.0))
    table = pa.table(list(zip(*rows)), ["model", "id", "class", "score"])
    return table.append_column(
        "scored_at",
        [[START_TIME + timedelta(hours=7 * i % 60) for i in range(len(rows))]],
    )


def _make_tree_nodes() -> list[dict]:
    rng, nodes = np.random.default_rng(4), []
    centres = {
        "tiny": 1e-6,
        "gender": 0.5,
        "signal": 1.0,
        "huge": 9800.0,
        "odd name.1": 1.0,
    }

    def build_subtree(model: str, tree: int, node: int, cover: int, depth: int) -> None:
        row = {
            "model": model,
            "tree": tree,
            "node": node,
            "is_leaf": True,
            "feature": "",
            "threshold": 0.0,
        }
        row |= {
            "left_node": -1,
            "right_node": -1,
            "leaf_value": 0.0,
            "gain": 0.0,
            "cover": cover,
        }
        if depth == 0 or cover < 2:
            value = rng.integers(2) if model == "random_forest" else rng.normal()
            nodes.append(row | {"leaf_value": float(value)})
            return
        feature = str(rng.choice(list(centres)))
        left_cover = int(rng.integers(1, cover))
        row |= {
            "is_leaf": False,
            "feature": feature,
            "threshold": centres[feature] * rng.choice([0.98, 1, 1.02]),
        }
        row |= {"left_node": 2 * node + 2, "right_node": 2 * node + 1}
        nodes.append(row | {"gain": (tree > 1) * rng.random()})
        build_subtree(model, tree, 2 * node + 2, left_cover, depth - 1)
        build_subtree(model, tree, 2 * node + 1, cover - left_cover, depth - 1)

    for model in ("random_forest", "old boost"):
        for tree in range(6):
            build_subtree(model, tree, 0, 200, depth=tree)
    return nodes[::-1]


def write_edge_case_study(output_dir: Path) -> str:
    weights = {
        "logistic_regression": [1e5, -0.3, 1.2, -0.002, 0.0, 0.3],
        "margin": [0.0, 1.0, 900.0, -0.1, 0.0, -1.0],
    }
    saved_models = [
        {"model": "random_forest", "kind": "forest", "intercept": 9.0},
        {"model": "logistic_regression", "kind": "linear", "intercept": 18.5},
        {"model": "margin", "kind": "margin", "intercept": 0.25},
        {"model": "old boost", "kind": "boosted", "intercept": 0.125},
    ]
    tables = {
        "recordings": recordings(),
        "csv_uploads": _make_log_table(
            "upload_id", "site", "content", _make_upload_texts()
        ),
        "predict_requests": _make_log_table(
            "request_id", "caller", "body", _make_request_bodies()
        ),
        "trial_scores": _make_trial_scores(),
        "feature_list": pa.table(
            {
                "feature": SELECTED_FEATURES[::-1],
                "pos": range(len(SELECTED_FEATURES))[::-1],
            }
        ),
        "saved_models": pa.Table.from_pylist(saved_models),
        "model_weights": pa.Table.from_pylist(
            [
                {"model": name, "feature": f, "weight": w}
                for name in weights
                for f, w in zip(SELECTED_FEATURES, weights[name])
            ]
        ),
        "tree_nodes": pa.Table.from_pylist(_make_tree_nodes()),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def copy_with_transforms(data_dir: str, output_dir: Path, **transforms) -> str:
    """Copy the Parquet tables in a data directory, applying each transform to the table of the same name."""
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(
            transforms.get(path.stem, lambda table: table)(pq.read_table(path)),
            output_dir / path.name,
        )
    return str(output_dir)
