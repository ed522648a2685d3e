"""Command-line interface: ``python -m voxtriage <job> --workspace <folder> [options]``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voxtriage import study
from voxtriage.errors import VoxtriageError
from voxtriage.functions.columns import quoted
from voxtriage.models.ensembles import MAX_BINS, MAX_FOREST_PATIENTS
from voxtriage.operators.shapley import N_COALITIONS
from voxtriage.plans import (
    catalog,
    evaluate,
    explore,
    ingest,
    model_studies,
    patient_store,
    predict,
    preprocess,
    report,
    steps,
    train,
    upkeep,
)
from voxtriage.runtime import session_builder
from voxtriage.sources.inputs import (
    REQUEST_SCHEMA,
    TRIAL_SCHEMA,
    UPLOAD_SCHEMA,
    read_recordings,
    read_stream,
)
from voxtriage.sources.workspace import Workspace
from voxtriage.streaming import patients, requests, trial, uploads

MAX_DISPLAY_COLUMNS = 12

Reader = Callable[[SparkSession, str], DataFrame]


class Job(NamedTuple):
    run: Callable
    read: Reader | None = None
    options: Sequence[str] = ()


def _make_batch_reader(schema: str) -> Reader:
    return lambda spark, path: spark.read.schema(schema).parquet(path)


def _make_stream_reader(schema: str | None = None) -> Reader:
    """Return a streaming reader. If no schema is given, it is inferred from the existing files."""
    return lambda spark, path: read_stream(
        spark, path, schema or spark.read.parquet(path).schema
    )


_FIT_OPTIONS = [field.name for field in fields(train.Fitting)]

JOBS = {
    "ingest": Job(ingest.ingest, _make_batch_reader(UPLOAD_SCHEMA), ["features"]),
    "load-csv": Job(preprocess.load_export, options=["export", "k_features"]),
    "store-patients": Job(patient_store.store_patients, read_recordings),
    "merge-uploads": Job(
        patient_store.merge_uploads, _make_batch_reader(UPLOAD_SCHEMA)
    ),
    "explore": Job(explore.explore, read_recordings),
    "preprocess": Job(
        preprocess.preprocess, read_recordings, ["k_features", "threshold", "absolute"]
    ),
    "average": Job(steps.average_patients, read_recordings),
    "prune": Job(steps.prune_features, read_recordings, ["threshold", "absolute"]),
    "keep-best": Job(steps.keep_best_features, read_recordings, ["k_features"]),
    "oversample": Job(steps.oversample_training, read_recordings, ["test_size"]),
    "split": Job(steps.split_and_resample, read_recordings, ["test_size"]),
    "background": Job(steps.draw_background, read_recordings, ["test_size"]),
    "train": Job(
        train.train, read_recordings, ["k_features", "leak_free", *_FIT_OPTIONS]
    ),
    "retrain": Job(train.retrain, read_recordings, _FIT_OPTIONS),
    "tune": Job(
        upkeep.tune,
        read_recordings,
        ["loss_weights", "forest_depths", "boosting_depths", "n_trees"],
    ),
    "promote": Job(upkeep.promote, read_recordings, ["k_features"]),
    "recalibrate": Job(upkeep.recalibrate, read_recordings),
    "cross-validate": Job(model_studies.cross_validate, read_recordings),
    "evaluate": Job(
        evaluate.evaluate, read_recordings, ["model_path", "k_features", "n_sets"]
    ),
    "overfitting": Job(evaluate.overfitting_check, read_recordings),
    "report": Job(evaluate.report, read_recordings, ["recommended"]),
    "report-data": Job(report.report_data, read_recordings, ["k_features"]),
    "report-models": Job(report.report_models),
    "rank-trial": Job(evaluate.rank_trial_models, _make_batch_reader(TRIAL_SCHEMA)),
    "predict": Job(predict.predict, _make_batch_reader(REQUEST_SCHEMA)),
    "screen-uploads": Job(
        predict.screen_uploads, _make_batch_reader(UPLOAD_SCHEMA), ["model"]
    ),
    "screen-patients": Job(predict.screen_patients, read_recordings),
    "features": Job(catalog.list_features),
    "models": Job(catalog.list_models),
    "import-models": Job(catalog.import_models, options=["tables"]),
    "serve": Job(requests.serve, _make_stream_reader(REQUEST_SCHEMA), ["every"]),
    "watch-requests": Job(
        requests.watch_requests, _make_stream_reader(REQUEST_SCHEMA), ["every"]
    ),
    "follow-uploads": Job(
        uploads.follow_uploads,
        _make_stream_reader(UPLOAD_SCHEMA),
        ["every", "features"],
    ),
    "track-means": Job(patients.track_means, _make_stream_reader(), ["every"]),
    "track-risks": Job(patients.track_risks, _make_stream_reader(), ["every", "model"]),
    "track-trial": Job(trial.track_trial, _make_stream_reader(TRIAL_SCHEMA), ["every"]),
}

OPTIONS = {
    "k_features": {
        "type": int,
        "help": f"number of features to select (default {study.K_FEATURES})",
    },
    "threshold": {
        "type": float,
        "help": f"correlation that drops a feature (default {study.CORRELATION_THRESHOLD})",
    },
    "absolute": {
        "action": "store_true",
        "help": "drop strongly negative correlations too",
    },
    "leak_free": {
        "action": "store_true",
        "help": "select features without looking at the held-out patients",
    },
    "scaled": {
        "action": "store_true",
        "help": "fit the logistic regression on min-max scaled features",
    },
    "test_size": {
        "type": float,
        "help": f"share of patients held out (default {study.TEST_SIZE})",
    },
    "seed": {"type": int, "help": f"seed of the fits (default {study.MODEL_SEED})"},
    "n_trees": {"type": int, "help": f"trees per ensemble (default {study.N_TREES})"},
    "max_training_rows": {
        "type": int,
        "help": f"patients that the forest learns from (default {MAX_FOREST_PATIENTS})",
    },
    "max_bins": {
        "type": int,
        "help": f"bins per feature between which trees may split (default {MAX_BINS})",
    },
    "boosting_tasks": {
        "type": int,
        "help": "tasks that share each pass of boosting (default: by the patients)",
    },
    "loss_weights": {
        "type": float,
        "nargs": "*",
        "help": f"values of C (default {upkeep.LOSS_WEIGHTS})",
    },
    "forest_depths": {
        "type": int,
        "nargs": "*",
        "help": f"forest depths (default {upkeep.FOREST_DEPTHS})",
    },
    "boosting_depths": {
        "type": int,
        "nargs": "*",
        "help": f"boosting depths (default {upkeep.BOOSTING_DEPTHS})",
    },
    "n_sets": {
        "type": int,
        "help": f"feature sets per sampled Shapley value (default {N_COALITIONS})",
    },
    "features": {
        "nargs": "+",
        "help": "features that get a column of their own (default: the study's 753)",
    },
    "export": {
        "required": True,
        "help": "a CSV file with a header, or a folder of them",
    },
    "model": {
        "help": f"one of {', '.join(study.MODEL_NAMES)}; training also takes '{train.ALL_MODELS}'"
    },
    "model_path": {
        "help": "file of a single model to evaluate (default: all saved models)"
    },
    "recommended": {
        "help": f"model that the report recommends (default {study.DEFAULT_MODEL})"
    },
    "tables": {
        "required": True,
        "help": "folder with feature_list, saved_models, model_weights and tree_nodes",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: stop when caught up)"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="voxtriage", description="Voice screening jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        summary = job.run.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder of the feature list, models and tables",
        )
        if job.read is read_recordings:
            subparser.add_argument(
                "--data",
                help="Parquet or CSV recordings (default: those ingested in the workspace)",
            )
        elif job.read:
            subparser.add_argument("--data", required=True, help="path of the input")
        for option in job.options:
            subparser.add_argument("--" + option.replace("_", "-"), **OPTIONS[option])
    return parser


def _read_inputs(job: Job, workspace: Workspace, path: str | None) -> list[DataFrame]:
    if job.read is None:
        return []
    return [
        (
            ingest.ingested_recordings(workspace)
            if path is None
            else job.read(workspace.spark, path)
        )
    ]


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("voxtriage").setLevel(logging.INFO)

    name = options.pop("job")
    job = JOBS[name]
    spark = session_builder().appName(f"voxtriage {name}").getOrCreate()
    workspace = Workspace(spark, options.pop("workspace"))
    path = options.pop("data", None)
    try:
        result = job.run(workspace, *_read_inputs(job, workspace, path), **options)
    except VoxtriageError as error:
        print(f"voxtriage {name}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.select(*map(quoted, result.columns[:MAX_DISPLAY_COLUMNS])).show(
            truncate=False
        )
    return 0
