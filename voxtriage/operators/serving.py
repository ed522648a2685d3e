"""Validation, scoring and monitoring of prediction requests.

Validation and scoring are row-level, so they work in both batch and streaming. Requests are deduplicated
afterwards, when the large request bodies no longer have to be shuffled.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import (
    class_label,
    has_no_nulls,
    name_at,
    predicted_class,
    round_for_display,
    sql_array,
    string_array_literal,
)
from voxtriage.models.classifiers import LinearModel, Model, ModelSet
from voxtriage.operators.matrix import FeatureMatrix
from voxtriage.operators.scoring import (
    probability,
    score_as_array,
    weighted_deviations,
    with_prediction,
)
from voxtriage.sources.requests import parse_requests
from voxtriage.study import MODEL_NAMES

OK = "ok"
MALFORMED = "malformed"
BAD_MODEL = "bad_model"
UNAVAILABLE = "unavailable"
MISSING_FEATURES = "missing_features"

N_TOP_CONTRIBUTIONS = 3


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``. Duplicates within a partition are dropped before the shuffle."""
    return requests.dropDuplicates(["request_id"])


def with_request_status(
    requests: DataFrame,
    features: Sequence[str],
    available_models: Sequence[str],
    models: Sequence[Model] = (),
) -> FeatureMatrix:
    """Validate each request and add its ``status``, HTTP ``code``, ``model`` and ``missing`` features.

    All ``features`` are required, unless the request names one of ``models`` that uses only a subset.
    """
    parsed = parse_requests(requests, features)
    model, status = F.col("model"), F.col("status")
    is_complete = has_no_nulls(F.col("values"))
    missing = parsed.lacking()
    for m in (m for m in models if list(m.features) != list(features)):
        is_complete = F.when(
            model == m.name, has_no_nulls(parsed.values_of(m.features))
        ).otherwise(is_complete)
        missing = F.when(model == m.name, parsed.lacking(m.features)).otherwise(missing)
    error_status = (
        F.when(~F.col("well_formed"), MALFORMED)
        .when(model.isNull() | ~model.isin(*MODEL_NAMES), BAD_MODEL)
        .when(
            ~F.array_contains(string_array_literal(available_models), model),
            UNAVAILABLE,
        )
        .when(~is_complete, MISSING_FEATURES)
    )
    return (
        parsed.with_column("status", error_status.otherwise(OK))
        .with_column(
            "code",
            F.when(status == OK, 200).when(status == UNAVAILABLE, 503).otherwise(422),
        )
        .with_column("model", F.when(~status.isin(MALFORMED, BAD_MODEL), model))
        .with_column(
            "missing",
            F.when(status == MISSING_FEATURES, missing).otherwise(
                string_array_literal([])
            ),
        )
    )


def valid_requests(
    requests: DataFrame, features: Sequence[str], available_models: Sequence[str]
) -> FeatureMatrix:
    """Return the deduplicated valid requests, with ``request_id``, ``received_at`` and ``model``."""
    valid = with_request_status(requests, features, available_models).where(
        F.col("status") == OK
    )
    return valid.carrying("request_id", "received_at", "model").transform(
        distinct_requests
    )


def score_requests(requests: DataFrame, model_set: ModelSet) -> DataFrame:
    """Validate each request and score it with the requested model. Only rejected rows keep their body."""
    validated = with_request_status(
        requests, model_set.inputs, model_set.names, model_set.models
    )
    is_valid = F.col("status") == OK
    model = F.col("model")
    probabilities = [
        probability(model_set.get(name), validated, is_valid & (model == name))
        for name in MODEL_NAMES
    ]
    return (
        with_prediction(
            validated.rows.withColumn("probability", F.coalesce(*probabilities))
        )
        .withColumns(
            {
                "model": F.when(is_valid, model),
                "body": F.when(~is_valid, F.col("body")),
                "label": class_label(F.col("prediction")),
                "probability_positive": round_for_display("probability"),
                "probability_healthy": round_for_display(1 - F.col("probability")),
            }
        )
        .drop("well_formed", "values", "probability")
    )


def select_responses(scored: DataFrame) -> DataFrame:
    return scored.select(
        "request_id",
        "status",
        "model",
        "prediction",
        "label",
        "probability_positive",
        "probability_healthy",
    )


def select_rejections(scored: DataFrame) -> DataFrame:
    rejected = scored.where(F.col("status") != OK)
    return rejected.select(
        "request_id", "received_at", "caller", "body", "status", "code", "missing"
    )


def missing_feature_report(validated: FeatureMatrix) -> DataFrame:
    """Count the distinct requests missing each feature, per caller, with first and last seen timestamps."""
    incomplete = validated.rows.where(F.col("status") == MISSING_FEATURES)
    return (
        distinct_requests(
            incomplete.select("request_id", "caller", "received_at", "missing")
        )
        .withColumn("feature", F.explode("missing"))
        .groupBy("caller", "feature")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def model_agreement(requests: FeatureMatrix, models: Sequence[Model]) -> DataFrame:
    """Return each model pair's disagreement counts and mean absolute probability difference.

    Each request stays a single row with an array of probabilities, and all pairs are computed in one aggregation.
    """

    def compare_pair(a: int, b: int) -> Column:
        prob_a = F.col("probabilities")[a]
        prob_b = F.col("probabilities")[b]
        return F.struct(
            F.lit(models[a].name),
            F.lit(models[b].name),
            F.count("*"),
            F.count_if(predicted_class(prob_a) > predicted_class(prob_b)),
            F.count_if(predicted_class(prob_a) < predicted_class(prob_b)),
            F.avg(F.abs(prob_a - prob_b)),
        )

    fields = "model_a string, model_b string, n_requests long, only_a long, only_b long, mean_difference double"
    pairs = [compare_pair(a, b) for a, b in combinations(range(len(models)), 2)]
    totals = score_as_array(requests, models).agg(
        F.array(*pairs).cast(f"array<struct<{fields}>>").alias("pairs")
    )
    return totals.select(F.inline("pairs"))


def range_check(requests: FeatureMatrix, reference: FeatureMatrix) -> DataFrame:
    """Return each feature's range in ``reference`` and the number of requests below and above that range."""
    value = F.col("value")
    ranges = (
        reference.cells()
        .groupBy("pos")
        .agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    )
    # The broadcast side has one row per feature.
    return (
        requests.with_blank_row()
        .cells()
        .join(F.broadcast(ranges), "pos", "left")
        .groupBy("feature", "min_value", "max_value")
        .agg(
            F.count(value).alias("n_requests"),
            F.count_if(value < F.col("min_value")).alias("n_below"),
            F.count_if(value > F.col("max_value")).alias("n_above"),
        )
    )


def top_feature_contributions(
    requests: FeatureMatrix,
    models: Sequence[LinearModel],
    patients: FeatureMatrix,
    top_n: int = N_TOP_CONTRIBUTIONS,
) -> DataFrame:
    """Return each request's top features by absolute log-odds contribution, relative to the average patient.

    Requests for models outside ``models`` produce no rows. The result is empty if ``patients`` is empty.
    """
    [baseline] = patients.rows.agg(
        sql_array(f"avg(`values`[{pos}])" for pos in range(len(patients.features)))
    ).first()
    contribution_type = "struct<weakness double, pos int, contribution double>"

    def rank_features(model: LinearModel) -> Column:
        contributions = F.transform(
            weighted_deviations(F.col("values"), baseline, model.slopes),
            lambda contribution, pos: F.struct(
                -F.abs(contribution), pos, contribution
            ).cast(contribution_type),
        )
        return F.when(
            F.col("model") == model.name, F.slice(F.sort_array(contributions), 1, top_n)
        )

    null_array = F.lit(None).cast(f"array<{contribution_type}>")
    top_contributions = F.coalesce(
        *[rank_features(model) for model in models if None not in baseline], null_array
    )
    return requests.rows.select(
        "request_id", F.posexplode(top_contributions).alias("rank", "reason")
    ).select(
        "request_id",
        (F.col("rank") + 1).alias("place"),
        name_at(requests.features, "reason.pos").alias("feature"),
        "reason.contribution",
    )
