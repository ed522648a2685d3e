"""Toxic passage detection using maximum-scoring segments of token log-odds.

Tokens are scored by their log-odds of coming from a toxic document, under a Dirichlet prior (Monroe et al., 2008). All
maximal segments of a text are found in linear time (Ruzzo and Tompa, 1999). An extreme value distribution fitted on
clean documents gives each segment an E-value: the expected number of segments scoring at least as high in a clean text
of the same length (Karlin and Altschul, 1990). Text length therefore neither dilutes a passage nor inflates the score.
The negative log E-values of all significant passages are summed and calibrated to a probability.
"""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import compress, count

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.arrays import sigmoid
from voxtriage.functions.columns import random_sort_key
from voxtriage.llm.frames import (
    ROW_KEY,
    row_key,
    checkpoint_to_storage,
    text_udf,
    with_struct_fields,
)
from voxtriage.operators.ranking import find_key_cutoff

MAX_TRAINING_ROWS = 200_000

# Size limits for data sent to every task: the training labels (larger sets use a shuffle join) and the model lexicon.
MAX_BROADCAST_LABELS = 1_000_000
MAX_LEXICON_BYTES = 64 << 20

# Prior document count (pseudocount) per token, split between the classes in proportion to their token totals.
PRIOR_DOCUMENTS = 2.0

# A token enters the lexicon if it meets the log-odds threshold and passes a G-test at p = 0.001. Others use a default.
MIN_LOG_ODDS = 1.0
MIN_G_STATISTIC = 10.83

# A passage is significant if its E-value is below this threshold.
MAX_E_VALUE = 0.5

_TOKEN = re.compile(r"\w+")
_ENTRY_BYTES = 32
_MIN_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(
    1, 5, dtype=np.uint64
)
_RESULT_SCHEMA = "score double, passages array<struct<start: int, stop: int, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. The E-value of segment score s in a text of n tokens is ``rate * n * exp(-decay * s)``."""

    log_odds: dict[str, float]
    other_log_odds: float
    rate: float
    decay: float
    slope: float = 1.0
    intercept: float = 0.0

    def significant(self, segments: Iterable[tuple], n_tokens: int) -> list[tuple]:
        """Return the statistically significant segments, each with its negative log E-value appended."""
        scored = [
            (*segment, self.decay * segment[-1] - math.log(self.rate * n_tokens))
            for segment in segments
        ]
        return [segment for segment in scored if segment[-1] > -math.log(MAX_E_VALUE)]

    def judge(self, text: str | None) -> tuple:
        lowercased = _fold_case(text)
        tokens = _TOKEN.findall(lowercased)
        segments = self.significant(
            _score_segments(tokens, self.log_odds, self.other_log_odds), len(tokens)
        )
        offsets = (
            [token.span() for token in _TOKEN.finditer(lowercased)] if segments else []
        )
        passages = [
            (
                offsets[start][0],
                offsets[stop - 1][1],
                score,
                -math.expm1(-math.exp(-neg_log_e_value)),
            )
            for start, stop, score, neg_log_e_value in segments
        ]
        return (
            sigmoid(self.slope * _evidence_score(segments) + self.intercept),
            passages,
        )


def _fold_case(text: str | None) -> str:
    """Lowercase the text, preserving offsets. Only the dotted capital I would otherwise expand to two characters."""
    return (text or "").replace("İ", "i").lower()


def _tokenize(text: str | None) -> list[str]:
    return _TOKEN.findall(_fold_case(text))


def _evidence_score(significant_segments: list[tuple]) -> float:
    return math.log1p(sum(segment[-1] for segment in significant_segments))


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], default_score: float
) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, score)`` for every maximal segment.

    ``positive_scores`` holds ``(position, score)`` pairs; all other positions score ``default_score``. Each candidate
    segment links to the nearest earlier one with a lower starting cumulative score, which avoids repeated scans.
    """
    segments, cumulative, stop = [], 0.0, 0
    for start, score in positive_scores:
        low = cumulative + default_score * (start - stop)
        cumulative, stop, prev_idx = low + score, start + 1, len(segments) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = segments[prev_idx]
            if prev_low < low:
                if prev_high >= cumulative:
                    break
                start, low = prev_start, prev_low
                del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((start, stop, low, cumulative, prev_idx))
    return [(start, stop, high - low) for start, stop, low, high, _ in segments]


def _score_segments(
    tokens: list[str], log_odds: dict[str, float], other_log_odds: float
) -> list[tuple]:
    match_positions = compress(count(), map(log_odds.__contains__, tokens))
    return find_maximal_segments(
        ((pos, log_odds[tokens[pos]]) for pos in match_positions), other_log_odds
    )


def _min_hash_sketch(text: str | None) -> tuple:
    """Return the distinct token count and a short MinHash signature of the token trigrams."""
    tokens = _tokenize(text)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, tokens or [""])), np.uint64
    )
    trigram_hashes = np.convolve(hashes, _MIN_HASH_MULTIPLIERS[:3])
    return len(set(tokens)), np.outer(_MIN_HASH_MULTIPLIERS, trigram_hashes).min(
        axis=1
    ).view(np.int64)


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by hashing the document id."""
    labels = checkpoint_to_storage(
        labels.where(F.col("toxic").isin(0, 1))
        .dropna()
        .groupBy("doc")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_key = random_sort_key("toxicity", "doc")
    return labels.where(
        sample_key < find_key_cutoff(labels, sample_key, lambda _: max_rows)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash value with an earlier example of the same class.

    Exact and near-duplicates count as one observation. Otherwise a heavily duplicated text would make all of its
    tokens look toxic.
    """
    sketch = text_udf("n_tokens int, marks array<bigint>", _min_hash_sketch)("text")
    sketches = checkpoint_to_storage(
        examples.select(*ROW_KEY, "toxic", sketch.alias("sketch"))
        .select(*ROW_KEY, "toxic", "sketch.*")
        .distinct()
    )
    return checkpoint_to_storage(
        sketches.select(
            "toxic",
            F.struct(*ROW_KEY, "toxic", "n_tokens").alias("row"),
            F.posexplode("marks"),
        )
        .groupBy("toxic", "pos", "col")
        .agg(F.min("row").alias("row"))
        .groupBy("row")
        .count()
        .where(F.col("count") == len(_MIN_HASH_MULTIPLIERS))
        .select("row.*")
    )


def _log_odds(toxic_count: Column, clean_count: Column, toxic_prior: float) -> Column:
    """Compute a token's log-odds from its document counts per class, or null if it fails either lexicon threshold."""
    classes = [(toxic_count, toxic_prior), (clean_count, 1 - toxic_prior)]
    log_toxic, log_clean = (
        F.log1p(observed / (PRIOR_DOCUMENTS * prior)) for observed, prior in classes
    )
    g_statistic = 2 * sum(
        F.when(
            observed > 0,
            observed
            * F.log(F.try_divide(observed, (toxic_count + clean_count) * prior)),
        ).otherwise(0.0)
        for observed, prior in classes
    )
    return F.when(
        (g_statistic >= MIN_G_STATISTIC) & (log_toxic - log_clean >= MIN_LOG_ODDS),
        log_toxic - log_clean,
    )


def _build_lexicons(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> tuple[dict, list[dict], float]:
    """Return the log-odds lexicon, its leave-one-out variants and the default log-odds for all other tokens.

    The variants are indexed by label and subtract one clean or one toxic document from each token's counts.
    """
    toxic_prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    toxic, clean = F.col("toxic"), F.col("clean")
    distinct_tokens = text_udf(
        "array<string>", lambda text: list(dict.fromkeys(_tokenize(text)))
    )
    variants = {
        "all": _log_odds(toxic, clean, toxic_prior),
        "less_clean": _log_odds(toxic, F.greatest(clean - 1, F.lit(0)), toxic_prior),
        "less_toxic": _log_odds(F.greatest(toxic - 1, F.lit(0)), clean, toxic_prior),
    }
    lexicon_df = checkpoint_to_storage(
        examples.select("toxic", F.explode(distinct_tokens("text")).alias("token"))
        .groupBy("token")
        .agg(F.sum(toxic).alias("toxic"), F.sum(1 - toxic).alias("clean"))
        .withColumns(variants)
        .dropna(how="all", subset=list(variants))
    )
    if (
        lexicon_df.agg(F.sum(F.octet_length("token") + _ENTRY_BYTES)).first()[0] or 0
    ) > MAX_LEXICON_BYTES:
        raise InvalidInput(
            "The toxic tokens are too many to send to every task; lower max_training_rows."
        )
    rows = lexicon_df.collect()
    lexicon, *leave_one_out = (
        {row.token: row[name] for row in rows if row[name] is not None}
        for name in variants
    )
    toxic_oov_rate, clean_oov_rate = (
        1 - sum(row[name] for row in rows if row.token in lexicon) / (total + 1)
        for name, total in (("toxic", n_toxic), ("clean", n_clean))
    )
    return lexicon, leave_one_out, math.log(toxic_oov_rate / clean_oov_rate)


def _fit_platt_scaling(counts: list[tuple]) -> np.ndarray:
    """Fit slope and intercept to ``(evidence, label, count)`` rows. Two pseudo-observations handle empty input."""
    evidence, toxic, weight = np.array(
        [(0.0, 0, 1), (5.0, 1, 1), *sorted(counts)], float
    ).T
    inputs = np.column_stack([evidence, np.ones_like(evidence)])
    coefs = np.zeros(2)
    ridge = 0.01 * np.eye(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (weight * probs * (1 - probs)) @ inputs + ridge
        coefs -= np.clip(
            np.linalg.solve(
                hessian, inputs.T @ (weight * (probs - toxic)) + ridge @ coefs
            ),
            -2,
            2,
        )
    return coefs


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_training_rows`` documents labelled 1 (toxic) or 0 (clean).

    Other labels and null ids are skipped, conflicting labels resolve to toxic, and duplicates count once. Calibration
    uses leave-one-out scores. A model trained without toxic examples never predicts toxic.
    """
    if max_training_rows < 1:
        raise InvalidInput("Toxicity needs at least one training row.")
    join_hint = "broadcast" if max_training_rows <= MAX_BROADCAST_LABELS else "merge"
    texts = docs.select(
        *row_key(id_col, text_col), F.make_valid_utf8(text_col).alias("text")
    )
    labels = labels.select(
        F.col(id_col).alias("doc"), F.col(label_col).try_cast("int").alias("toxic")
    )
    deduplicated = _deduplicate_examples(
        texts.join(_sample_labels(labels, max_training_rows).hint(join_hint), "doc")
    )
    examples = texts.join(deduplicated.hint(join_hint), ROW_KEY)
    token_counts = dict(deduplicated.groupBy("toxic").sum("n_tokens").collect())
    lexicon, leave_one_out, other_log_odds = _build_lexicons(
        examples, token_counts.get(1, 0), token_counts.get(0, 0)
    )

    def score_leave_one_out(text: str | None, label: int) -> tuple:
        tokens = _tokenize(text)
        return len(tokens), [
            score
            for _, _, score in _score_segments(
                tokens, leave_one_out[label], other_log_odds
            )
        ]

    segment_scores = text_udf(
        "n_tokens int, totals array<double>", score_leave_one_out
    )("text", "toxic")
    scored = checkpoint_to_storage(
        examples.select("toxic", segment_scores.alias("found")).select(
            "toxic", "found.*"
        )
    )
    # If segments follow a Poisson process with exponentially distributed scores, the maximum is Gumbel-distributed.
    clean_stats = scored.where(F.col("toxic") == 0).agg(
        F.sum("n_tokens"),
        F.sum(F.size("totals")),
        F.sum(F.aggregate("totals", F.lit(0.0), lambda acc, x: acc + x)),
    )
    n_tokens, n_segments, total_score = (
        round(value or 0, 6) + 1 for value in clean_stats.first()
    )
    model = ToxicityModel(
        lexicon,
        other_log_odds,
        rate=n_segments / n_tokens,
        decay=n_segments / total_score,
    )

    neg_log_e_values = F.transform(
        "totals",
        lambda score: model.decay * score - F.log(model.rate * F.col("n_tokens")),
    )
    significant = F.filter(
        neg_log_e_values, lambda value: value > -math.log(MAX_E_VALUE)
    )
    evidence = F.round(
        F.log1p(F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x)), 2
    )
    slope, intercept = _fit_platt_scaling(
        scored.groupBy(evidence, "toxic").count().collect()
    )
    return replace(model, slope=max(float(slope), 0.0), intercept=float(intercept))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``predicted`` (1 if the score is at least 0.5) and ``passages``.

    ``passages`` lists all significant segments of the full text, with zero-based character offsets ``start`` and
    ``stop``, ``log_odds``, and the ``p_value`` of a score at least as high in clean text. Ties between segments go to
    the shorter one. Null and empty texts score like any text with no passages, and identical texts get identical
    results. Empty input returns no rows. Existing columns with the same names are overwritten.
    """
    scored = with_struct_fields(
        docs,
        text_udf(_RESULT_SCHEMA, model.judge)(F.make_valid_utf8(text_col)),
        ["score", "passages"],
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
