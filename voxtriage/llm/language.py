"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text and a suffix automaton that accepts exactly its substrings. Input text is greedily
split into the longest phrases the automaton accepts. Each phrase costs the bits needed to encode a pointer into the
reference text, which makes references of different sizes comparable. The language with the lowest cost is predicted.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.llm.frames import (
    checkpoint_to_storage,
    sliced_udf,
    text_udf,
    with_struct_fields,
)
from voxtriage.llm.sampling import sample_per_group, hash_to_uniform

UNDETERMINED = "und"

# Limits on the total size of the reference texts and of the transition tables, which are shipped to every task.
# Prose needs about three table entries per byte.
MAX_TOTAL_BYTES = 4 << 20
MAX_TABLE_ENTRIES = 32 << 20
MAX_LANGUAGES = 1024

PASSAGE_CHARS = 256

# Texts are split into segments of this many bytes so thousands can be parsed at once. Phrases never span segments.
SEGMENT_BYTES = 256

_LENGTH_BITS = 3
_NO_PHRASE, _ROOT = 0, 1
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class Automaton:
    """A suffix automaton. Each transition is stored as ``moves[state + byte] == 256 * target + byte``."""

    language: str
    specimen_bytes: int
    moves: np.ndarray


def _normalise_text(text: str) -> bytes:
    """Return lowercase UTF-8 with runs of ASCII digits, punctuation and whitespace collapsed to single spaces."""
    return b" %s " % b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _compress_transitions(transitions: list[dict[int, int]]) -> np.ndarray:
    """Pack all transitions into one table using row displacement (Tarjan and Yao, 1979).

    A state is identified by its offset. Offsets are unique, so the byte stored in an entry identifies its owning state.
    """
    offsets, offset, occupied_mask = [], _NO_PHRASE, 0
    for edges in transitions:
        required_mask = sum(1 << byte for byte in edges)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= required_mask
        offsets.append(offset)
    table = np.zeros(offset + 256, np.int64)
    indices = [
        state + byte for state, edges in zip(offsets, transitions) for byte in edges
    ]
    table[indices] = [
        256 * offsets[target] + byte
        for edges in transitions
        for byte, target in edges.items()
    ]
    return table


def _downcast_transitions(transitions: np.ndarray) -> np.ndarray:
    """Downcast to int32 when the values fit, so twice as many transitions stay in the CPU cache."""
    return transitions.astype(np.int32) if transitions.max() < 1 << 31 else transitions


def build_suffix_automaton(reference_text: bytes) -> np.ndarray:
    """Build the transition table of the minimal automaton that accepts all substrings (Blumer et al., 1985)."""
    transitions = [{}]
    link = [-1]
    length = [0]
    last = 0

    def add_state(edges: dict, suffix_link: int, max_length: int) -> int:
        transitions.append(edges)
        link.append(suffix_link)
        length.append(max_length)
        return len(transitions) - 1

    for byte in reference_text:
        state = last
        last = add_state({}, 0, length[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = link[state]
        if state < 0:
            continue
        link[last] = target = transitions[state][byte]
        if length[target] > length[state] + 1:
            link[last] = link[target] = clone = add_state(
                dict(transitions[target]), link[target], length[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = link[state]
    return _compress_transitions(transitions)


class CrossParser:
    """Vectorised parser that runs many segments through one automaton. Segments are zero-padded matrix columns."""

    def __init__(self, automaton: Automaton):
        self.moves = automaton.moves
        root_transitions = self.moves[_ROOT : _ROOT + 256]
        self.openings = np.where(
            root_transitions % 256 == np.arange(256),
            root_transitions // 256,
            _NO_PHRASE,
        )
        self.phrase_bits = math.log2(automaton.specimen_bytes) + _LENGTH_BITS

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        states = np.full(segments.shape[1], _NO_PHRASE, self.moves.dtype)
        phrase_counts = np.zeros_like(states)
        for symbols in segments:
            transitions = self.moves.take(states + symbols)
            is_mismatch = transitions.astype(np.uint8) != symbols
            states = transitions >> 8
            phrase_counts += is_mismatch & (symbols > 0)
            states += is_mismatch * (self.openings.take(symbols) - states)
        return phrase_counts

    def count_bits(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment's cost in bits. A byte missing from the reference text costs one phrase plus 8 bits."""
        is_unseen = (self.openings == _NO_PHRASE) & (np.arange(256) > 0)
        return self.count_phrases(segments) * self.phrase_bits + 8 * is_unseen[
            segments
        ].sum(axis=0, dtype=np.int32)


def _predict_languages(
    texts: list[str | None], parsers: dict[str, CrossParser]
) -> list[tuple]:
    results = [(UNDETERMINED, 0.0, None)] * len(texts)
    valid_texts = {
        row: _normalise_text(text)
        for row, text in enumerate(texts)
        if text and any(map(str.isalpha, text))
    }
    if not valid_texts or not parsers:
        return results
    sizes = np.array([len(text) for text in valid_texts.values()])
    n_segments = -(-sizes // SEGMENT_BYTES)
    padded = b"".join(
        text + bytes(-len(text) % SEGMENT_BYTES) for text in valid_texts.values()
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    segment_offsets = np.cumsum(n_segments) - n_segments
    bits = np.array(
        [
            np.add.reduceat(parser.count_bits(segments), segment_offsets)
            for parser in parsers.values()
        ]
    )
    min_bits = bits.min(axis=0)
    # A baseline cost of 8 bits per byte represents all languages the model was not trained on.
    scores = np.exp2(
        -np.logaddexp2.reduce(min_bits - np.vstack([bits, 8.0 * sizes]), axis=0)
    )
    languages = list(parsers)
    for row, best_index, score, entropy in zip(
        valid_texts, bits.argmin(axis=0), scores, min_bits / sizes
    ):
        results[row] = (languages[best_index], score, entropy)
    return results


def fit_languages(
    labelled_docs: DataFrame,
    max_training_rows: int = 512,
    specimen_bytes: int = 128 << 10,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[Automaton]:
    """Build one automaton per language, from up to ``max_training_rows`` of its distinct texts.

    Texts, and then their passages, are sampled by hash to build a reference text of up to ``specimen_bytes``, so
    duplicates, row order and a single very long text do not bias the model. With many languages, each gets an equal
    share of ``MAX_TOTAL_BYTES``. Rows with a null language or no letters are skipped. Empty input returns no automata.
    """
    if max_training_rows < 1 or specimen_bytes < 1:
        raise InvalidInput(
            "A language needs at least one training row and one specimen byte."
        )
    texts = (
        labelled_docs.select(
            F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", hash_to_uniform("text"))
    )
    sampled_df = sample_per_group(
        checkpoint_to_storage(texts.drop("text").distinct()), max_training_rows, "lang"
    )
    cutoffs = checkpoint_to_storage(
        sampled_df.groupBy("lang").agg(F.max("draw").alias("cutoff"))
    )
    n_languages = cutoffs.count()
    if n_languages > MAX_LANGUAGES:
        raise InvalidInput(
            f"Column {lang_col} has {n_languages} values; at most {MAX_LANGUAGES} can be learned."
        )
    bytes_per_language = min(specimen_bytes, MAX_TOTAL_BYTES // max(n_languages, 1))
    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    passages = checkpoint_to_storage(
        texts.join(F.broadcast(cutoffs), "lang")
        .where(F.col("draw") <= F.col("cutoff"))
        .select("lang", F.explode(passage_array).alias("passage"))
        .withColumn("draw", hash_to_uniform("passage"))
        .distinct()
    )

    def build_automaton(text: str) -> tuple:
        reference_text = _normalise_text(text)[:bytes_per_language]
        return len(reference_text), build_suffix_automaton(reference_text)

    automata_df = checkpoint_to_storage(
        sample_per_group(
            passages,
            max(max_training_rows, bytes_per_language // PASSAGE_CHARS),
            "lang",
        )
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("draw", "passage")))["passage"],
                " ",
            ).alias("text")
        )
        .select(
            "lang",
            text_udf("size int, moves array<bigint>", build_automaton)("text").alias(
                "built"
            ),
        )
        .select("lang", "built.*")
    )
    if (automata_df.agg(F.sum(F.size("moves"))).first()[0] or 0) > MAX_TABLE_ENTRIES:
        raise InvalidInput(
            "The automata are too large to send to every task; lower specimen_bytes."
        )
    return [
        Automaton(
            lang.as_py(),
            size.as_py(),
            _downcast_transitions(transitions.values.to_numpy()),
        )
        for lang, size, transitions in zip(
            *automata_df.toArrow().sort_by("lang").columns
        )
    ]


def identify_languages(
    docs: DataFrame, automata: list[Automaton], *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the cross-entropy ``bits_per_byte``, using only the full text.

    The score is near 0 for text that matches no trained language. Null texts and texts without letters get ``und``,
    score 0 and null entropy, as do all texts if ``automata`` is empty. Ties go to the first automaton, and identical
    texts get identical results. Empty input returns no rows. Existing columns with the output names are overwritten.
    """

    def make_kernel():
        parsers = {automaton.language: CrossParser(automaton) for automaton in automata}
        return lambda texts: _predict_languages(texts, parsers)

    predict_udf = sliced_udf(
        "lang_pred string, score double, bits_per_byte double", make_kernel
    )
    return with_struct_fields(
        docs,
        predict_udf(F.make_valid_utf8(text_col)),
        ["lang_pred", "score", "bits_per_byte"],
    )
