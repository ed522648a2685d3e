"""SentencePiece encoding by streaming Viterbi search, and decoding.

The search keeps the best path to each character boundary in a sliding window bounded by the maximum piece length, and
emits ids as soon as all of those paths converge on one boundary.

A unigram model scores a path by its pieces' log-probabilities. A BPE model has merge ranks instead, and maximising them
would produce different ids from those that language models were trained on. For BPE, a transition is allowed only if
running the merges on two adjacent pieces' characters reproduces those two pieces. Exactly one path satisfies this
constraint: the standard BPE segmentation.

All paths converge at word boundaries, so each task caches encoded words and searches only on cache misses. It processes
those words in sorted order and reuses the search state for the prefix shared with the previous word.
"""

import math
import os
import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, MutableSequence, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import ArtifactMissing
from voxtriage.llm.components import contract_local_components
from voxtriage.llm.frames import sliced_udf, text_udf, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

# Approximate capacity of each per-task cache (words, piece pairs and lattice columns).
CACHE_ENTRIES = 1 << 18

_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ ".encode()
_UNKNOWN_SCORE = -1000.0

# A path is a list holding its score, its end boundary, the trailing characters that may still extend into a piece,
# its last piece, that piece's packed ids and a backpointer to the preceding path.
_SCORE, _END, _RECENT, _PIECE, _IDS, _BEFORE = range(6)
_INITIAL_PATH = (0.0, 0, "", "", b"", None)


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece model data needed by tasks. Its size depends on the model file, not on the corpus."""

    model: bytes
    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: pa.BinaryArray
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    adds_space: bool
    word_pattern: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file on the submitting machine. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        model_path = Path(
            path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_MODEL)
        )
        if not model_path.is_file():
            raise ArtifactMissing(
                f"No SentencePiece model at {model_path}. Pass its path, or set TOKENIZER_DIR."
            )
        model_bytes = model_path.read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        ids = {}
        byte_ids = []
        surfaces = [_UNKNOWN_TEXT] * len(model)
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces[piece_id] = bytes([int(piece[1:-1], 16)])
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces[piece_id] = b""
            elif not model.is_unknown(piece_id):
                ids[piece] = piece_id
                surfaces[piece_id] = piece.replace(_SPACE, " ").encode()
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        return cls(
            model_bytes,
            ids,
            scores,
            pa.array(surfaces),
            byte_ids=sorted(byte_ids, key=surfaces.__getitem__),
            unknown_id=model.unk_id(),
            is_bpe=all(score.is_integer() for score in scores.values()),
            adds_space=model.normalize("a").startswith(_SPACE),
            word_pattern=_word_pattern(list(ids)),
        )

    def decode(self, ids: Sequence[int | None] | None) -> str | None:
        if ids is None:
            return None
        raw_ids = np.asarray(ids, float)
        safe_ids = np.where(
            (raw_ids >= 0) & (raw_ids < len(self.surfaces)), raw_ids, self.unknown_id
        ).astype(np.int32)
        text = (
            _concat_parts(self.surfaces, safe_ids).to_pybytes().decode(errors="replace")
        )
        return text.removeprefix(" ") if self.adds_space else text


def _concat_parts(parts: pa.BinaryArray, indices: np.ndarray) -> pa.Buffer:
    """Concatenate the parts at ``indices``. Arrow stores the values contiguously in the array's last buffer."""
    return parts.take(indices).buffers()[-1]


def _word_pattern(pieces: list[str]) -> str:
    """Build a regex that splits text only at boundaries no piece can span, where all paths must converge."""
    stems = [piece.lstrip(_SPACE) for piece in pieces]
    if any(_SPACE in stem for stem in stems):
        return "(?s).+"
    bigrams = np.array(
        [(ord(left), ord(right)) for stem in stems for left, right in pairwise(stem)],
        np.int64,
    )
    char_classes: dict[int, str] = {}
    for code_point, root in zip(*contract_local_components(*bigrams.reshape(-1, 2).T)):
        char_classes[root] = char_classes.get(root, chr(root)) + chr(code_point)
    alternatives = "".join(
        f"[{re.escape(chars)}]+|"
        for chars in sorted(char_classes.values(), key=len, reverse=True)
    )
    return f"{_SPACE}*(?:{alternatives}[^{_SPACE}]|{_SPACE})"


class Encoder:
    """Per-task SentencePiece encoder."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.ids))
        self.prefixes = {
            piece[:end] for piece in vocabulary.ids for end in range(len(piece))
        }
        self.normalise = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.model
        ).normalize
        self.words_of = re.compile(vocabulary.word_pattern).findall
        self.recent_words: dict[str, bytes] = {}
        memoise = lru_cache(CACHE_ENTRIES)
        self.merges, self.may_follow, self.column = map(
            memoise, (self._merges, self._may_follow, self._column)
        )

    def _merges(self, piece: str) -> list[tuple]:
        """Trace a piece's BPE merges, returning the first and last symbol before each merge and the merge's score."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self.vocabulary.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without ever preferring a merge across their boundary."""
        if not left or not self.vocabulary.is_bpe:
            return True
        left_steps = iter(self.merges(left))
        right_steps = iter(self.merges(right))
        (_, last, left_score), (first, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self.vocabulary.scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                first, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, last, left_score = next(left_steps)
            else:
                return True

    def _packed_ids(self, piece: str) -> bytes:
        vocabulary = self.vocabulary
        if piece in vocabulary.ids or not vocabulary.byte_ids:
            return array(
                "i", [vocabulary.ids.get(piece, vocabulary.unknown_id)]
            ).tobytes()
        return array(
            "i", [vocabulary.byte_ids[byte] for byte in piece.encode()]
        ).tobytes()

    def _column(self, context: str) -> tuple:
        """Return the longest suffix of ``context`` that can extend into a piece, and the lattice edges ending here."""
        scores = self.vocabulary.scores
        suffixes = [context[start:] for start in range(len(context) + 1)]
        pieces = [suffix for suffix in suffixes if suffix in scores or len(suffix) == 1]
        if self.vocabulary.is_bpe:
            candidate_scores = {
                piece: 0.0 for piece in pieces if self.merges(piece)[-1][0] == piece
            }
        else:
            candidate_scores = {
                piece: scores.get(piece, _UNKNOWN_SCORE) for piece in pieces
            }
        edges = [
            (-len(piece), piece, self._packed_ids(piece), score)
            for piece, score in candidate_scores.items()
        ]
        return next(suffix for suffix in suffixes if suffix in self.prefixes), edges

    def _advance(self, window: MutableSequence[list], characters: str) -> None:
        """For each character, append the best path to the boundary after it."""
        column = self.column
        may_follow = self.may_follow
        end = window[-1][_END]
        context = window[-1][_RECENT]
        for character in characters:
            end, (context, edges) = end + 1, column(context + character)
            best_path, best_score = None, -math.inf
            for offset, piece, ids, score in edges:
                prev_path = window[offset]
                if prev_path[_SCORE] + score > best_score and may_follow(
                    prev_path[_PIECE], piece
                ):
                    best_score = prev_path[_SCORE] + score
                    best_path = [best_score, end, context, piece, ids, prev_path]
            window.append(best_path)

    def stream(self, characters: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed ids of the best path once no later character can change them."""
        characters = iter(characters)
        window = deque([list(_INITIAL_PATH)], self.longest)
        stride = self.longest
        while chunk := "".join(islice(characters, stride)):
            self._advance(window, chunk)
            common_prefix = _longest_common_prefix(
                list(window)[-len(window[-1][_RECENT]) - 1 :]
            )
            yield _backtrack_ids(common_prefix)
            common_prefix[_BEFORE] = None
            # Check for convergence less often the longer paths diverge, to keep the running time linear.
            stride = max(self.longest, window[-1][_END] - common_prefix[_END])
        yield _backtrack_ids(window[-1])

    def _search_words(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield packed ids per word. Words that fit in the window reuse the previous word's common-prefix paths."""
        window, prefix = [list(_INITIAL_PATH)], ""
        for word in words:
            if len(word) > self.longest:
                yield b"".join(self.stream(word))
                continue
            while not word.startswith(prefix):
                prefix = prefix[:-1]
                window.pop()
            self._advance(window, word[len(prefix) :])
            prefix = word
            yield _backtrack_ids(window[-1])

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        word_index = defaultdict(count().__next__)
        indexed_texts = [
            np.fromiter(
                map(word_index.__getitem__, self.words_of(self.normalise(t))), np.int32
            )
            for t in texts
        ]
        cache = self.recent_words
        if len(cache) > CACHE_ENTRIES:
            cache = self.recent_words = {
                word: cache[word] for word in word_index if word in cache
            }
        uncached_words = sorted(word for word in word_index if word not in cache)
        cache.update(zip(uncached_words, self._search_words(uncached_words)))
        packed_ids = pa.array([cache[word] for word in word_index], pa.binary())
        return [
            np.frombuffer(_concat_parts(packed_ids, indices), np.int32)
            for indices in indexed_texts
        ]


def _longest_common_prefix(paths: list[list]) -> list:
    """Return the longest path that is a prefix of all the given paths."""
    paths_by_end = {path[_END]: path for path in paths}
    while len(paths_by_end) > 1:
        prev_path = paths_by_end.pop(max(paths_by_end))[_BEFORE]
        paths_by_end[prev_path[_END]] = prev_path
    return paths_by_end.popitem()[1]


def _backtrack_ids(path: list) -> bytes:
    """Follow backpointers to collect the path's packed ids that have not been emitted yet."""
    parts = []
    while path[_BEFORE] is not None:
        parts.append(path[_IDS])
        path = path[_BEFORE]
    return b"".join(parts[::-1])


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    verify: bool = False,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and with ``verify`` also ``round_trip``: whether the ids decode to the text.

    Null text returns nulls, empty text returns no ids, and there is no length limit. No BOS or EOS id is added, and
    special token strings are treated as plain text. Out-of-vocabulary characters fall back to bytes, or to the unknown
    id if the model has no byte pieces. Ties go to the path with the longest last piece, so identical texts get
    identical ids. A round trip fails only where the model itself is lossy, such as reading a literal "▁" as a space.
    Empty input returns no rows. Existing columns with the output names are overwritten.
    """

    def make_kernel():
        encoder = Encoder(vocabulary)

        def build_result(text: str | None, ids: np.ndarray) -> tuple:
            if text is None:
                return None, None, None
            return ids, len(ids), vocabulary.decode(ids) == text if verify else None

        return lambda texts: list(
            map(build_result, texts, encoder.encode(text or "" for text in texts))
        )

    encode_udf = sliced_udf(
        "token_ids array<int>, n_tokens bigint, round_trip boolean", make_kernel
    )
    return with_struct_fields(
        docs,
        encode_udf(F.make_valid_utf8(text_col)),
        ["token_ids", "n_tokens", *["round_trip"] * verify],
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode arrays of token ids into a ``decoded`` text column, overwriting any existing column of that name.

    A null array decodes to null and an empty array to an empty string. Control ids are dropped, null and unknown ids
    decode to "⁇", and invalid UTF-8 bytes decode to the replacement character.
    """
    return df.withColumn("decoded", text_udf("string", vocabulary.decode)(ids_col))
