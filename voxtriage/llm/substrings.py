"""Substring deduplication using seed-and-extend matching.

1. Winnowing selects *anchors*, word n-grams of about half the minimum match length. Every minimum-length window contains
   an anchor determined only by its own words, so identical windows always share an anchor.
2. Each later occurrence of an anchor is joined only to the first, rather than to all others. Each such pair is a *seed*.
3. Seeds are extended word by word in both directions. Matches that reach the minimum length are repeats.
4. A window around a seed that is not covered by its match may still duplicate a document other than the anchor's
   source. These few unmatched windows are compared with each other, which makes the result exact.

Texts are joined in blocks, so row size does not grow with document length, and a heavily duplicated passage is just an
ordinary skewed join.
"""

import hashlib
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.llm.frames import (
    ROW_KEY,
    row_key,
    checkpoint_to_storage,
    text_udf,
    join_on_row_key,
)
from voxtriage.llm.words import merge_spans, count_covered_words

MIN_WORDS = 13
BLOCK_WORDS = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TARGET_BLOCK_KEY = [*ROW_KEY, "block"]
_SOURCE_BLOCK_KEY = ["source_id", "source_version", "source_block"]
_EXTENSION_SCHEMA = "matches array<struct<start: int, stop: int>>, open array<struct<digest: binary, starts: array<int>>>"

# A word's hash is the sum of one random value per adjacent byte pair, including the surrounding spaces. This avoids
# creating a Python object per word, and a collision only produces a seed that fails to extend.
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PAIR_HASHES = np.random.PCG64(0).random_raw(1 << 16) * (
    np.arange(1 << 16) != int.from_bytes(b"  ", "little")
)


def _normalise_whitespace(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Replace whitespace with spaces and pad both ends with a space.

    Returns the padded bytes and the offset of each word in the original text.
    """
    padded = np.frombuffer(b" %s " % text.translate(_TO_SPACES), np.uint8)
    in_word = padded != ord(" ")
    return padded, np.flatnonzero(in_word[1:] > in_word[:-1])


def _hash_words(text: bytes) -> np.ndarray:
    padded, offsets = _normalise_whitespace(text)
    return np.add.reduceat(
        _PAIR_HASHES.take(np.ndarray(len(padded) - 1, "<u2", padded, strides=1)),
        offsets,
    )


def _remove_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    """Remove the words covered by the spans, along with their trailing whitespace."""
    if text is None:
        return None
    offsets = np.append(_normalise_whitespace(text)[1], len(text))
    boundaries = [
        0,
        *offsets[[span[field] for span in spans for field in ("start", "stop")]],
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )


@dataclass(frozen=True)
class _Matcher:
    """Per-text operations for finding repeated substrings of at least ``window`` words."""

    window: int

    @property
    def reach(self) -> int:
        """The window length minus the anchor length, in words."""
        return self.window // 2

    def anchors(self, text: bytes) -> tuple:
        """Return the anchor hashes and positions, selecting the n-gram with the minimum hash in each window."""
        word_hashes = _hash_words(text)
        n_windows = len(word_hashes) - self.window + 1
        if n_windows < 1:
            return [], []
        ngram_hashes = np.convolve(
            word_hashes,
            _HASH_MULTIPLIER ** np.arange(self.window - self.reach, dtype=np.uint64),
            "valid",
        )
        # Pack the position into the low 32 bits, so the minimum carries its position and ties go to the leftmost.
        packed = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
        window_minima = reduce(
            np.minimum,
            (packed[offset : offset + n_windows] for offset in range(self.reach + 1)),
        )
        positions = np.flatnonzero(np.bincount(window_minima.astype(np.uint32)) > 0)
        return ngram_hashes[positions].view(np.int64), positions.astype(np.int32)

    def blocks(self, text: bytes, block_indices: list[int]) -> list[tuple]:
        """Return the requested blocks as (index, words), with enough overlap to cover every window around their anchors."""
        words = text.split()
        length = BLOCK_WORDS + self.window - 1
        starts = ((block, block * BLOCK_WORDS) for block in block_indices)
        return [
            (block, b" ".join(words[max(start - self.reach, 0) : start + length]))
            for block, start in starts
        ]

    def extend(
        self,
        target: bytes,
        source: bytes,
        seeds: list[int],
        target_start: int,
        source_start: int,
    ) -> tuple:
        """Extend seeds across the target and source segments, which begin at the given word positions.

        Returns the matches of at least ``window`` words and the unmatched windows around the seeds.
        """
        target_words = target.split()
        source_words = source.split()
        window = self.window
        reach = self.reach
        matches, unmatched_starts, alignment, left, right = [], set(), None, 0, 0
        for target_position, source_position in (
            divmod(seed, 1 << 32) for seed in seeds
        ):
            seed = target_position - target_start
            offset = source_position - source_start - seed
            if seed >= right or offset != alignment:
                alignment, left, right = offset, seed, seed
                low = max(-offset, 0)
                high = min(len(target_words), len(source_words) - offset)
                while (
                    left > low
                    and target_words[left - 1] == source_words[left - 1 + offset]
                ):
                    left -= 1
                while (
                    right < high and target_words[right] == source_words[right + offset]
                ):
                    right += 1
                if right - left >= window:
                    matches.append((target_start + left, target_start + right))
            if seed - reach < left or seed + window > right:
                window_starts = range(
                    max(seed - reach, 0), min(seed, len(target_words) - window) + 1
                )
                unmatched_starts.update(
                    [
                        start
                        for start in window_starts
                        if not left <= start <= right - window
                    ]
                )
        unmatched_windows = defaultdict(list)
        for start in unmatched_starts:
            unmatched_windows[b" ".join(target_words[start : start + window])].append(
                target_start + start
            )
        digests = (
            hashlib.blake2b(text, digest_size=16).digest() for text in unmatched_windows
        )
        return _merge_spans(matches), list(zip(digests, unmatched_windows.values()))


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged


def _pack_int_pair(high_col: str, low_col: str) -> Column:
    """Pack two integer columns into one long, which is much cheaper to aggregate than a struct."""
    return F.shiftleft(F.col(high_col).cast("long"), 32) + F.col(low_col)


def _build_seed_chains(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return seeds grouped by target and source block, with at most ``BLOCK_WORDS`` seeds per row."""
    anchors_udf = text_udf(
        "hashes array<bigint>, positions array<int>", matcher.anchors
    )
    anchors = (
        texts.select(*ROW_KEY, anchors_udf("text").alias("found"))
        .select(
            *ROW_KEY,
            "found.positions",
            F.posexplode("found.hashes").alias("nth", "anchor"),
        )
        .select(*ROW_KEY, "anchor", F.col("positions")[F.col("nth")].alias("position"))
    )
    location = _pack_int_pair("version", "position")
    first_occurrences = checkpoint_to_storage(
        anchors.groupBy("anchor")
        .agg(
            F.min("doc").alias("source_id"),
            F.max("doc").alias("last_id"),
            F.min_by(location, "doc").alias("place"),
        )
        .where(F.col("source_id") < F.col("last_id"))
        .drop("last_id")
    )
    return checkpoint_to_storage(
        anchors.join(first_occurrences, "anchor")
        .where((F.col("doc") != F.col("source_id")) | (location != F.col("place")))
        .withColumn("source_position", F.pmod("place", F.lit(1 << 32)).cast("int"))
        .groupBy(
            *ROW_KEY,
            (F.col("position") / BLOCK_WORDS).cast("int").alias("block"),
            "source_id",
            F.shiftright("place", 32).alias("source_version"),
            (F.col("source_position") / BLOCK_WORDS).cast("int").alias("source_block"),
        )
        .agg(
            F.sort_array(
                F.collect_set(_pack_int_pair("position", "source_position"))
            ).alias("seeds")
        )
    )


def _extend_seeds(chains: DataFrame, texts: DataFrame, matcher: _Matcher) -> DataFrame:
    """Join each seed chain to the surrounding text in its target and source documents, then extend the seeds."""
    block_keys = chains.select(*_TARGET_BLOCK_KEY).union(
        chains.select(*_SOURCE_BLOCK_KEY)
    )
    required_blocks = block_keys.groupBy(*ROW_KEY).agg(
        F.collect_set("block").alias("wanted")
    )
    blocks_expr = text_udf("array<struct<block: int, words: binary>>", matcher.blocks)(
        "text", "wanted"
    )
    blocks = checkpoint_to_storage(
        texts.join(required_blocks, ROW_KEY)
        .select(*ROW_KEY, F.inline(blocks_expr))
        .distinct()
    )

    def with_segment(
        df: DataFrame, output_col: str, block_key: list[str], shift_bits: int
    ) -> DataFrame:
        positions = F.transform(
            "seeds",
            lambda seed: (F.shiftright(seed, shift_bits) % (1 << 32)).cast("int"),
        )
        start = F.greatest(F.array_min(positions) - matcher.reach, F.lit(0))
        stop = F.array_max(positions) + matcher.window
        block_start = F.greatest(
            F.col(block_key[-1]) * BLOCK_WORDS - matcher.reach, F.lit(0)
        )
        start_prefix, stop_prefix = (
            F.call_function(
                "substring_index", F.col("words").cast("string"), F.lit(" "), n_words
            ).cast("binary")
            for n_words in (start - block_start, stop - block_start)
        )
        segment_cols = {
            output_col: F.substr(stop_prefix, F.length(start_prefix) + 1),
            f"{output_col}_origin": start,
        }
        return (
            df.join(blocks.toDF(*block_key, "words"), block_key)
            .withColumns(segment_cols)
            .drop("words")
        )

    segment_pairs = with_segment(
        with_segment(chains, "own", _TARGET_BLOCK_KEY, 32),
        "source",
        _SOURCE_BLOCK_KEY,
        0,
    )
    extension = text_udf(_EXTENSION_SCHEMA, matcher.extend)(
        "own", "source", "seeds", "own_origin", "source_origin"
    )
    return checkpoint_to_storage(
        segment_pairs.select(*ROW_KEY, "source_id", extension.alias("found")).select(
            *ROW_KEY, "source_id", "found.*"
        )
    )


def _find_repeats(extensions: DataFrame, window: int) -> DataFrame:
    """Return matches against earlier documents, plus unmatched windows that are also unmatched in an earlier one."""
    matches = extensions.where(F.col("source_id") < F.col("doc")).select(
        *ROW_KEY, "source_id", F.inline("matches")
    )
    unmatched_windows = extensions.select(*ROW_KEY, F.inline("open"))
    first_occurrences = checkpoint_to_storage(
        unmatched_windows.groupBy("digest")
        .agg(F.min("doc").alias("source_id"), F.max("doc").alias("last_id"))
        .where(F.col("source_id") < F.col("last_id"))
    )
    return matches.unionByName(
        unmatched_windows.join(first_occurrences, "digest")
        .where(F.col("source_id") < F.col("doc"))
        .select(*ROW_KEY, "source_id", F.explode("starts").alias("start"))
        .withColumn("stop", F.col("start") + window)
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original texts, before any removal.
    Overwrites the text column and adds ``n_removed`` and ``repeats``. The latter lists the maximal removed spans as
    ``start``, ``stop`` and ``source_id``, an earlier document containing at least ``min_words`` words of the span.

    Texts without repeats, including null, empty and short ones, are preserved byte for byte. There is no length limit.
    Repeats within a document or between rows with the same id are not removed, and duplicate rows get the same result.
    Rows with a null id are neither modified nor used as a source. Empty input returns no rows. Existing columns with
    the same names as the added ones are overwritten.
    """
    if min_words < 1:
        raise InvalidInput("A repeat has at least one word.")
    matcher = _Matcher(min_words)
    texts = docs.select(
        *row_key(id_col, text_col), F.col(text_col).cast("binary").alias("text")
    ).dropna()
    repeats = _find_repeats(
        _extend_seeds(_build_seed_chains(texts, matcher), texts, matcher), min_words
    )
    merged_repeats = checkpoint_to_storage(
        merge_spans(repeats, F.min("source_id").alias("source_id")).withColumnRenamed(
            "spans", "repeats"
        )
    )
    spans = F.coalesce("repeats", F.array())
    deduplicated_text = text_udf("binary", _remove_spans)(
        F.when(F.size(spans) > 0, F.col(text_col).cast("binary")), spans
    )
    return join_on_row_key(docs, merged_repeats, id_col, text_col).withColumns(
        {
            text_col: F.coalesce(deduplicated_text.cast("string"), text_col),
            "repeats": spans,
            "n_removed": count_covered_words(spans),
        }
    )
