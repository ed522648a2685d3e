"""Per-leaf representations of tree ensembles, used to compute explanations with matrix products."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from voxtriage.functions.arrays import chunks
from voxtriage.models.classifiers import TreeModel

TREES_PER_BATCH = 25
LEAVES_PER_BUNDLE = 128
LEAVES_PER_WORD = 64
WORDS_PER_BUNDLE = 32

# Up to this many feature tests, a lookup table of all possible outcomes factorizes faster than hashing.
MAX_TABULATED_TESTS = 14


def _factorize_codes(codes: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's index into the unique codes, along with the unique codes."""
    if n_bits > MAX_TABULATED_TESTS:
        return pd.factorize(codes)
    codes = codes.astype(np.intp)
    lookup = np.zeros(1 << n_bits, np.intp)
    lookup[codes] = 1
    [uniques] = lookup.nonzero()
    lookup[uniques] = np.arange(len(uniques))
    return lookup.take(codes), uniques


class RankedRows(NamedTuple):
    """Sorted values and row ranks for each feature, where a rank is the count of strictly smaller values.

    Comparing small integer ranks with a threshold's rank is equivalent to comparing the values, but faster.
    """

    ordered: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> "RankedRows":
        ordered = np.sort(np.ascontiguousarray(rows.T))
        return RankedRows(
            ordered,
            np.array(
                list(map(np.searchsorted, ordered, rows.T)),
                np.min_scalar_type(len(rows)),
            ),
        )

    def n_at_most(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Count the rows at or below the threshold for each (feature, threshold) pair."""
        counts = np.empty(features.shape, self.ranks.dtype)
        for feature in np.unique(features):
            mask = features == feature
            counts[mask] = self.ordered[feature].searchsorted(
                thresholds[mask], side="right"
            )
        return counts


class Paths(NamedTuple):
    """Leaf paths with the same number of distinct features. All fields but ``value`` have shape (leaf, feature).

    A row reaches a leaf if ``low < x <= high`` for each of the leaf's features. ``share`` is the fraction of
    the training data that passed the path's splits on that feature.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def outcomes(self, rows: RankedRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the distinct pass (1) / fail (0) patterns of its tests and each row's pattern index.

        The patterns have shape (feature, pattern).
        """
        n_tested = self.feature.shape[1]
        bits = np.array(
            [1 << shift for shift in range(n_tested)],
            np.min_scalar_type((1 << n_tested) - 1),
        )[:, None]
        lows, highs = (
            rows.n_at_most(self.feature, bound)[..., None]
            for bound in (self.low, self.high)
        )
        for features, low, high in zip(self.feature, lows, highs):
            ranks = rows.ranks[features]
            passed = ((ranks >= low) & (ranks < high)).astype(bits.dtype)
            pattern_indices, patterns = _factorize_codes(
                np.bitwise_or.reduce(passed * bits), n_tested
            )
            yield (patterns & bits != 0).astype(float), pattern_indices


class LeafBitmasks(NamedTuple):
    """Leaves encoded as bitmasks, with up to 64 leaves of a single tree per word (Lucchese et al., 2015).

    ``allowed[f][k]`` marks the leaves still reachable when a row's value of feature f exceeds k of ``cuts[f]``.
    ``value`` has one entry per word and bit, plus a trailing 0 used when a word has no bits set.
    """

    value: np.ndarray
    cuts: dict[int, np.ndarray]
    allowed: dict[int, np.ndarray]

    def bins(self, rows: np.ndarray) -> dict[int, np.ndarray]:
        """Return each row's bin index (the number of cut points below its value) for every tested feature."""
        return {
            feature: cuts.searchsorted(rows[:, feature]).astype(
                np.min_scalar_type(len(cuts))
            )
            for feature, cuts in self.cuts.items()
        }

    def reachable(self, rows: np.ndarray, masks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per mask, the (word, row) bitmasks of the leaves reachable when testing only its features."""
        bins = self.bins(rows)

        def compute_reachable(mask: np.ndarray) -> np.ndarray:
            words = np.full((len(rows), len(self.value)), ~np.uint64(0))
            for feature, allowed in self.allowed.items():
                if mask[feature]:
                    words &= allowed.take(bins[feature], axis=0)
            return words.T

        return map(compute_reachable, masks)

    def value_left(self, word_index: int, bitmasks: np.ndarray) -> np.ndarray:
        """Return the leaf value at the lowest set bit of each bitmask for the given word."""
        return self.value[word_index].take(
            np.bitwise_count(~bitmasks & (bitmasks - np.uint64(1)))
        )


def _compute_leaf_bounds(
    model: TreeModel, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves under ``roots`` and their (low, high, share) for every feature."""
    nodes, level = model.nodes, roots
    bounds = np.tile([-np.inf, np.inf, 1.0], (len(roots), len(model.features), 1))
    leaves, leaf_bounds = [], []
    while len(level):
        is_leaf = nodes.feature[level] < 0
        leaves.append(level[is_leaf])
        leaf_bounds.append(bounds[is_leaf])
        splits = level[~is_leaf]
        left = bounds[~is_leaf]
        right = bounds[~is_leaf]
        idx = np.arange(len(splits))
        feature = nodes.feature[splits]
        threshold = nodes.threshold[splits]
        right[idx, feature, 0] = np.maximum(right[idx, feature, 0], threshold)
        left[idx, feature, 1] = np.minimum(left[idx, feature, 1], threshold)
        left[idx, feature, 2] *= nodes.cover[nodes.left[splits]] / nodes.cover[splits]
        right[idx, feature, 2] *= nodes.cover[nodes.right[splits]] / nodes.cover[splits]
        level = np.r_[nodes.left[splits], nodes.right[splits]]
        bounds = np.concatenate([left, right])
    return np.concatenate(leaves), np.concatenate(leaf_bounds)


def leaf_paths(model: TreeModel) -> Iterator[Paths]:
    """Yield all leaf paths of a model, in batches small enough for intermediate results to fit in the CPU cache."""
    for roots in chunks(model.roots, TREES_PER_BATCH):
        leaves, bounds = _compute_leaf_bounds(model, roots)
        is_tested = np.isfinite(bounds[..., :2]).any(axis=2)
        n_tested = is_tested.sum(axis=1)
        for length in np.unique(n_tested):
            for batch in chunks(np.flatnonzero(n_tested == length), LEAVES_PER_BUNDLE):
                feature = np.nonzero(is_tested[batch])[1].reshape(len(batch), length)
                low, high, share = np.moveaxis(bounds[batch[:, None], feature], 2, 0)
                yield Paths(model.nodes.value[leaves[batch]], feature, low, high, share)


def _build_bitmasks(values: list[np.ndarray], bounds: list[np.ndarray]) -> LeafBitmasks:
    """Build bitmasks from leaf values and bounds, each given as one array per word."""
    word_offsets = np.cumsum([0, *map(len, values[:-1])])
    bits = np.concatenate(
        [np.uint64(1) << np.arange(len(word), dtype=np.uint64) for word in values]
    )
    lows, highs, _ = np.concatenate(bounds).T
    cuts, allowed = {}, {}
    for feature in np.flatnonzero((np.isfinite(lows) | np.isfinite(highs)).any(axis=1)):
        bin_edges = np.unique(np.r_[lows[feature], highs[feature], np.inf])[:, None]
        cuts[feature] = bin_edges[:-1, 0]
        passed = (bin_edges > lows[feature]) & (bin_edges <= highs[feature])
        allowed[feature] = np.bitwise_or.reduceat(passed * bits, word_offsets, axis=1)
    return LeafBitmasks(
        np.array(
            [np.pad(word, (0, LEAVES_PER_WORD + 1 - len(word))) for word in values]
        ),
        cuts,
        allowed,
    )


def leaf_bitmasks(model: TreeModel) -> Iterator[LeafBitmasks]:
    """Yield all leaf bitmasks of a model, in batches of words. Trees with over 64 leaves span multiple words."""
    for roots in chunks(model.roots, TREES_PER_BATCH):
        leaves, bounds = _compute_leaf_bounds(model, roots)
        trees, values = model.nodes.tree[leaves], model.nodes.value[leaves]
        words = [
            word
            for tree in np.unique(trees)
            for word in chunks(np.flatnonzero(trees == tree), LEAVES_PER_WORD)
        ]
        for batch in chunks(words, WORDS_PER_BUNDLE):
            yield _build_bitmasks(
                [values[word] for word in batch], [bounds[word] for word in batch]
            )
