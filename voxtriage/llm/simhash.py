"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees (Burkhard and Keller, 1973).

Fingerprints are first deduplicated, then sharded so that any two within the Hamming radius share at least one shard.
Each shard is indexed with a BK-tree, and each fingerprint probes only the trees of its own shards. The cost therefore
grows linearly rather than quadratically with the number of fingerprints.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.llm.components import connected_components, contract_local_components
from voxtriage.llm.frames import (
    ROW_KEY,
    row_key,
    checkpoint_to_storage,
    text_udf,
    temp_column_name,
    text_version_hash,
    join_on_row_key,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

TREE_SIZE = 1024

# Broadcast the trees if their total size is within this limit; otherwise use a sort-merge join.
MAX_BROADCAST_BYTES = 4 << 20

_BITS = 64
_NODE_BYTES = 13
_MAX_SUPPORTED_RADIUS = 10

# Searching a tree costs far more than building it, so each tree's probes are split into this many batches.
_PROBE_BATCHES = 4


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def build_tree(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree over distinct fingerprints, rooted at the first one.

    Returns each node's parent index and its Hamming distance to that parent.
    """
    parents = np.zeros(len(nodes), np.int32)
    edges = np.zeros(len(nodes), np.int8)
    pending = np.arange(1, len(nodes))
    while len(pending):
        edges[pending] = _hamming_distance(nodes[pending], nodes[parents[pending]])
        edge_keys = parents[pending] * (_BITS + 1) + edges[pending]
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child_idx = pending[first_idx][inverse_idx]
        pending, child_idx = (
            pending[child_idx != pending],
            child_idx[child_idx != pending],
        )
        parents[pending] = child_idx
    return parents, edges


def search_tree(
    probes: np.ndarray,
    nodes: np.ndarray,
    parents: np.ndarray,
    edges: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return all (probe, node) pairs within the Hamming radius as a two-row array.

    By the triangle inequality, a child's subtree can only contain a match if its edge distance is within the radius of
    the probe's distance to the parent.
    """
    children = np.zeros((len(nodes), _BITS + 1 + 2 * radius), np.int32)
    children[parents[1:], edges[1:] + radius] = np.arange(1, len(nodes))
    node_idx = np.zeros(len(probes), np.int32)
    matches = []
    while len(probes):
        distance = _hamming_distance(probes, nodes[node_idx])
        matches.append(
            [probes[distance <= radius], nodes[node_idx[distance <= radius]]]
        )
        candidates = children[
            node_idx[:, None], distance[:, None] + np.arange(2 * radius + 1)
        ]
        probe_idx, edge_idx = np.nonzero(candidates)
        probes = probes[probe_idx]
        node_idx = candidates[probe_idx, edge_idx]
    return np.hstack(matches)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into ``radius + 1`` bands and return the mask extended by each band.

    Any two fingerprints within the radius match exactly on at least one band.
    """
    unmasked_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        mask | sum(1 << bit for bit in unmasked_bits[band :: radius + 1])
        for band in range(radius + 1)
    ]


def _assign_buckets(fingerprints: DataFrame, radius: int, capacity: int) -> DataFrame:
    """Return ``bucket`` and ``bits`` such that near-duplicates share a bucket and no bucket exceeds ``capacity``.

    A bucket holds the fingerprints that are equal under a mask. Oversized buckets are split again on the remaining bits.
    """
    pending, masks, assigned = fingerprints.withColumn("mask_no", F.lit(0)), [0], None
    while True:
        masks = [refined for mask in masks for refined in _refine_mask(mask, radius)]
        mask = F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("mask_no")]
        mask_offset = F.col("mask_no") * (radius + 1)
        members = pending.select(
            "bits",
            F.explode(F.sequence(mask_offset, mask_offset + radius)).alias("mask_no"),
        )
        members = members.withColumn(
            "bucket", F.xxhash64(mask, F.col("bits").bitwiseAND(mask))
        )
        oversized = checkpoint_to_storage(
            members.groupBy("bucket").count().where(F.col("count") > capacity)
        )
        if oversized.isEmpty():
            return (
                members if assigned is None else assigned.unionByName(members)
            ).drop("mask_no")
        members = checkpoint_to_storage(members.join(oversized, "bucket", "left"))
        pending = members.where(F.col("count").isNotNull())
        within_capacity = members.where(F.col("count").isNull()).drop("count")
        assigned = (
            within_capacity
            if assigned is None
            else assigned.unionByName(within_capacity)
        )


def _build_trees(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        parents, edges = zip(
            *(build_tree(nodes.values.to_numpy()) for nodes in batch["nodes"])
        )
        yield batch.append_column("parents", pa.array(parents)).append_column(
            "edges", pa.array(edges)
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(high, low)`` edges between the distinct fingerprints in ``bits``.

    The edges form the same connected components as the full set of pairs within the radius.
    """
    members = _assign_buckets(fingerprints, radius, max(tree_size, 1 << radius))
    n_members = members.count()
    members = members.withColumn(
        "shard", F.pmod("bucket", F.lit(n_members // tree_size + 1))
    )
    trees = (
        members.groupBy("shard")
        .agg(F.sort_array(F.collect_set("bits")).alias("nodes"))
        .mapInArrow(
            _build_trees,
            "shard bigint, nodes array<bigint>, parents array<int>, edges array<tinyint>",
        )
    )
    batch_idx = F.pmod(F.xxhash64("bits"), F.lit(_PROBE_BATCHES))
    probes = members.groupBy("shard", batch_idx).agg(
        F.collect_set("bits").alias("probes")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                pairs = search_tree(*(cell.values.to_numpy() for cell in row), radius)
                yield pa.record_batch(
                    list(contract_local_components(*pairs)), names=["high", "low"]
                )

    return (
        probes.join(
            trees.hint(
                "broadcast" if n_members * _NODE_BYTES <= broadcast_bytes else "merge"
            ),
            "shard",
        )
        .select("probes", "nodes", "parents", "edges")
        .mapInArrow(search_partition, "high bigint, low bigint")
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the fingerprint (``bits``) and row ``count`` for each ``ROW_KEY``."""
    if shingle_words < 1:
        raise InvalidInput("A shingle has at least one word.")
    fingerprint = text_udf("bigint", lambda text: _fingerprint(text, shingle_words))(
        F.col(text_col).cast("binary")
    )
    return checkpoint_to_storage(
        docs.select(*row_key(id_col, text_col), fingerprint.alias("bits"))
        .groupBy(*ROW_KEY, "bits")
        .count()
    )


def _with_group_representative(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``first``, the smallest row key in each row's connected component, with null ids ordered last."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_RADIUS:
        raise InvalidInput(
            f"The distance must be from 0 to {_MAX_SUPPORTED_RADIUS} bits."
        )
    min_key = F.min(F.struct(F.col("doc").isNull().alias("lacks_id"), *ROW_KEY))
    vertices = checkpoint_to_storage(
        fingerprints.groupBy("bits").agg(min_key.alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(vertices.select("bits"), max_distance)
    ).toDF("bits", "root")
    components = checkpoint_to_storage(
        vertices.join(roots, "bits", "left").withColumn(
            "root", F.coalesce("root", "bits")
        )
    )
    representatives = checkpoint_to_storage(
        components.groupBy("root").agg(F.min("first").alias("first"))
    )
    return fingerprints.join(
        components.drop("first").join(representatives, "root"), "bits"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id in the row's connected component).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Fingerprints are computed from
    the XXH64 hashes of all word shingles in the text, after ASCII lowercasing. A bit is set if it is set in more than
    half of the hashes, so ties give 0. A text shorter than the shingle size is treated as one shingle. Null and empty
    texts have fingerprint 0 and are matched like any other.

    Each row is fingerprinted from its own text, so duplicate rows get the same result. Rows with a null id are also
    matched, and a component with only null ids has a null ``component_id``. Empty input returns no rows. Existing
    columns with the same names as the added ones are overwritten.
    """
    components = _with_group_representative(
        _compute_fingerprints(docs, shingle_words, id_col, text_col), max_distance
    ).select(
        *ROW_KEY,
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.doc").alias("component_id"),
    )
    return join_on_row_key(docs, components, id_col, text_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, choosing the smallest id (nulls last)."""
    marker_col = temp_column_name()
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    is_representative = F.col("doc").eqNullSafe(F.col("first.doc")) & (
        F.col("version") == F.col("first.version")
    )
    duplicates = checkpoint_to_storage(
        _with_group_representative(fingerprints, max_distance)
        .where(~is_representative)
        .select(*ROW_KEY, F.lit(1).alias(marker_col))
    )
    deduplicated = join_on_row_key(docs, duplicates, id_col, text_col).where(
        F.col(marker_col).isNull()
    )
    # Avoid another shuffle of the texts unless the input contains duplicate rows.
    if not fingerprints.where(F.col("count") > 1).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(id_col, text_version_hash(id_col, text_col)).orderBy(
                marker_col
            )
        )
        deduplicated = deduplicated.withColumn(marker_col, row_number).where(
            F.col(marker_col) == 1
        )
    return deduplicated.drop(marker_col)
