"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split across m lists, so each score is the sum of m partial scores.

1. Each task selects the top k entries of each local list. The k-th highest total score among all selected entries is a
   lower bound on the final k-th score and is used as the cutoff.
2. The cutoffs are broadcast. A row can only reach a cutoff if it scores at least cutoff / m in some list, so only
   entries at or above this uniform threshold are needed. The threshold also bounds the row's scores in the other lists.
3. Rows whose upper bound reaches the cutoff are scored in full, and the top k are kept.

Each task holds all lists for its rows, so it scores them locally. Candidates are never shuffled, and each task emits at
most k rows per query per pass, regardless of ties. Queries are broadcast in blocks of bounded size.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.arrays import chunks, to_matrix
from voxtriage.functions.columns import is_finite
from voxtriage.runtime import scratch_folder

SCALE = 1024
N_LISTS = 2
QUERY_BLOCK_BYTES = 32 << 20

_TILE_QUERIES, _TILE_ROWS = 256, 4096
_ENTRY_SCHEMA = "query bigint, vec_id bigint, score bigint, query_id bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

# Valid scores stay within this magnitude, leaving room below for two sentinel values: excluded row and no cutoff.
_MAX_SCORE = 1 << 59
_EXCLUDED = -2 * _MAX_SCORE
_NO_CUTOFF = -_MAX_SCORE


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("x"),
    )
    return vectors.where(F.col("id").isNotNull() & F.forall("x", is_finite))


def _compute_vector_stats(vectors: DataFrame, scale: int) -> tuple[int, int, float]:
    """Return the vector count, the maximum dimension, and an upper bound on the magnitude of a scaled component."""
    max_abs_expr = F.greatest(F.array_max("x"), -F.array_min("x"))
    n_rows, width, max_abs = vectors.agg(
        F.count("*"), F.max(F.size("x")), F.max(max_abs_expr)
    ).first()
    return n_rows, width or 1, (max_abs or 0) * scale + 1


def _quantise_vectors(
    rows: pa.RecordBatch, width: int, scale: int, number_type: type
) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), np.floor(to_matrix(rows["x"], width) * scale).astype(
        number_type
    )


def _select_top_k_per_list(
    lists: np.ndarray, _queries: np.ndarray, _ids: np.ndarray, k: int
) -> tuple:
    """Return the query index, row index and total score of the top k entries in each list.

    ``lists`` holds the partial scores, indexed by list, query and row.
    """
    depth = min(k, lists.shape[2])
    is_top_k = np.zeros(lists.shape[1:], bool)
    for scores in lists:
        np.put_along_axis(
            is_top_k, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    query_idx, row_idx = np.nonzero(is_top_k & (lists[0] != _EXCLUDED))
    return query_idx, row_idx, lists[:, query_idx, row_idx].sum(axis=0)


def _select_by_cutoff(
    lists: np.ndarray, queries: np.ndarray, ids: np.ndarray, cutoffs: Broadcast
) -> tuple:
    """Return the query index, row index and total score of the entries that rank at or above the phase 1 cutoff."""
    cutoff, cutoff_id = cutoffs.value[:, queries]
    threshold = -(-cutoff // N_LISTS)
    query_idx, row_idx = np.nonzero((lists >= threshold[:, None]).any(axis=0))
    may_qualify = (
        np.maximum(lists[:, query_idx, row_idx], threshold[query_idx] - 1).sum(axis=0)
        >= cutoff[query_idx]
    )
    query_idx = query_idx[may_qualify]
    row_idx = row_idx[may_qualify]
    scores = lists[:, query_idx, row_idx].sum(axis=0)
    qualifies = (scores > cutoff[query_idx]) | (scores == cutoff[query_idx]) & (
        ids[row_idx] <= cutoff_id[query_idx]
    )
    return query_idx[qualifies], row_idx[qualifies], scores[qualifies]


def _local_top_k(entries: np.ndarray, k: int) -> np.ndarray:
    """Return the top k entries per query. Each column of ``entries`` is a (query, id, score) triple."""
    entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
    return entries[
        :, np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0]) < k
    ]


def _rank_candidates(
    candidates: DataFrame,
    block: Broadcast,
    quantise: Callable,
    selector: Callable,
    k: int,
) -> DataFrame:
    """Scan the candidates once and return the top k per query among the entries chosen by ``selector``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = block.value
        query_tiles = list(chunks(np.arange(len(query_ids)), _TILE_QUERIES))
        top_entries = [np.empty((3, 0), np.int64) for _ in query_tiles]
        for ids, vectors in (
            quantise(rows) for batch in batches for rows in chunks(batch, _TILE_ROWS)
        ):
            for tile_idx, queries in enumerate(query_tiles):
                subvectors = zip(
                    *(
                        np.array_split(matrix, N_LISTS, axis=1)
                        for matrix in (query_vectors[queries], vectors)
                    )
                )
                lists = np.array(
                    [left @ right.T for left, right in subvectors], np.int64
                )
                lists[(slice(None), *np.nonzero(query_ids[queries, None] == ids))] = (
                    _EXCLUDED
                )
                query_idx, row_idx, scores = selector(lists, queries, ids)
                top_entries[tile_idx] = _local_top_k(
                    np.hstack(
                        [
                            top_entries[tile_idx],
                            [queries[query_idx], ids[row_idx], scores],
                        ]
                    ),
                    k,
                )
        for entries in top_entries:
            yield pa.record_batch(
                [*entries, query_ids[entries[0]]],
                names=["query", "vec_id", "score", "query_id"],
            )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.mapInArrow(scan_partition, _ENTRY_SCHEMA)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )


def _search_block(
    candidates: DataFrame,
    queries: pa.RecordBatch,
    quantise: Callable,
    k: int,
    output_path: str,
) -> None:
    sc = candidates.sparkSession.sparkContext
    block = sc.broadcast(quantise(queries))
    kth_entries = (
        _rank_candidates(
            candidates, block, quantise, partial(_select_top_k_per_list, k=k), k
        )
        .where(F.col("rank") == k)
        .toArrow()
    )
    bounds = np.full((2, len(queries)), _NO_CUTOFF)
    bounds[:, kth_entries["query"].to_numpy()] = (
        kth_entries["score"].to_numpy(),
        kth_entries["vec_id"].to_numpy(),
    )
    cutoffs = sc.broadcast(bounds)
    results = _rank_candidates(
        candidates, block, quantise, partial(_select_by_cutoff, cutoffs=cutoffs), k
    )
    results.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(
        output_path
    )
    block.destroy()
    cutoffs.destroy()


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    block_bytes: int = QUERY_BLOCK_BYTES,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to k top-scoring candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component x is quantised to ``floor(scale * x)``, and the score is the exact integer inner product. Raises
    ``InvalidInput`` if the score could overflow. Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors, including empty
    ones, are zero-padded. Queries are deduplicated, while duplicate candidates are ranked separately. Other columns are
    ignored, and empty input returns no rows.
    """
    if k < 1 or scale < 1 or block_bytes < 1:
        raise InvalidInput("k, the scale and the block size must be positive.")
    spark = candidates.sparkSession
    queries = _filter_valid_vectors(queries, id_col, vector_col).distinct()
    candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    (n_queries, query_width, query_max_abs), (_, width, max_abs) = (
        _compute_vector_stats(queries, scale),
        _compute_vector_stats(candidates, scale),
    )
    if not n_queries:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    width = max(width, query_width)
    if width * max_abs * query_max_abs >= _MAX_SCORE:
        raise InvalidInput(
            "Components are too large for exact 64-bit scores; use a smaller scale."
        )
    # Prefer float64: it multiplies much faster and represents integers exactly up to 2 ** 53.
    number_type = np.float64 if width * max_abs * query_max_abs < 1 << 53 else np.int64
    quantise = partial(
        _quantise_vectors, width=width, scale=scale, number_type=number_type
    )
    padded_vector = F.concat("x", F.array_repeat(F.lit(0.0), width - F.size("x")))

    scratch_dir = scratch_folder(spark, "top-k")
    n_blocks = n_queries * 8 * (width + 1) // block_bytes + 1
    query_blocks = queries.withColumns(
        {"x": padded_vector, "block": F.pmod(F.xxhash64("id", "x"), F.lit(n_blocks))}
    )
    query_blocks.write.partitionBy("block").parquet(f"{scratch_dir}/queries")
    query_blocks = spark.read.parquet(f"{scratch_dir}/queries")
    for block_idx in range(n_blocks):
        for block in (
            query_blocks.where(F.col("block") == block_idx)
            .toArrow()
            .combine_chunks()
            .to_batches()
        ):
            _search_block(
                candidates.withColumn("x", padded_vector),
                block,
                quantise,
                k,
                f"{scratch_dir}/best",
            )
    return spark.read.schema(_RESULT_SCHEMA).parquet(f"{scratch_dir}/best")
