import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import with_conflicting_columns
from voxtriage.errors import InvalidInput
from voxtriage.llm import queries, queries_sql, search
from voxtriage.llm.search import top_k


def _make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    return with_conflicting_columns(df, "id", "x", "score", "rank", "block")


def _brute_force_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    def quantize_valid(vectors: list[tuple]) -> list[tuple]:
        valid = [
            (i, x)
            for i, x in vectors
            if None not in (i, x) and None not in x and all(map(math.isfinite, x))
        ]
        return [
            (i, tuple(math.floor(1024 * component) for component in x))
            for i, x in valid
        ]

    neighbors = []
    for query_id, query in set(quantize_valid(query_rows)):
        costs = [
            (-sum(a * b for a, b in zip(query, x)), vec_id)
            for vec_id, x in quantize_valid(rows)
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        ]
    return sorted(neighbors)


def _assert_equals_brute_force(spark, query_rows, rows, k, **options) -> None:
    result_df = top_k(
        _make_vectors_df(spark, query_rows), _make_vectors_df(spark, rows), k, **options
    )
    assert sorted(result_df.collect()) == _brute_force_top_k(query_rows, rows, k)


def test_ties_and_dense_clusters_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(search, "_TILE_ROWS", 64)
    monkeypatch.setattr(search, "_TILE_QUERIES", 16)
    rng = np.random.default_rng(0)
    centroid = rng.normal(size=7)
    vectors = [
        *rng.normal(size=(200, 7)),
        *[centroid] * 300,
        *(centroid + rng.normal(size=(200, 7)) / 500),
        *(rng.integers(-1, 2, size=(200, 7)) / 1024),
        *np.zeros((10, 7)),
    ]
    rows = [
        (int(vec_id), vector.tolist())
        for vec_id, vector in zip(rng.permutation(len(vectors)) - 50, vectors)
    ]
    _assert_equals_brute_force(spark, rows[::9], rows, 10, block_bytes=4000)


@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_rows(spark, k):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]
    vectors = [[1.0, -0.0004], [-1.0, 2.0], *invalid_vectors, [], [0.5], [1.0] * 300]
    rows = [*enumerate(vectors), (None, [9.0, 9.0]), *[(20, [-3.0, -3.0])] * 2]
    _assert_equals_brute_force(spark, rows, rows, k)


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    rows = [(vec_id, [300_000 + vec_id / 1024]) for vec_id in range(1, 8)]
    _assert_equals_brute_force(spark, rows, rows, 3)
    with pytest.raises(InvalidInput, match="too large"):
        top_k(*[_make_vectors_df(spark, [(1, [1e30])])] * 2)


def test_handles_empty_input(spark):
    vectors_df = _make_vectors_df(spark, [(1, [1.0])])
    empty_df = _make_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )


def test_query_matches_reference_sql(spark, large_dir):
    expected = run_sql(queries_sql.NEAREST_VECTORS, large_dir)
    assert_same_rows(queries.nearest_vectors(spark, large_dir).toArrow(), expected)
