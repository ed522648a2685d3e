import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    make_documents_df,
    has_efficient_native_plan,
    random_text,
    collect_and_check_passthrough,
)
from voxtriage.errors import InvalidInput
from voxtriage.llm import queries
from voxtriage.llm.sharding import TOLERANCE, assign_shards, write_shards


def _assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    mean_size = sum(row.size for row in rows) / n_shards
    max_deviation = max(TOLERANCE * mean_size, *(row.size for row in rows))
    assert {row.shard for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max_deviation
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_splits_hot_key_across_shards_and_colocates_small_groups(spark):
    rng = random.Random(0)
    hot_text = random_text(12, "hot")
    texts = [hot_text] * 4000 + [
        random_text(rng.randint(4, 20), group) for group in range(4000)
    ] * 2
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    actual = assign_shards(docs, 7).collect()
    _assert_balanced_and_contiguous(actual, 7)
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[row.text].add(row.shard)
    assert len(shards_by_text.pop(hot_text)) >= 3 and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert sorted(assign_shards(docs.repartition(5), 7).collect()) == sorted(actual)


@pytest.mark.parametrize("n_shards", [1, 40])
def test_edge_case_rows(spark, n_shards):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, None),
        *[(3, "twice")] * 2,
        (3, "other"),
        (4, "x" * 3_000_000),
    ]
    sharded_df = assign_shards(
        make_documents_df(spark, rows, "size", "shard", "slot"), n_shards
    )
    actual = collect_and_check_passthrough(sharded_df)
    assert has_efficient_native_plan(sharded_df) and Counter(
        (row.doc_id, row.text) for row in actual
    ) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in actual)
    _assert_balanced_and_contiguous(actual, n_shards)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('x', int(id)) as text")
    write_shards(docs, str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")))
        for shard in range(3)
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sorted(
        doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()
    ) == list(range(500))


def test_single_shuffle_produces_sorted_balanced_partitions(spark, capsys):
    sharded_df = assign_shards(
        spark.range(4000).selectExpr("id as doc_id", "string(id) as text"), 3
    )
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    actual = sharded_df.selectExpr(
        "shard", "slot", "spark_partition_id() as task"
    ).collect()
    assert (
        actual == sorted(actual)
        and max(Counter(row.task for row in actual).values()) < 550
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    with pytest.raises(InvalidInput):
        assign_shards(make_documents_df(spark, []), 0)


def test_query_assigns_every_document_to_a_shard(spark, large_dir):
    actual = queries.balanced_shards(spark, large_dir).collect()
    texts = (
        queries.table(spark, large_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    _assert_balanced_and_contiguous(actual, queries.N_SHARDS)
