"""Size-balanced sharding by sample-based range partitioning, using only built-in Spark functions.

Records are ordered by text hash and then by id hash, which randomises the corpus and keeps duplicates adjacent.
Quantiles of a size-weighted sample split the key space into many small ranges. Exact range sizes are then computed,
oversized ranges are resampled and split again, and each shard is assigned consecutive ranges. Only samples and range
statistics are collected to the driver, and their count scales with the number of shards, not records.
"""

import json
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import string_array_literal
from voxtriage.llm.frames import checkpoint_to_storage, temp_column_name
from voxtriage.llm.sampling import hash_to_uniform

RECORD_OVERHEAD = 16
TOLERANCE = 0.02

# Upper limit on n_shards / tolerance. Each unit of this ratio adds about two ranges and eight samples.
MAX_RESOLUTION = 250_000

_SAMPLES_PER_RANGE = 4
_TEXT_DIGITS = 16
_AFTER_ALL_DIGITS = "~"


def _find_range_index(key: Column, boundaries: list[str]) -> Column:
    """Return the index of the last boundary less than or equal to the key, using binary search."""
    bounds = string_array_literal(boundaries)
    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _lookup_range_value(values: dict[int, int], range_idx: Column) -> Column:
    """Look up the value for a range index, returning null if there is none."""
    lookup_table = [values.get(idx) for idx in range(max(values, default=0) + 1)]
    return F.get(
        F.from_json(F.lit(json.dumps(lookup_table)), "array<bigint>"), range_idx
    )


def _is_single_text_range(stats: Row) -> bool:
    return stats.first[:_TEXT_DIGITS] == stats.last[:_TEXT_DIGITS]


def _split_oversized_ranges(
    records: DataFrame, oversized: dict[int, Row], target_bytes: float, attempt: int
) -> set[str]:
    """Return boundaries that split the oversized ranges into parts of about ``target_bytes``.

    Identical texts are kept together where possible.
    """
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    sample = (
        records.where(
            hash_to_uniform("key", F.lit(attempt)) * bytes_per_sample < F.col("size")
        )
        .where(
            _lookup_range_value(dict.fromkeys(oversized, 1), F.col("range")).isNotNull()
        )
        .select("range", "key", "size")
        .distinct()
    )
    # Add one boundary per range regardless of the sample, so every pass makes progress.
    boundaries = {
        (
            stats.last
            if _is_single_text_range(stats)
            else stats.first[:_TEXT_DIGITS] + _AFTER_ALL_DIGITS
        )
        for stats in oversized.values()
    }
    running_bytes = Counter()
    for range_idx, key, size in sorted(sample.collect()):
        weight = max(size, bytes_per_sample)
        running_bytes[range_idx] += weight
        if running_bytes[range_idx] > target_bytes:
            boundaries.add(
                key
                if _is_single_text_range(oversized[range_idx])
                else key[:_TEXT_DIGITS]
            )
            running_bytes[range_idx] = weight
    return boundaries


def _compute_balanced_ranges(
    records: DataFrame, resolution: float
) -> tuple[list[str], list[Row]]:
    """Return boundaries and per-range statistics such that no splittable range exceeds ``1 / resolution`` of the bytes."""
    boundaries, attempt = [""], 0
    while True:
        with_range = records.withColumn(
            "range", _find_range_index(F.col("key"), boundaries)
        )
        totals = with_range.groupBy("range").agg(
            F.sum("size"), F.count("*"), F.max("size"), F.min("key"), F.max("key")
        )
        range_stats = sorted(
            totals.toDF(
                "range", "n_bytes", "n_rows", "largest", "first", "last"
            ).collect()
        )
        max_bytes = sum(stats.n_bytes for stats in range_stats) / resolution
        max_duplicate_bytes = max(
            [max_bytes, *(stats.largest for stats in range_stats)]
        )
        oversized = {
            stats.range: stats
            for stats in range_stats
            if stats.first != stats.last
            and stats.n_bytes
            > (max_duplicate_bytes if _is_single_text_range(stats) else max_bytes)
        }
        if not oversized:
            return boundaries, range_stats
        boundaries = sorted(
            {
                *boundaries,
                *_split_oversized_ranges(with_range, oversized, max_bytes / 2, attempt),
            }
        )
        attempt = attempt + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = TOLERANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row to a size-balanced shard, adding ``size``, ``shard`` and ``slot`` columns.

    ``size`` is the UTF-8 byte length of the text plus ``RECORD_OVERHEAD``. ``shard`` and ``slot`` are 0-based, and slots
    are contiguous within a shard. A shard's size differs from the mean by at most ``tolerance`` times the mean or the
    size of the largest record, whichever is greater. Identical texts share a shard unless their combined size exceeds
    that margin. The result is independent of input order and partitioning.

    Null texts count as zero bytes, and null ids are assigned like any other. Rows with the same id and text are treated
    as one large record and get consecutive slots. Some shards may be empty if records are few or very large. Empty
    input returns no rows. Existing columns with the same names as the added ones are overwritten.
    """
    if n_shards < 1 or not 0 < tolerance <= 1 or n_shards / tolerance > MAX_RESOLUTION:
        raise InvalidInput(
            f"Shards and tolerance must be positive, with a ratio of at most {MAX_RESOLUTION}."
        )
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_OVERHEAD
    sort_key = F.concat(
        *[
            F.lpad(F.hex(F.xxhash64(name)), _TEXT_DIGITS, "0")
            for name in (text_col, id_col)
        ]
    )
    boundaries, range_stats = _compute_balanced_ranges(
        checkpoint_to_storage(docs.select(sort_key.alias("key"), size.alias("size"))),
        n_shards / tolerance,
    )

    total_bytes = sum(stats.n_bytes for stats in range_stats)

    def assign_ranges(n_buckets: int) -> dict[int, int]:
        """Split the total bytes into equal buckets and map each range to the bucket containing its midpoint."""
        end_offsets = accumulate(stats.n_bytes for stats in range_stats)
        return {
            stats.range: (2 * end - stats.n_bytes) * n_buckets // (2 * total_bytes)
            for stats, end in zip(range_stats, end_offsets)
        }

    shard_by_range = assign_ranges(n_shards)
    slot_offsets = {}
    rows_per_shard = Counter()
    for stats in range_stats:
        slot_offsets[stats.range] = rows_per_shard[shard_by_range[stats.range]]
        rows_per_shard[shard_by_range[stats.range]] += stats.n_rows

    key_col = temp_column_name()
    range_col = temp_column_name()
    partition_col = temp_column_name()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_in_range = (
        F.row_number().over(
            Window.partitionBy(partition_col, range_col).orderBy(key_col)
        )
        - 1
    )
    return (
        docs.withColumns({key_col: sort_key, "size": size})
        .withColumn(range_col, _find_range_index(F.col(key_col), boundaries))
        .withColumn(
            partition_col,
            _lookup_range_value(assign_ranges(n_partitions), F.col(range_col)).cast(
                "int"
            ),
        )
        .repartitionById(n_partitions, F.col(partition_col))
        .withColumn(
            "shard", _lookup_range_value(shard_by_range, F.col(range_col)).cast("int")
        )
        .withColumn(
            "slot",
            _lookup_range_value(slot_offsets, F.col(range_col)) + offset_in_range,
        )
        .drop(key_col, range_col, partition_col)
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot.

    The records are already range-partitioned, so they are shuffled only once.
    """
    sorted_docs = assign_shards(docs, n_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
