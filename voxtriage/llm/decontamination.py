"""Finding and removing benchmark text in training documents, in built-in functions only.

The benchmark's word n-grams are broadcast as a hash set. Every window of every document is looked up by its 64-bit hash
where the document lies, a hit is verified word for word, and only verified hits are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.functions.columns import evaluate_once
from voxtriage.llm.frames import (
    ROW_KEY,
    row_key,
    checkpoint_to_storage,
    temp_column_name,
    join_on_row_key,
)
from voxtriage.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    ascii_lower,
    merge_spans,
    count_covered_words,
    remove_spans,
    words_of,
)

WINDOW_WORDS = 10

# A larger set is cut into parts of this size, and the documents are scanned once for each.
MAX_BROADCAST_BYTES = 256 << 20

_ENTRY_BYTES, _ITEM_BYTES = 96, 16


def _split_words(text_col: str) -> Column:
    return words_of(ascii_lower(text_col), ASCII_NON_ALPHANUMERIC)


def _hashes(words: Column | str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """One row per run of ``length`` words, with its ``start`` and hash ``key``."""
    return (
        rows.where(F.col("length").between(1, F.size("words")))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .withColumn(
            "key", F.xxhash64(F.slice("hashes", F.col("start") + 1, F.col("length")))
        )
    )


def _ngram_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")


def _tokenize_and_hash(rows: DataFrame, text_col: str, *kept: Column) -> DataFrame:
    with_words = rows.select(
        *kept, evaluate_once(_split_words(text_col)).alias("words")
    )
    return with_words.withColumn("hashes", evaluate_once(_hashes("words")))


def benchmark_ngrams(
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The distinct runs of ``window_words`` words in a benchmark, each with the items that hold it.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A to Z lower-cased. A shorter item
    is one n-gram, and a null or wordless one has none. An item without an id is searched for but never named.
    """
    if window_words < 1:
        raise InvalidInput("A window has at least one word.")
    items = _tokenize_and_hash(benchmark, text_col, F.col(id_col).alias("item"))
    return checkpoint_to_storage(
        _explode_ngrams(
            items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        )
        .groupBy("key", "length", _ngram_text().alias("ngram"))
        .agg(F.collect_set("item").alias("items"))
    )


def _find_contamination(
    docs: DataFrame, ngrams: DataFrame, broadcast_bytes: int, id_col: str, text_col: str
) -> DataFrame:
    """Per contaminated ``ROW_KEY``, the merged ``hit_spans`` and the sorted ``items``."""
    entry_bytes = F.octet_length("ngram") + _ENTRY_BYTES + _ITEM_BYTES * F.size("items")
    n_bytes, lengths = ngrams.agg(F.sum(entry_bytes), F.collect_set("length")).first()
    n_parts = (n_bytes or 0) // broadcast_bytes + 1
    texts = _tokenize_and_hash(docs, text_col, *row_key(id_col, text_col))
    windows = _explode_ngrams(
        texts.withColumn("length", F.explode(F.lit(sorted(lengths)).cast("array<int>")))
    )
    # As an equality this would become a join key, and the text of every window would be built, not only of hits.
    is_verified = F.array_contains(F.array("ngram"), _ngram_text())
    hits = None
    for part_no in range(n_parts):
        part = F.broadcast(
            ngrams.where(F.pmod("key", F.lit(n_parts)) == part_no).drop("length")
        )
        stop = (F.col("start") + F.col("length")).alias("stop")
        found = checkpoint_to_storage(
            windows.join(part, "key")
            .where(is_verified)
            .select(*ROW_KEY, "start", stop, "items")
        )
        hits = found if hits is None else hits.union(found)
    items = hits.select(*ROW_KEY, F.explode_outer("items").alias("item")).groupBy(
        *ROW_KEY
    )
    return checkpoint_to_storage(
        merge_spans(hits.drop("items"))
        .withColumnRenamed("spans", "hit_spans")
        .unionByName(
            items.agg(F.sort_array(F.collect_set("item")).alias("items")),
            allowMissingColumns=True,
        )
        .groupBy(*ROW_KEY)
        .agg(F.max("hit_spans").alias("hit_spans"), F.max("items").alias("items"))
    )


def mark_contamination(
    docs: DataFrame,
    ngrams: DataFrame,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``hit_spans``, the words inside any of the ``benchmark_ngrams``, ``n_hit``, ``items`` and ``contaminated``.

    The whole text is scanned, whatever its length, and overlapping hits count each word once. Null and empty texts are
    clean, as is everything if there are no n-grams. Each row is judged by its own text, also if its id is null or
    repeated. An empty table gives no rows; columns named like the added ones are replaced.
    """
    spans = F.coalesce("hit_spans", F.array())
    added = {
        "hit_spans": spans,
        "items": F.coalesce("items", F.array()),
        "n_hit": count_covered_words(spans),
        "contaminated": F.size(spans) > 0,
    }
    found = _find_contamination(docs, ngrams, broadcast_bytes, id_col, text_col)
    return join_on_row_key(docs, found, id_col, text_col).withColumns(added)


def decontaminate(
    docs: DataFrame,
    ngrams: DataFrame,
    remove: str = "documents",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the ``documents`` that ``mark_contamination`` would mark, or only cut the hit ``spans`` out of them.

    No column is added, and clean rows stay exactly as they are.
    """
    if remove not in ("documents", "spans"):
        raise InvalidInput(
            f"Either 'documents' or 'spans' can be removed, not {remove!r}."
        )
    name = temp_column_name()
    found = _find_contamination(docs, ngrams, broadcast_bytes, id_col, text_col).select(
        *ROW_KEY, F.col("hit_spans").alias(name)
    )
    marked = join_on_row_key(docs, found, id_col, text_col)
    if remove == "documents":
        return marked.where(F.col(name).isNull()).drop(name)
    return marked.withColumn(
        text_col, remove_spans(F.col(text_col), F.col(name), ASCII_NON_ALPHANUMERIC)
    ).drop(name)
