"""Queries that run each corpus operator with production settings on its full table in a data directory."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.llm.decontamination import benchmark_ngrams, mark_contamination
from voxtriage.llm.frames import text_udf
from voxtriage.llm.language import fit_languages, identify_languages
from voxtriage.llm.licenses import scan_licenses
from voxtriage.llm.pieces import Vocabulary, encode_texts
from voxtriage.llm.search import top_k
from voxtriage.llm.sharding import assign_shards
from voxtriage.llm.simhash import group_near_duplicates
from voxtriage.llm.substrings import remove_repeats
from voxtriage.llm.toxicity import fit_toxicity, score_toxicity
from voxtriage.llm.urls import ALLOW, BLOCK, LIST_SCHEMA, classify_urls
from voxtriage.llm.words import ASCII_NON_ALPHANUMERIC, words_of
from voxtriage.runtime import create_local_dataframe

N_SHARDS = 40
QUERY_STRIDE = 100

# Manually curated URL allow/block list for the crawl: (host, path prefix, verdict).
URL_LIST = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _word_digest(text: bytes | None) -> tuple[int, str]:
    words = (text or b"").split()
    return len(words), hashlib.sha256(b" ".join(words)).hexdigest()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return per-document word counts and a hash of the remaining words."""
    word_digest = text_udf("n_words bigint, sha256 string", _word_digest)(
        F.col("text").cast("binary")
    )
    deduped_df = remove_repeats(table(spark, data_dir, "documents")).withColumn(
        "kept", word_digest
    )
    return deduped_df.selectExpr(
        "doc_id",
        "kept.n_words + n_removed as n_words",
        "n_removed",
        "kept.sha256 as kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    automata = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, automata).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    return group_near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic passages. A fifth are held out from training to measure accuracy."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(0, 5))
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~_in_fold(0, 5)))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted", "passages"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded_df = encode_texts(
        table(spark, data_dir, "documents"), Vocabulary.load(), verify=True
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL list, falling back to rules mined from the pages the list covers."""
    classified_df = classify_urls(
        table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_LIST, LIST_SCHEMA),
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and how restrictive they are."""
    scanned_df = scan_licenses(table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, with a checksum for verifying the written shards.

    The ``bytes`` balancing strategy (``law``) makes no guarantees when a shard is added, so ``grown_shard`` is null.
    """
    docs = table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, excluding the vector itself."""
    vectors = table(spark, data_dir, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with benchmark text, and hash the matching benchmark item ids."""
    n_words = F.size(words_of("text", ASCII_NON_ALPHANUMERIC)).cast("long")
    contamination_df = mark_contamination(
        table(spark, data_dir, "documents").withColumn("n_words", n_words),
        benchmark_ngrams(table(spark, data_dir, "benchmark")),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )
