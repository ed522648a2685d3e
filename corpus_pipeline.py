"""From raw documents to token ids: language filter, near-duplicate and substring removal, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
data directory. Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtriage.functions.columns import evaluate_once
from voxtriage.llm.decontamination import benchmark_ngrams, decontaminate
from voxtriage.llm.language import UNDETERMINED, fit_languages, identify_languages
from voxtriage.llm.pieces import Vocabulary, encode_texts
from voxtriage.llm.queries import table
from voxtriage.llm.simhash import drop_near_duplicates
from voxtriage.llm.substrings import remove_repeats
from voxtriage.runtime import session_builder, materialize_as_parquet

# Low enough to keep short texts that match several trained languages, but well above the score of an unseen language.
MIN_LANGUAGE_SCORE = 0.2


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the full row into a struct so that operators can't overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labelled documents.

    The filter uses the predicted language, not the document's own ``lang``, which may be null. If no document is
    labelled, the result is empty.
    """
    identified_df = identify_languages(_pack_rows(docs), fit_languages(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.where(is_known).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group.

    Texts with no words form a single group.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, update ``n_chars``, and drop documents left with no words.

    Rows with nothing removed pass through unchanged, even if their text or id is null.
    """
    has_removals = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(has_removals, n_chars).otherwise(F.col("row.n_chars"))
        )
    deduped_df = remove_repeats(_pack_rows(docs)).withColumn(
        "text", evaluate_once(F.col("text"))
    )
    return (
        deduped_df.where(~has_removals | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares an n-gram with the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontaminate(docs, benchmark_ngrams(table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, both of which are null for a null text."""
    return encode_texts(docs, Vocabulary.load()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args(argv)
    run(
        session_builder().appName("corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
