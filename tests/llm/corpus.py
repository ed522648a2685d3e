"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "sk ra lo tv en gr un fj or dt".split(),
    "south": "ma ña lí qu io bi za ce pe ya".split(),
    "east": "ко ша ни ду ре жи ва мо ль ты".split(),
}

# Names of the operators' intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = "doc version words key start stop row found bits range token name col pos a.b".split()


def random_words(n_words: int, seed: object, language: str = "north") -> list[str]:
    rng = random.Random(f"{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(n_words: int, seed: object, language: str = "north") -> str:
    return " ".join(random_words(n_words, seed, language))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns`` as string columns, each filled with its own name.

    Use ``extra_columns`` for columns that an operator is expected to overwrite.
    """
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return with_conflicting_columns(df, *extra_columns)


def collect_and_check_passthrough(df: DataFrame) -> list:
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def has_efficient_native_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        operator in plan
        for operator in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
