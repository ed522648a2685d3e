"""Read wide tables in narrow batches of columns.

Beyond 100 columns, Spark disables vectorized scans and whole-stage code generation, and planning one
aggregate per column is slow. A wide table is therefore read as a union of scans over disjoint columns, which
read disjoint bytes in a columnar file, and reshaped into narrow blocks that need only one small aggregation.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.functions.columns import finite_or_null_sql, pack_doubles, quoted
from voxtriage.operators.matrix import require_columns

# Leaves room for id and class within the default spark.sql.codegen.maxFields.
COLUMNS_PER_SCAN = 96


def _scan_column_batches(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], batch_size: int
) -> DataFrame:
    scans = [
        df.select(
            *id_cols,
            F.lit(start).alias("start"),
            pack_doubles(columns[start : start + batch_size]).alias("cells"),
        )
        for start in range(0, len(columns), batch_size)
    ]
    return reduce(DataFrame.union, scans)


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, with the raw ``value`` and its column's index in ``columns`` as ``pos``."""
    require_columns(df, [*id_cols, *columns])
    return (
        _scan_column_batches(df, id_cols, columns, COLUMNS_PER_SCAN)
        .selectExpr(*id_cols, "start", "posexplode_outer(cells) as (shift, value)")
        .selectExpr(*id_cols, "start + shift as pos", "value")
    )


def split_column_blocks(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], width: int
) -> DataFrame:
    """Split each row into blocks of ``width`` columns named c0, c1, ..., replacing non-finite values with null.

    ``first_pos`` is the index of a block's first column in ``columns``. The last block is padded with nulls.
    """
    require_columns(df, [*id_cols, *columns])
    if width == len(columns):
        value_exprs = [
            f"{finite_or_null_sql(quoted(name))} as c{i}"
            for i, name in enumerate(columns)
        ]
        return df.selectExpr(*id_cols, "0 as first_pos", *value_exprs)
    return (
        _scan_column_batches(
            df, id_cols, columns, width * max(COLUMNS_PER_SCAN // width, 1)
        )
        .selectExpr("*", f"explode(sequence(0, size(cells) - 1, {width})) as shift")
        .selectExpr(
            *id_cols,
            "start + shift as first_pos",
            *[f"get(cells, shift + {i}) as c{i}" for i in range(width)],
        )
        .selectExpr(
            *id_cols,
            "first_pos",
            *[f"{finite_or_null_sql(f'c{i}')} as c{i}" for i in range(width)],
        )
    )
