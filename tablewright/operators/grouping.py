"""Select one row or one value per key.

These are plain aggregations with fixed-size state. Each task partially aggregates its rows before the
shuffle, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tablewright.functions.text import identifier
from tablewright.operators.frames import as_list


def _pick_per_key(
    df: DataFrame, key_cols: list[str], order_cols: list[str], agg_func: str
) -> DataFrame:
    value_cols = [identifier(name) for name in df.columns if name not in key_cols]
    grouped = df.groupBy(*key_cols)
    if len(order_cols) == 1:
        # Aggregating each column separately lets Spark use hash aggregation when all columns are fixed-width.
        return grouped.agg(
            *(
                expr(f"{agg_func}({name}, {identifier(order_cols[0])}) AS {name}")
                for name in value_cols
            )
        )
    row_expr = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(map(identifier, order_cols))})) AS _row"
    )
    return grouped.agg(row_expr).select(*key_cols, "_row.*")


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Return the first row per key, including its nulls. Rows that tie on ``order_by`` must be exact duplicates."""
    return _pick_per_key(df, as_list(key), as_list(order_by), "min_by")


def last_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Return the last row per key, including its nulls. Rows that tie on ``order_by`` must be exact duplicates."""
    return _pick_per_key(df, as_list(key), as_list(order_by), "max_by")


def majority_vote(value_col: str, count_col: str) -> Column:
    """Aggregate one row per value into the non-null value with the highest count. Ties go to the smallest value."""
    value_col = identifier(value_col)
    count_col = identifier(count_col)
    return expr(
        f"min_by({value_col}, struct(-{count_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL AND {count_col} > 0)"
    )


def mode_per_key(df: DataFrame, key: str | Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, or null if there is none. Ties go to the smallest value.

    Avoids Spark's ``mode``, which holds all distinct values of a key in one task's memory.
    """
    counts_df = df.groupBy(*as_list(key), value_col).agg(count("*").alias("_votes"))
    return counts_df.groupBy(*as_list(key)).agg(
        majority_vote(value_col, "_votes").alias(value_col)
    )


def distinct_with_counts(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, adding ``first_<position_col>`` and a ``copies`` count."""
    value_cols = [name for name in df.columns if name != position_col]
    first_position_col = f"first_{position_col}"
    counts_df = df.groupBy(*value_cols).agg(
        F.min(position_col).alias(first_position_col), count("*").alias("copies")
    )
    return counts_df.select(first_position_col, *value_cols, "copies")


def top_n_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(key)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
