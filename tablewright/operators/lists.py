"""Normalize list columns into rows, dimensions and bridge tables (first normal form), and aggregate them back.

A list column is either a comma-separated string or an array of tokens, as returned by ``tokens``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    concat,
    explode,
    expr,
    posexplode,
    size,
)
from pyspark.sql.types import ArrayType

from tablewright.functions.text import identifier, tokens
from tablewright.operators.dimensions import build_sorted_dimension
from tablewright.operators.joins import lookup_join


def _token_array(df: DataFrame, *columns: str) -> Column:
    return (
        concat(*columns)
        if isinstance(df.schema[columns[0]].dataType, ArrayType)
        else tokens(*columns)
    )


def explode_list(
    df: DataFrame, column: str, keep_columns: Sequence[str], token_column: str = "token"
) -> DataFrame:
    """Explode a list column into one row per token, with ``keep_columns`` and a 1-based ``token_no``.

    Positions are assigned after dropping empty tokens and before deduplication: ``A,,B,A`` gives A 1, B 2, A 3.
    """
    exploded_df = df.select(
        *keep_columns,
        posexplode(_token_array(df, column)).alias("token_no", token_column),
    )
    return exploded_df.withColumn("token_no", expr("token_no + 1"))


def explode_all_tokens(
    df: DataFrame, columns: Sequence[str], token_column: str
) -> DataFrame:
    """Explode all the given list columns into one row per token."""
    return df.select(explode(_token_array(df, *columns)).alias(token_column))


def build_list_dimension(
    df: DataFrame, columns: Sequence[str], token_column: str, id_column: str
) -> DataFrame:
    """Build a dimension of distinct tokens, with ids assigned in sorted order and shared by all list columns."""
    return build_sorted_dimension(
        explode_all_tokens(df, columns, token_column), token_column, id_column
    )


def build_bridge(
    df: DataFrame,
    parent_id: str,
    column: str,
    position: str,
    dimension_df: DataFrame,
    has_duplicate_parent: Column | None = None,
) -> DataFrame:
    """Build a bridge table of distinct (parent id, member id) pairs with the ``token_no`` of their first occurrence.

    Args:
        position: column that orders rows with the same parent.
        dimension_df: has the columns (id, token). Tokens missing from it are dropped.
        has_duplicate_parent: if known, whether another row has the same parent. Rows with a unique parent then
            skip deduplication, unless their own list contains duplicate tokens.
    """
    member_id, token_column = dimension_df.columns

    def explode_tokens(lists_df: DataFrame) -> DataFrame:
        return explode_list(lists_df, column, [parent_id, position], token_column)

    def get_first_occurrences(lists_df: DataFrame) -> DataFrame:
        first_token_no = expr(
            f"min(struct({identifier(position)}, token_no)).token_no AS token_no"
        )
        return (
            explode_tokens(lists_df)
            .groupBy(parent_id, token_column)
            .agg(first_token_no)
        )

    if has_duplicate_parent is None:
        deduplicated_df = get_first_occurrences(df)
    else:
        token_array = _token_array(df, column)
        needs_dedup = has_duplicate_parent | (
            size(array_distinct(token_array)) < size(token_array)
        )
        deduplicated_df = get_first_occurrences(df.filter(needs_dedup)).unionByName(
            explode_tokens(df.filter(~needs_dedup)).drop(position)
        )
    joined_df = lookup_join(
        deduplicated_df,
        dimension_df,
        token_column,
        "inner",
        sample_from=explode_tokens(df),
    )
    return joined_df.select(parent_id, member_id, "token_no")


def join_sorted_distinct(column: str) -> Column:
    """Aggregate the distinct values into a sorted string delimited by ``, ``, or null if there are none.

    The aggregation buffer is no larger than the resulting value.
    """
    quoted_column = identifier(column)
    return expr(
        f"IF(count({quoted_column}) > 0, array_join(sort_array(collect_set({quoted_column})), ', '), NULL)"
    )
