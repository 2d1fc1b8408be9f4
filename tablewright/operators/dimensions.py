"""Build dimension and entity tables of distinct values with consecutive surrogate keys."""

from pyspark.sql import DataFrame

from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.grouping import first_per_key
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import get_max_id, number_sorted


def build_sorted_dimension(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Return the distinct non-null values, with IDs assigned in sorted order."""
    values_df = drop_null_keys(df.select(value_col), value_col).distinct()
    return number_sorted(values_df, value_col, id_col).select(id_col, value_col)


def extract_entities(
    df: DataFrame, key: str, position_col: str, id_col: str
) -> DataFrame:
    """Return the first row per key, with IDs assigned in first-seen order. Null is treated as a regular key."""
    return number_sorted(
        first_per_key(df, key, position_col), position_col, id_col
    ).drop(position_col)


def build_first_seen_dimension(
    df: DataFrame, value_col: str, position_col: str, id_col: str
) -> DataFrame:
    """Return the distinct non-null values, with IDs assigned in first-seen order."""
    values_df = drop_null_keys(df.select(value_col, position_col), value_col)
    return extract_entities(values_df, value_col, position_col, id_col).select(
        id_col, value_col
    )


def find_new_members(
    dimension_df: DataFrame,
    df: DataFrame,
    value_col: str,
    id_col: str,
    position_col: str | None = None,
) -> DataFrame:
    """Return the non-null values missing from ``dimension_df``, with IDs continuing from its maximum ID.

    IDs are assigned in first-seen order if ``position_col`` is given, otherwise in sorted order.
    """
    non_null_df = drop_null_keys(df, value_col)
    if position_col:
        values_df = first_per_key(
            non_null_df.select(value_col, position_col), value_col, position_col
        )
    else:
        values_df = non_null_df.select(value_col).distinct()
    new_values_df = lookup_join(
        values_df, dimension_df.select(value_col), value_col, "left_anti"
    )
    new_members_df = number_sorted(
        new_values_df,
        position_col or value_col,
        id_col,
        get_max_id(dimension_df, id_col),
    )
    return new_members_df.select(id_col, value_col)


def with_value_ids(
    df: DataFrame, value_col: str, position_col: str, id_col: str
) -> DataFrame:
    """Add an ID for each row's value, in first-seen order. Null also gets an ID: b, null, a, b maps to 1, 2, 3, 1."""
    ids_df = extract_entities(
        df.select(value_col, position_col), value_col, position_col, id_col
    )
    return lookup_join(df, ids_df, value_col, "inner", null_safe=True)
