"""Exact and approximate column profiling across multiple tables.

All columns of a table are profiled in one scan. Results have a row for every column, even if its table is empty.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    least,
    length,
    lit,
    when,
    xxhash64,
)

from tablewright.functions import parsing
from tablewright.functions.text import identifier, tokens, trim_whitespace
from tablewright.operators.cleaning import columns_of_type, trim_strings
from tablewright.operators.frames import inline_table, union_all, union_with_label
from tablewright.operators.grouping import majority_vote
from tablewright.schema import Tables

# A list column has commas in some values, shorter tokens than free text, and fewer digits than dates.
MIN_COMMA_SHARE = 0.1
MAX_TOKEN_LENGTH = 30
MAX_DIGIT_SHARE = 0.05

# 2^16 HyperLogLog registers give a standard error of 0.4%.
_SKETCH_BITS = 16


class _TextCells(NamedTuple):
    """String columns unpivoted to ``(column_no, value)`` rows, with a lookup of their table and column names."""

    values: DataFrame
    names: DataFrame

    def named(self, results_df: DataFrame) -> DataFrame:
        return self.names.join(results_df, "column_no", "left").drop("column_no")


def _unpivot_text_columns(tables: Tables) -> _TextCells:
    names: list[tuple[int, str, str]] = []
    unpivoted_dfs = []
    for table_name, df in tables.items():
        indexed_columns = list(
            enumerate(columns_of_type(df, "string"), start=len(names))
        )
        if indexed_columns:
            stack_args = ", ".join(
                f"{column_no}, {identifier(column)}"
                for column_no, column in indexed_columns
            )
            unpivoted_dfs.append(
                df.selectExpr(
                    f"stack({len(indexed_columns)}, {stack_args}) AS (column_no, value)"
                )
            )
            names += [
                (column_no, table_name, column) for column_no, column in indexed_columns
            ]
    spark = next(iter(tables.values())).sparkSession
    return _TextCells(
        union_all(
            unpivoted_dfs or [inline_table(spark, [], "column_no int, value string")]
        ),
        inline_table(
            spark, names, "column_no int, table_name string, column_name string"
        ),
    )


def profile_text_columns(tables: Tables) -> DataFrame:
    """Profile each string column: null and padded counts, and the cardinality, length and mode of trimmed values."""
    cells = _unpivot_text_columns(tables)
    value_counts_df = (
        cells.values.withColumn("text", trim_whitespace("value"))
        .groupBy("column_no", "text")
        .agg(count("*").alias("copies"), F.expr("count_if(text <> value) AS padded"))
    )
    profiles_df = value_counts_df.groupBy("column_no").agg(
        F.expr("sum(IF(text IS NULL, copies, 0)) AS null_count"),
        F.sum("padded").alias("padded_count"),
        F.expr("sum(IF(text = '', copies, 0)) AS empty_count"),
        count("text").alias("distinct_count"),
        F.max(length("text")).alias("max_length"),
        F.sum(when(parsing.number("text").isNotNull(), col("copies"))).alias(
            "number_count"
        ),
        majority_vote("text", "copies").alias("top_value"),
        F.expr("max(IF(text IS NULL, 0, copies)) AS top_count"),
    )
    return cells.named(profiles_df).fillna(
        0, [name for name in profiles_df.columns if name.endswith("_count")]
    )


def find_list_columns(tables: Tables) -> DataFrame:
    """Detect comma-separated lists, returning token statistics and an ``is_list`` flag for each string column."""
    cells = _unpivot_text_columns(tables)
    # Denormalized tables repeat most values, so aggregating first is cheaper than tokenizing every duplicate.
    value_counts_df = cells.values.groupBy("column_no", "value").agg(
        count("*").alias("copies")
    )
    totals_df = (
        value_counts_df.withColumn("tokens", tokens("value"))
        .groupBy("column_no")
        .agg(
            F.expr(
                "sum(IF(contains(value, ',') OR size(tokens) > 0, copies, 0)) AS filled_count"
            ),
            F.expr("sum(IF(contains(value, ','), copies, 0)) AS with_comma"),
            F.expr("sum(copies * size(tokens)) AS token_count"),
            F.expr("sum(copies * length(array_join(tokens, ''))) AS characters"),
            F.expr("sum(copies * regexp_count(value, '[0-9][^,]*')) AS with_digit"),
        )
    )
    metrics_df = cells.named(totals_df).selectExpr(
        "table_name",
        "column_name",
        "coalesce(filled_count, 0) AS filled_count",
        "try_divide(with_comma, filled_count) AS comma_share",
        "try_divide(characters, token_count) AS mean_token_length",
        "try_divide(with_digit, token_count) AS digit_share",
    )
    is_list = (
        (col("comma_share") >= MIN_COMMA_SHARE)
        & (col("mean_token_length") <= MAX_TOKEN_LENGTH)
        & (col("digit_share") <= MAX_DIGIT_SHARE)
    )
    return metrics_df.withColumn("is_list", coalesce(is_list, lit(False)))


def length_quantiles(tables: Tables, percentiles: Sequence[int]) -> DataFrame:
    """Compute percentiles of trimmed value length, with one row per string column and ``pct``.

    Nulls are ignored, and a column without values yields null. Lengths have low cardinality, so a histogram
    is both exact and smaller than a sketch.
    """
    cells = _unpivot_text_columns(tables)
    non_null_df = cells.values.filter("value IS NOT NULL")
    histogram_df = non_null_df.groupBy(
        "column_no", length(trim_whitespace("value")).alias("length")
    ).count()
    column_window = Window.partitionBy("column_no")
    cumulative_df = histogram_df.withColumns(
        {
            "rank": F.sum("count").over(column_window.orderBy("length")),
            "total": F.sum("count").over(column_window),
        }
    )
    map_entries = ", ".join(
        f"{pct}, min(IF(100 * rank >= {pct} * total, length, NULL))"
        for pct in percentiles
    )
    quantiles_df = cells.named(
        cumulative_df.groupBy("column_no").agg(F.expr(f"map({map_entries}) AS lengths"))
    )
    return quantiles_df.withColumn("pct", explode(lit(list(percentiles)))).selectExpr(
        "table_name", "column_name", "pct", "lengths[pct] AS length_estimate"
    )


def approx_distinct_count(
    *columns: Column | str, where: Column | None = None
) -> Column:
    """Return an aggregate that estimates the number of distinct value combinations, treating null as a value."""
    row_hash = xxhash64(*columns)
    return hll_sketch_estimate(
        hll_sketch_agg(
            row_hash if where is None else when(where, row_hash), _SKETCH_BITS
        )
    )


def estimate_cardinalities(tables: Tables) -> DataFrame:
    """Return the non-null count and approximate distinct count, after trimming, of each string or integer column."""

    def estimate_table(df: DataFrame) -> DataFrame:
        agg_exprs = []
        for name in columns_of_type(df, "string", "int", "bigint"):
            quoted_column = identifier(name)
            non_null_count = count(quoted_column)
            distinct_count = least(
                non_null_count,
                approx_distinct_count(quoted_column, where=isnotnull(quoted_column)),
            )
            agg_exprs += [lit(name), non_null_count, distinct_count]
        totals_df = trim_strings(df).agg(
            *(expr.alias(f"_{index}") for index, expr in enumerate(agg_exprs))
        )
        return totals_df.selectExpr(
            f"stack({len(agg_exprs) // 3}, *) AS (column_name, filled_count, distinct_estimate)"
        )

    return union_with_label(
        {name: estimate_table(df) for name, df in tables.items()}, "table_name"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the non-null string values that occur in at least ``min_support`` of the rows, with their counts.

    A fixed-size Misra-Gries summary finds a superset of them in one pass, and a second pass counts only those
    candidates. Only the candidates are shuffled, regardless of column cardinality.
    """
    summary = df.select(*columns).stat.freqItems(list(columns), min_support / 2).first()
    candidates_df = inline_table(
        df.sparkSession,
        [
            (column, value)
            for column, values in zip(columns, summary)
            for value in values or ()
        ],
        "column_name string, frequent_value string",
    )
    unpivoted_df = df.unpivot([], list(columns), "column_name", "frequent_value")
    counts_df = (
        unpivoted_df.join(broadcast(candidates_df), candidates_df.columns, "left_semi")
        .groupBy(*candidates_df.columns)
        .count()
    )
    return counts_df.filter(
        col("count") >= math.ceil(Fraction(str(min_support)) * df.count())
    )


def profile_candidate_keys(
    key_dfs: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Count rows, distinct keys and null-key rows, and set ``is_key``, for DataFrames of only candidate key columns."""

    def compute_key_stats(keys_df: DataFrame) -> DataFrame:
        has_null = " OR ".join(
            f"{identifier(name)} IS NULL" for name in keys_df.columns
        )
        return (
            keys_df.groupBy(*keys_df.columns)
            .agg(count("*").alias("_rows"))
            .selectExpr(
                "coalesce(sum(_rows), 0) AS row_count",
                "count(*) AS distinct_keys",
                f"coalesce(sum(IF({has_null}, _rows, 0)), 0) AS null_key_rows",
            )
        )

    stats_df = union_with_label(
        {name: compute_key_stats(keys_df) for name, keys_df in key_dfs.items()},
        label_column,
    )
    return stats_df.withColumn(
        "is_key", F.expr("distinct_keys = row_count AND null_key_rows = 0")
    )
