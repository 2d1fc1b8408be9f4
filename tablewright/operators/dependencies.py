"""Validation and discovery of functional and inclusion dependencies. All counts are exact."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from tablewright.functions.text import identifier, string_literal
from tablewright.operators.cleaning import columns_of_type, drop_null_keys
from tablewright.operators.dependency_search import Dependency, measure_dependencies
from tablewright.operators.frames import as_list, inline_table, union_all
from tablewright.schema import Tables
from tablewright.workspace import materialize


def find_dependency_violations(
    df: DataFrame, determinant: str | Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Return the non-null determinant values that map to multiple ``variants`` of the dependents.

    The determinant may be one or more columns, and a null dependent counts as a distinct value. ``minority_rows`` is
    the number of the value's ``row_count`` rows that differ from its most frequent variant.
    """
    key = as_list(determinant)
    variant_counts = (
        drop_null_keys(df, key)
        .groupBy(*key, *dependents)
        .agg(count("*").alias("_rows"))
    )
    key_stats = variant_counts.groupBy(*key).agg(
        count("*").alias("variants"),
        F.sum("_rows").alias("row_count"),
        expr("sum(_rows) - max(_rows) AS minority_rows"),
    )
    return key_stats.filter("variants > 1")


def measure_dependency_strengths(
    df: DataFrame, dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Measure how closely each (determinant, dependent) column pair satisfies a functional dependency.

    Over the ``row_count`` rows with a non-null determinant, ``key_count`` is the determinant's distinct count and
    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold. Values are compared by
    fingerprint, and pairs with a column in common share a shuffle; see ``tablewright.operators.dependency_search``.
    """
    candidates = {
        (key, dependent): Dependency(frozenset([key]), dependent)
        for key, dependent in dependencies
    }
    projected_df = df.select(
        *(
            identifier(name)
            for name in df.columns
            if any(name in pair for pair in candidates)
        )
    )
    strengths = measure_dependencies(
        materialize(projected_df), candidates.values(), null_keys=False
    )
    return inline_table(
        df.sparkSession,
        [(*pair, *strengths[candidate]) for pair, candidate in candidates.items()],
        "determinant string, dependent string, row_count bigint, key_count bigint, violating_rows bigint",
    )


def _count_membership_patterns(
    tables: Tables, columns: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Count distinct values by ``holders``, the columns that contain the value, and ``repeaters``, those that
    contain it in multiple rows. Columns are given as (table, type, name) and identified by index in the result.
    """
    unpivoted_dfs = []
    for (table, dtype), group in groupby(enumerate(columns), lambda item: item[1][:2]):
        stack_args = [
            f"{index}, string({identifier(name)})" for index, (*_, name) in group
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
        )
        row_id = identifier(tables[table].columns[0])
        unpivoted_dfs.append(
            tables[table].selectExpr(
                f"{row_id} AS _row", f"'{dtype}' AS type", stack_expr
            )
        )

    # Encode column sets as bitsets of 64-bit words to keep the per-value aggregation fixed-width.
    def encode_bitset(condition: str) -> str:
        words = (
            f"bit_or(IF({condition} AND column_no DIV 64 = {word}, shiftleft(1L, column_no % 64), 0))"
            for word in range(len(columns) // 64 + 1)
        )
        return f"array({', '.join(words)})"

    def decode_bitset(bitset: str) -> str:
        return f"filter(sequence(0, {len(columns) - 1}), _n -> bit_get({bitset}[_n DIV 64], _n % 64) = 1) AS {bitset}"

    return (
        union_all(unpivoted_dfs)
        .filter("value IS NOT NULL")
        .groupBy("type", "value", "column_no")
        .agg(expr("min(_row) <> max(_row) AS repeats"))
        .groupBy("type", "value")
        .agg(
            expr(f"{encode_bitset('true')} AS holders"),
            expr(f"{encode_bitset('repeats')} AS repeaters"),
        )
        .groupBy("holders", "repeaters")
        .count()
        .selectExpr(decode_bitset("holders"), decode_bitset("repeaters"), "count")
    )


def measure_column_overlaps(
    tables: Tables, types: Sequence[str] = ("bigint", "string")
) -> DataFrame:
    """Measure the overlap in distinct values for each ordered pair of same-typed columns in different tables.

    Each table's first column must uniquely identify its rows, apart from exact duplicates. No joins are needed:
    each value is grouped once to find the columns that contain it, and values found in the same set of columns
    are counted together, so only column names are ever paired.
    """
    columns = [
        (table, dtype, name)
        for table, df in tables.items()
        for dtype in types
        for name in columns_of_type(df, dtype)
    ]
    table_names = (
        f"array({', '.join(string_literal(table) for table, _, _ in columns)})"
    )
    qualified_names = f"array({', '.join(string_literal(f'{table}.{name}') for table, _, name in columns)})"
    overlaps_df = (
        _count_membership_patterns(tables, columns)
        .withColumn("child", explode("holders"))
        .withColumn("parent", explode("holders"))
        .groupBy("child", "parent")
        .agg(
            F.sum("count").alias("shared_values"),
            expr("max(array_contains(repeaters, parent)) AS repeats"),
        )
    )
    # A column's largest overlap is with itself, so the window maximum equals its distinct count.
    return (
        overlaps_df.selectExpr(
            "*",
            "max(shared_values) OVER (PARTITION BY child) AS child_values",
            "max(shared_values) OVER (PARTITION BY parent) AS parent_values",
            "NOT max(repeats) OVER (PARTITION BY parent) AS parent_unique",
        )
        .filter(f"{table_names}[child] <> {table_names}[parent]")
        .selectExpr(
            f"{qualified_names}[child] AS child_column",
            f"{qualified_names}[parent] AS parent_column",
            "child_values",
            "parent_values",
            "shared_values",
            "shared_values / child_values AS containment",
            "parent_unique",
        )
    )
