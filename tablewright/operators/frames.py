"""Helpers for creating and unioning DataFrames and adding optimizer barriers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tablewright.functions.text import identifier


def as_list(columns: str | Sequence[str]) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def with_optimizer_barrier(df: DataFrame, column: str) -> DataFrame:
    """Prevent the optimizer from inlining an expensive column and the projection that contains it.

    Spark otherwise copies their expressions into every downstream filter and re-evaluates them for each row of a
    later ``explode``. It does neither for a partition-dependent column, so this adds a no-op dependency on the
    partition ID. Column pruning still applies; filters that need predicate pushdown must come before this call.
    """
    return df.withColumn(
        column, expr(f"IF(spark_partition_id() < 0, NULL, {identifier(column)})")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
