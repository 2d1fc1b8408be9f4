"""Split ordered groups into segments small enough to collect safely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import number_sorted
from tablewright.workspace import materialize


def with_segments(
    df: DataFrame, key_column: str, order_column: str, segment_size: int
) -> DataFrame:
    """Add a ``segment`` column: 0 for each key's first ``segment_size`` rows, 1 for the next, and so on.

    ``df`` must contain only ``key_column`` and ``order_column``. Also adds ``is_split``, which is true for keys with
    more than ``segment_size`` rows. Only those keys are sorted, using a distributed sort so that a heavily skewed key
    is never processed by a single task.
    """
    unsplit_columns = {"segment": lit(0).cast("bigint"), "is_split": lit(False)}
    large_keys = materialize(
        df.groupBy(key_column)
        .count()
        .filter(col("count") > segment_size)
        .select(key_column)
    )
    if large_keys.isEmpty():
        return df.withColumns(unsplit_columns)
    numbered = number_sorted(
        lookup_join(df, large_keys, key_column, "left_semi", null_safe=True),
        [key_column, order_column],
        "number",
    )
    key_offsets = materialize(
        numbered.groupBy(key_column).agg(F.min("number").alias("first"))
    )
    segmented = lookup_join(
        numbered, key_offsets, key_column, null_safe=True
    ).selectExpr(
        key_column,
        order_column,
        f"(number - first) div {segment_size} AS segment",
        "true AS is_split",
    )
    return (
        lookup_join(df, large_keys, key_column, "left_anti", null_safe=True)
        .withColumns(unsplit_columns)
        .unionByName(segmented)
    )
