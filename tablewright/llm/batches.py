"""Apply Python functions to a DataFrame in size-bounded Arrow batches, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 256


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(column).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df, "_fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: tmp_df[tmp_col][name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def python_values(column: pa.Array) -> list:
    """Like ``to_pylist``, but returns structs as tuples and is several times faster because it converts via NumPy."""
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_struct(column.type):
        return list(zip(*map(python_values, column.flatten())))
    if pa.types.is_list(column.type):
        values = python_values(column.flatten())
        offsets = lengths_to_offsets(column.value_lengths().to_numpy())
        return [values[start:end] for start, end in pairwise(offsets.tolist())]
    return column.to_numpy(zero_copy_only=False).tolist()


def _slice_batch(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    """Slice a batch by the size of its first field, so that memory usage does not depend on Spark's batch size."""
    values = batch.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(
        length_func(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )[:-1]
    slice_starts = np.flatnonzero(np.diff(row_offsets // _SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch[start:end]


def with_batch_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    ``func`` takes one Arrow array per input and returns one array or list per new column. Batches are sliced to
    about 2 MB of the first input.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def to_arrow(values: Sequence, field: pa.Field) -> pa.Array:
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _slice_batch(batch):
                yield pa.StructArray.from_arrays(
                    list(map(to_arrow, func(*chunk.flatten()), fields)), fields=fields
                )

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and evaluate it twice.
    batch_udf = arrow_udf(process_batches, spark_type).asNondeterministic()
    return with_struct_fields(
        df,
        batch_udf(
            F.struct(
                *(column.alias(f"_{index}") for index, column in enumerate(inputs))
            )
        ),
    )


def with_rowwise_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Like ``with_batch_columns``, but ``func`` takes one row's values and returns a tuple."""

    def apply_rowwise(*columns: pa.Array) -> list[tuple]:
        return list(zip(*map(func, *(column.to_pylist() for column in columns))))

    return with_batch_columns(df, apply_rowwise, schema, *inputs)
