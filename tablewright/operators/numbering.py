"""Gapless sequential ids starting at 1, without an unpartitioned window.

Each method splits the ordered rows into chunks of bounded size, counts the rows per chunk, and adds the
row count of all preceding chunks to each row's index within its chunk. They differ in how chunks are defined:

* ``with_row_number``: ranges of a unique integer column. One shuffle; the result is not materialized.
* ``number_sorted``: range partitions on any columns. The result is materialized.
* ``with_file_row_number``: the splits of a file scan. No shuffle; the result is materialized.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regexp_replace,
    row_number,
    shiftright,
)

from tablewright.errors import InputError
from tablewright.operators.frames import as_list
from tablewright.workspace import estimate_size_bytes, materialize

SLICE_COLUMN = "_slice"

_BLOCK_BITS = 16
_MAX_INLINE_BLOCKS = 256
_CHEAP_RESCAN_BYTES = 1 << 30
# monotonically_increasing_id() stores the row index within the partition in its low 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1}"


def _offsets(sizes: Iterable[int]) -> list[int]:
    return list(accumulate(sizes, initial=0))


def _with_block_offset(rows: DataFrame, position: str, weight: str = "1") -> DataFrame:
    """Add ``_block``, a range of 65,536 positions, and ``_offset``, the total weight of all preceding blocks.

    With few blocks, offsets are computed on the driver. Otherwise the block sizes form another table with
    unique integer positions, which is summed recursively; 64-bit positions need at most four levels.
    """
    blocked_df = rows.withColumn(
        "_block", shiftright(col(position).cast("bigint"), _BLOCK_BITS)
    )
    sizes_df = blocked_df.groupBy(col("_block").alias("_position")).agg(
        expr(f"sum({weight}) AS _size")
    )
    if estimate_size_bytes(rows) > _CHEAP_RESCAN_BYTES:
        sizes_df = materialize(sizes_df)

    collected_sizes = dict(
        sizes_df.orderBy("_position").take(_MAX_INLINE_BLOCKS + 1)
    ) or {0: 0}
    if None in collected_sizes:
        raise InputError(f"{position} gives the order of the rows and must not be null")
    if len(collected_sizes) <= _MAX_INLINE_BLOCKS:
        map_entries = ", ".join(
            f"{block}L, {offset}L"
            for block, offset in zip(
                collected_sizes, _offsets(collected_sizes.values())
            )
        )
        return blocked_df.withColumn("_offset", expr(f"map({map_entries})[_block]"))
    return blocked_df.join(
        _with_prefix_sum(sizes_df).selectExpr(
            "_position AS _block", "_before AS _offset"
        ),
        "_block",
    )


def _with_prefix_sum(sizes_df: DataFrame) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``_size`` ordered by ``_position``, and materialize."""
    running_total = "sum(_size) OVER (PARTITION BY _block ORDER BY _position)"
    blocked_df = _with_block_offset(sizes_df, "_position", "_size")
    return materialize(
        blocked_df.selectExpr(
            *sizes_df.columns, f"_offset + {running_total} - _size AS _before"
        )
    )


def _number_blocks(
    blocked_df: DataFrame, position: str, name: str, after: int
) -> DataFrame:
    block_row_number = row_number().over(Window.partitionBy("_block").orderBy(position))
    return blocked_df.withColumn(
        name, expr(f"_offset + {after}") + block_row_number
    ).drop("_block", "_offset")


def with_row_number(
    rows: DataFrame, position: str, name: str, after: int = 0
) -> DataFrame:
    """Number rows from ``after + 1``, ordered by ``position``, a unique, non-null integer that may have gaps."""
    return _number_blocks(_with_block_offset(rows, position), position, name, after)


def limit_by_position(
    rows: DataFrame, position: str, limit: int, name: str | None = None
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``position``, with a row number in column ``name`` if given.

    Unlike ``orderBy().limit()``, the rows stay distributed, so the limit may be as large as the table.
    """
    rank_column = name or "_rank"
    leading_blocks_df = _with_block_offset(rows, position).filter(
        col("_offset") < limit
    )
    limited_df = _number_blocks(leading_blocks_df, position, rank_column, 0).filter(
        col(rank_column) <= limit
    )
    return limited_df if name else limited_df.drop(rank_column)


def sort_into_slices(rows: DataFrame, order_by: str | Sequence[str]) -> DataFrame:
    """Sort into balanced range partitions, adding the partition id ``_slice`` and the row index ``_place`` within it.

    Spark resamples the range boundaries in every query, so the result is materialized to keep them stable.
    """
    sort_columns = as_list(order_by)
    sorted_df = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return materialize(
        sorted_df.selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            f"{_ROW_INDEX_IN_PARTITION} AS _place",
        )
    )


def number_sorted(
    rows: DataFrame, order_by: str | Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Number rows from ``after + 1``, ordered by columns that form a unique key. Strings sort by code point."""
    sliced_df = sort_into_slices(rows, order_by)
    offset_expr = "0"
    if len(sliced_df.inputFiles()) > 1:
        sizes = dict(
            sliced_df.groupBy(SLICE_COLUMN).count().collect()
        )  # one row per shuffle partition
        offsets = _offsets(
            sizes.get(index, 0) for index in range(max(sizes, default=0))
        )
        offset_expr = f"CAST(split('{','.join(map(str, offsets))}', ',') AS ARRAY<BIGINT>)[{SLICE_COLUMN}]"
    return sliced_df.withColumn(
        name, expr(f"{offset_expr} + _place + {after + 1}")
    ).drop(SLICE_COLUMN, "_place")


def _natural_sort_key(column: str) -> Column:
    """Return a sort key that puts ``part-9`` before ``part-10`` by zero-padding every number to 20 digits."""
    return regexp_replace(
        regexp_replace(column, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )


def with_file_row_number(scan_df: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Number the rows of a file scan from ``after + 1``, ordered by file name and then position in the file."""
    materialized_df = materialize(
        scan_df.selectExpr(
            "*",
            "_metadata.file_path AS _path",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _place",
        )
    )
    splits_df = materialized_df.groupBy("_path", "_start").agg(
        F.min("_place").alias("_first"), count("*").alias("_size")
    )
    splits_df = number_sorted(
        splits_df.withColumn("_key", _natural_sort_key("_path")),
        ["_key", "_path", "_start"],
        "_position",
    )
    offsets_df = _with_prefix_sum(splits_df).selectExpr(
        "_path", "_start", f"{after + 1} + _before - _first AS _shift"
    )
    numbered_df = materialized_df.join(offsets_df, ["_path", "_start"]).withColumn(
        name, expr("_place + _shift")
    )
    return numbered_df.drop("_path", "_start", "_place", "_shift")


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the highest id in use, or 0 if there is none. New ids continue after this value."""
    return rows.agg(F.max(column)).first()[0] or 0
