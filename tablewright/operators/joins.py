"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, when, xxhash64

from tablewright.functions.text import identifier, string_literal
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import as_list, inline_table
from tablewright.workspace import estimate_size_bytes, materialize

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")
_MIN_SAMPLE_SHARE = 0.01
_MIN_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLED_ROWS = 20
_MIN_ROWS_PER_SALT = 100
_MAX_HOT_KEYS = 10_000
_SALTS_PER_PARTITION = 4
_TILE_ROWS = 1_000


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return estimate_size_bytes(df) <= int(amount) * 1024 ** _BYTE_UNITS.index(unit)


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> list[tuple[int, int]]:
    """Return ``(key hash, number of salt buckets)`` for each key that would overload a partition."""
    fraction = min(
        max(_MIN_SAMPLE_BYTES / max(estimate_size_bytes(df), 1), _MIN_SAMPLE_SHARE), 1.0
    )
    sample_df = df.select(xxhash64(*join_keys).alias("_hash")).sample(fraction, seed=0)
    frequent_df = (
        sample_df.rollup("_hash").count().filter(col("count") > _MIN_SAMPLED_ROWS)
    )
    counts = frequent_df.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    if not counts:
        return []
    sample_size = counts[0]["count"]
    balanced_bucket_size = sample_size / (
        _shuffle_partitions(df) * _SALTS_PER_PARTITION
    )
    bucket_size = max(
        balanced_bucket_size, _MIN_SAMPLED_ROWS, _MIN_ROWS_PER_SALT * fraction
    )
    return [
        (key_hash, math.ceil(count / bucket_size))
        for key_hash, count in counts
        if key_hash is not None and count > bucket_size
    ]


def _salt(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    hot_keys: list[tuple[int, int]],
) -> tuple[DataFrame, DataFrame]:
    """Assign each hot-key row of ``df`` a ``_salt`` value, and replicate its lookup rows for every salt."""
    buckets_df = broadcast(
        inline_table(df.sparkSession, hot_keys, "_hash bigint, _pieces bigint")
    )

    def with_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.withColumn("_hash", xxhash64(*join_keys)).join(
            buckets_df, "_hash", "left"
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_hash", "_pieces")

    # Avoid rand(): the salt must be deterministic so that a retried task sends each row to the same partition.
    id_columns = [
        name
        for name, dtype in df.dtypes
        if re.fullmatch(r"(big)?int|struct<(?!.*(map<|variant)).*", dtype)
    ]
    hash_inputs = ", ".join(["spark_partition_id()", *map(identifier, id_columns)])
    return (
        with_salt(df, f"pmod(xxhash64({hash_inputs}), coalesce(_pieces, 1))"),
        with_salt(lookup_df, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"),
    )


def _equi_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(join_keys)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{identifier(name)} {equality_op} {alias}"
        for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup_df`` with one or a few rows per key.

    The join strategy depends on which sides are within the session's broadcast threshold:

    * ``lookup_df``: Spark broadcasts it.
    * Only ``df``, as with an incremental batch: a semi-join on its keys filters ``lookup_df``, which avoids
      shuffling the full lookup table.
    * Neither: ``df`` is sampled to detect hot keys, including null, and only those are salted. Sampling
      affects partitioning but never the result.

    Args:
        on: join key columns, with the same names on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: whether a null key matches a null key.
        sample_from: materialized data with a similar key distribution, sampled when ``df`` is costly to compute.
    """
    join_keys = as_list(on)
    if fits_broadcast(lookup_df):
        return _equi_join(df, lookup_df, join_keys, how, null_safe)
    if fits_broadcast(df):
        filtered_lookup_df = _equi_join(
            lookup_df,
            df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            null_safe,
        )
        return _equi_join(df, filtered_lookup_df, join_keys, how, null_safe)
    if hot_keys := _find_hot_keys(
        df if sample_from is None else sample_from, join_keys
    ):
        return _equi_join(
            *_salt(df, lookup_df, join_keys, hot_keys),
            [*join_keys, "_salt"],
            how,
            null_safe,
        ).drop("_salt")
    return _equi_join(df, lookup_df, join_keys, how, null_safe)


def max_id_per_key(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Build a lookup table with the highest id per key, so duplicate keys cannot cause join fan-out."""
    return df.groupBy(key).agg(F.max(id_column).alias(id_column))


def unique_id_per_key(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Build a lookup table for a key expected to be unique, flagging duplicates as ``ambiguous`` with a null id."""
    is_ambiguous = F.count("*") > 1
    return (
        drop_null_keys(df, key)
        .groupBy(key)
        .agg(
            when(~is_ambiguous, F.max(id_column)).alias(id_column),
            is_ambiguous.alias("ambiguous"),
        )
    )


def lookup_scalar(
    df: DataFrame, lookup_df: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Look up an id with scalar subquery semantics: null if no row matches, and an error if several do."""
    message = f"concat({string_literal(f'several rows have {key} ')}, string({identifier(key)}))"
    validated_id = expr(
        f"IF(ambiguous, raise_error({message}), {identifier(id_column)})"
    )
    return (
        lookup_join(df, unique_id_per_key(lookup_df, key, id_column), key)
        .withColumn(id_column, validated_id)
        .drop("ambiguous")
    )


def join_by_rules(left: DataFrame, right: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on ``(a = x AND b = y) OR ...``, given one ``rules`` row per alternative.

    ``rules`` has two columns, named after the unique columns of ``left`` and ``right`` that they match. Two
    equi-joins replace the nested loop join that the explicit OR condition would require.
    """
    left_key, right_key = rules.columns
    return lookup_join(
        lookup_join(rules.distinct(), left, left_key, "inner"),
        right,
        right_key,
        "inner",
    )


def _join_tiles(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join on a ``_height`` by ``_width`` tile grid, replicating left rows across a grid row, right down a column."""

    def assign_tiles(
        df: DataFrame,
        hash_axis: str,
        hash_size: str,
        replica_axis: str,
        replica_size: str,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(*), {hash_size}) AS {hash_axis}",
            f"explode(sequence(0L, {replica_size} - 1)) AS {replica_axis}",
        ).drop("_height", "_width")

    tile_keys = [*join_keys, "_row", "_column"]
    # An explicit partition count keeps AQE from coalescing tiles with small input but large output.
    left = assign_tiles(left, "_row", "_height", "_column", "_width").repartition(
        _shuffle_partitions(left), *tile_keys
    )
    return left.join(
        assign_tiles(right, "_column", "_width", "_row", "_height"), tile_keys
    ).drop("_row", "_column")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Inner join on keys that are skewed on both sides, using tiles of about ``tile_rows`` rows per side.

    The rows of each side must be distinct. Both sides are scanned twice, so pass materialized DataFrames.
    """
    join_keys = as_list(on)
    tagged_keys_df = left.select(*join_keys, lit(True).alias("_left")).unionByName(
        right.select(*join_keys, lit(False).alias("_left"))
    )
    grid_sizes_df = tagged_keys_df.groupBy(*join_keys).agg(
        expr(f"ceil(count_if(_left) / {tile_rows}) AS _height"),
        expr(f"ceil(count_if(NOT _left) / {tile_rows}) AS _width"),
    )
    hot_keys_df = materialize(grid_sizes_df.filter("_height > 1 OR _width > 1"))
    if hot_keys_df.isEmpty():
        return left.join(right, join_keys)

    def with_grid_size(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, hot_keys_df, join_keys)
            .fillna(1, ["_height", "_width"])
            .filter("_height > 0 AND _width > 0")
        )

    return _join_tiles(with_grid_size(left), with_grid_size(right), join_keys)


def combinations(
    left: DataFrame, right: DataFrame, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Cross join ``left`` and ``right``, for results that are inherently a Cartesian product.

    The join is split into tiles, so neither side is broadcast in full or processed by a single task. Filter
    both sides first, and pass materialized DataFrames of distinct rows.
    """
    grid_size = {
        "_height": lit(max(1, math.ceil(left.count() / tile_rows))).cast("bigint"),
        "_width": lit(max(1, math.ceil(right.count() / tile_rows))).cast("bigint"),
    }
    return _join_tiles(left.withColumns(grid_size), right.withColumns(grid_size), [])
