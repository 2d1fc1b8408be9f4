"""Partition column selection, so that multiple groupings can share one shuffle.

Rows partitioned by a column can be grouped within each task by any set of columns that includes it. The estimates
made here only affect how work is distributed, never the results.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame

from tablewright.functions.text import identifier

Grouping = TypeVar("Grouping")

_SMALL_TABLE_ROWS = 50_000
# The row count at which a value is hot, clamped between the minimum and maximum shares of the table's rows.
_HOT_ROWS = 100_000
_MIN_HOT_SHARE = 0.0001
_MAX_HOT_SHARE = 0.02
_HOT_VALUE_SAMPLE_ROWS = 50
_HOT_SHARE_MARGIN = 0.05


@dataclass(frozen=True)
class ValueDistribution:
    """Per-column cardinality and skew statistics. Only ``row_count`` is populated for small tables.

    Attributes:
        distinct: the approximate distinct count of each column.
        hot: for each column, the hashes of values frequent enough to overload a task, mapped to their share of rows.
    """

    row_count: int
    distinct: Mapping[str, int] = field(default_factory=dict)
    hot: Mapping[str, Mapping[int, float]] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        return self.row_count <= _SMALL_TABLE_ROWS

    def combinations(self, columns: Iterable[str]) -> int:
        """Estimate the number of possible value combinations of the given columns."""
        return math.prod(self.distinct[name] for name in columns)

    def is_hot(self, column: str) -> str:
        """Return a SQL predicate that matches rows with a hot value in the column."""
        hashes = ", ".join(f"{value_hash}L" for value_hash in self.hot[column])
        return f"(xxhash64({identifier(column)}) IN ({hashes}))" if hashes else "false"


def estimate_value_distribution(df: DataFrame) -> ValueDistribution:
    """Estimate the cardinality and skew of every column. Hot values are collected to the driver only as hashes."""
    count_only = ValueDistribution(df.count())
    if count_only.is_small or not df.columns:
        return count_only
    row_count = count_only.row_count
    hash_exprs = [f"xxhash64({identifier(name)})" for name in df.columns]
    distinct_counts = df.selectExpr(
        *(f"approx_count_distinct({expr}, 0.1)" for expr in hash_exprs)
    ).first()
    hot_threshold = min(
        max(_HOT_ROWS, _MIN_HOT_SHARE * row_count), _MAX_HOT_SHARE * row_count
    )
    fraction = min(_HOT_VALUE_SAMPLE_ROWS / hot_threshold, 1.0)
    sample_df = df.sample(fraction, seed=0).selectExpr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (column_no, value)"
    )
    frequent_df = (
        sample_df.groupBy("column_no", "value")
        .count()
        .filter(f"count > {_HOT_VALUE_SAMPLE_ROWS}")
    )
    hot_values: list[dict[int, float]] = [{} for _ in hash_exprs]
    for column_no, value_hash, count in frequent_df.collect():
        hot_values[column_no][value_hash] = count / fraction / row_count
    return ValueDistribution(
        row_count,
        dict(zip(df.columns, distinct_counts)),
        dict(zip(df.columns, hot_values)),
    )


def choose_partition_columns(
    candidates: Mapping[Grouping, Collection[str]], spread: ValueDistribution
) -> dict[str, list[Grouping]]:
    """Greedily choose a small set of partition columns and map each to the groupings it covers.

    Of each grouping's candidate columns, only those whose share of rows in hot values is close to the lowest are
    considered. Groupings with no candidates are omitted.
    """
    hot_share = {name: sum(shares.values()) for name, shares in spread.hot.items()}
    unassigned = {
        grouping: {
            name
            for name in names
            if hot_share[name] <= min(map(hot_share.get, names)) + _HOT_SHARE_MARGIN
        }
        for grouping, names in candidates.items()
        if names
    }
    assignments = {}
    while unassigned:
        coverage = Counter(name for names in unassigned.values() for name in names)
        best_column = max(
            coverage, key=lambda name: (coverage[name], spread.distinct[name], name)
        )
        # Prefer a column that is some grouping's only candidate: its shuffle is required anyway and can be reused.
        if required := {
            name for names in unassigned.values() if len(names) == 1 for name in names
        }:
            best_column = max(required, key=lambda name: (spread.distinct[name], name))
        assignments[best_column] = [
            grouping for grouping, names in unassigned.items() if best_column in names
        ]
        unassigned = {
            grouping: names
            for grouping, names in unassigned.items()
            if best_column not in names
        }
    return assignments
