"""Discover functional dependencies, including those with composite determinants. Results never rely on estimates.

Values are grouped by hash fingerprint (128 bits for a determinant, 64 for its dependent), so a single narrow,
fixed-width aggregation can evaluate candidates with any number and type of columns.

A large table is shuffled once for each of a few partition columns rather than once per candidate, and candidates that
include a partition column are aggregated within its partitions; see ``tablewright.operators.anchors``. Rows with a hot
key in that column, and low-cardinality candidates, are instead aggregated map-side, and only the counts are shuffled.
"""

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tablewright.functions.text import identifier
from tablewright.operators.anchors import (
    ValueDistribution,
    choose_partition_columns,
    estimate_value_distribution,
)
from tablewright.operators.frames import with_optimizer_barrier, union_all
from tablewright.operators.key_search import MAX_COLUMNS, ColumnSet

_CANDIDATES_PER_PASS = 256
_KEY_SLICES = 4
# Target number of (row, candidate) pairs that one task aggregates in memory.
_ENTRIES_PER_TASK = 1 << 20
# Up to this many distinct values, shuffling partial counts from every task is cheap.
_LOW_CARDINALITY_THRESHOLD = 10_000
_SAMPLE_ROWS = 30_000


class Dependency(NamedTuple):
    """A candidate functional dependency. Without a dependent, only the determinant's values are counted."""

    determinant: ColumnSet
    dependent: str | None = None


class DependencyStrength(NamedTuple):
    """Counts of rows with a determinant value, distinct keys, and the fewest rows to remove for an exact dependency."""

    row_count: int = 0
    key_count: int = 0
    violating_rows: int = 0

    @property
    def repeats(self) -> int:
        """The number of rows that duplicate another row's determinant value."""
        return self.row_count - self.key_count


def _fingerprint_candidates(
    rows: DataFrame,
    candidates: Mapping[int, Dependency],
    null_keys: bool,
    passthrough_col: str,
) -> DataFrame:
    """Return the key hashes (``high``, ``low``) and dependent hash (``value``) for each row and ``candidate`` ID.

    ``passthrough_col`` is included unchanged.
    """
    columns = sorted(
        {
            name
            for determinant, dependent in candidates.values()
            for name in (*determinant, dependent)
        }
        - {None}
    )
    # Index 0 holds a constant that pads shorter determinants and acts as a placeholder for a missing dependent.
    column_index = {None: 0} | {name: index for index, name in enumerate(columns, 1)}
    max_key_width = max(
        1, *(len(determinant) for determinant, _ in candidates.values())
    )

    def hash_array_sql(seed: int, hash_nulls: bool) -> str:
        hash_exprs = (
            f"IF({hash_nulls} OR {name} IS NOT NULL, xxhash64({seed}, '{name}', {name}), NULL)"
            for name in columns
        )
        return f"array({', '.join(['0L', *hash_exprs])})"

    def column_indices_sql(candidate_id: int) -> str:
        determinant, dependent = candidates[candidate_id]
        names = [dependent, *determinant, *[None] * (max_key_width - len(determinant))]
        return f"struct({candidate_id}, array({', '.join(str(column_index[name]) for name in names)}))"

    def key_hash_sql(hash_col: str) -> str:
        return (
            " ^ ".join(
                f"{hash_col}[places[{index}]]" for index in range(1, max_key_width + 1)
            )
            + f" AS {hash_col}"
        )

    hashed_df = rows.selectExpr(
        passthrough_col,
        f"{hash_array_sql(1, null_keys)} AS high",
        f"{hash_array_sql(2, True)} AS low",
    )
    return (
        with_optimizer_barrier(hashed_df, "high")
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(column_indices_sql, candidates))})) AS (candidate, places)",
        )
        .selectExpr(
            passthrough_col,
            "candidate",
            key_hash_sql("high"),
            key_hash_sql("low"),
            "low[places[0]] AS value",
        )
        .filter("high IS NOT NULL")
    )


def _eligible_partition_columns(
    candidate: Dependency, spread: ValueDistribution
) -> ColumnSet:
    """Return the determinant columns, plus the dependent if there are few keys to merge across its partitions."""
    columns = candidate.determinant | ({candidate.dependent} - {None})
    if (
        spread.is_small
        or len(columns) < 2
        or spread.combinations(columns) <= _LOW_CARDINALITY_THRESHOLD
    ):
        return frozenset()
    return (
        columns
        if spread.combinations(candidate.determinant) <= _LOW_CARDINALITY_THRESHOLD
        else candidate.determinant
    )


def _measure_strengths(
    rows: DataFrame,
    candidates: Sequence[Dependency],
    null_keys: bool,
    spread: ValueDistribution,
    slices: int,
) -> list[DependencyStrength]:
    # Alias columns by position to avoid name collisions with intermediate columns.
    aliases = {name: f"c{index}" for index, name in enumerate(rows.columns)}
    aliased_candidates = [
        Dependency(frozenset(map(aliases.get, key)), aliases.get(dependent))
        for key, dependent in candidates
    ]
    ids_by_partition_col = choose_partition_columns(
        {
            i: _eligible_partition_columns(candidate, spread)
            for i, candidate in enumerate(candidates)
        },
        spread,
    )

    def count_within_partitions(
        partition_col: str, candidate_ids: list[int]
    ) -> DataFrame:
        key_cols = {name for i in candidate_ids for name in candidates[i].determinant}
        dependent_cols = {candidates[i].dependent for i in candidate_ids} - key_cols
        select_exprs = [
            f"{'xxhash64' if name in dependent_cols and dtype == 'string' else ''}({identifier(name)}) AS {aliases[name]}"
            for name, dtype in rows.dtypes
            if name in key_cols | dependent_cols
        ]
        num_partitions = math.ceil(
            spread.row_count * len(candidate_ids) / slices / _ENTRIES_PER_TASK
        )
        partitioned_df = (
            rows.filter(
                f"NOT {spread.is_hot(partition_col)} AND pmod(xxhash64(3, {identifier(partition_col)}), {slices}) = 0"
            )
            .selectExpr(
                f"int(pmod(xxhash64(4, {identifier(partition_col)}), {num_partitions})) AS part",
                *select_exprs,
            )
            .repartitionById(num_partitions, "part")
        )
        is_key_colocated = col("candidate").isin(
            [i for i in candidate_ids if partition_col in candidates[i].determinant]
        )
        return (
            _fingerprint_candidates(
                partitioned_df,
                {i: aliased_candidates[i] for i in candidate_ids},
                null_keys,
                "part",
            )
            .groupBy("part", "candidate", "high", "low", "value")
            .count()
            .groupBy("part", "candidate", "high", "low")
            .agg(F.sum("count").alias("rows"), F.max("count").alias("agreeing"))
            .withColumns(
                {
                    hash_col: when(~is_key_colocated, col(hash_col))
                    for hash_col in ("high", "low")
                }
            )
            .drop("part")
        )

    def count_across_partitions(filters: Mapping[int, str]) -> DataFrame:
        predicates = sorted(set(filters.values()))
        predicate_indices = (
            predicates.index(filters.get(i, predicates[0]))
            for i in range(len(candidates))
        )
        select_exprs = (
            f"{identifier(name)} AS {alias}" for name, alias in aliases.items()
        )
        filtered_df = rows.filter(" OR ".join(predicates)).selectExpr(
            f"array({', '.join(predicates)}) AS passed", *select_exprs
        )
        return (
            _fingerprint_candidates(
                filtered_df,
                {i: aliased_candidates[i] for i in filters},
                null_keys,
                "passed",
            )
            .filter(
                f"passed[array({', '.join(map(str, predicate_indices))})[candidate]] AND pmod(high, {slices}) = 0"
            )
            .groupBy("candidate", "high", "low", "value")
            .count()
            .selectExpr(
                "candidate", "high", "low", "count AS rows", "count AS agreeing"
            )
        )

    count_dfs = [
        count_within_partitions(partition_col, ids)
        for partition_col, ids in ids_by_partition_col.items()
    ]
    remaining_filters = dict.fromkeys(range(len(candidates)), "true")
    remaining_filters |= {
        i: spread.is_hot(partition_col)
        for partition_col, ids in ids_by_partition_col.items()
        for i in ids
    }
    if remaining_filters := {
        i: predicate
        for i, predicate in remaining_filters.items()
        if predicate != "false"
    }:
        count_dfs.append(count_across_partitions(remaining_filters))
    # Keys fully aggregated within one task have a null fingerprint, so only their combined totals are shuffled.
    totals_df = (
        union_all(count_dfs)
        .groupBy("candidate", "high", "low")
        .agg(
            F.sum("rows").alias("rows"),
            expr("IF(high IS NULL, count(*), 1) AS keys"),
            expr("IF(high IS NULL, sum(agreeing), max(agreeing)) AS agreeing"),
        )
        .groupBy("candidate")
        .agg(F.sum("rows"), F.sum("keys"), expr("sum(rows - agreeing)"))
    )
    strengths = {
        i: DependencyStrength(*counts) for i, *counts in totals_df.collect()
    }  # one row per candidate
    return [strengths.get(i, DependencyStrength()) for i in range(len(candidates))]


def measure_dependencies(
    rows: DataFrame,
    candidates: Iterable[Dependency],
    null_keys: bool,
    spread: ValueDistribution | None = None,
    slices: int = 1,
) -> dict[Dependency, DependencyStrength]:
    """Compute the strength of each candidate. A null dependent is treated as a regular value.

    Args:
        null_keys: whether to also treat null as a value in a determinant. If false, such rows are excluded.
        spread: the result of ``estimate_value_distribution`` for the rows, if already computed.
        slices: split the rows into this many hash buckets and count only one. Rows with equal values in a
            candidate's columns fall into the same bucket.
    """
    candidates = list(candidates)
    strengths = []
    spread = spread or estimate_value_distribution(rows)
    for start in range(0, len(candidates), _CANDIDATES_PER_PASS):
        strengths += _measure_strengths(
            rows,
            candidates[start : start + _CANDIDATES_PER_PASS],
            null_keys,
            spread,
            slices,
        )
    return dict(zip(candidates, strengths))


def find_approximate_dependencies(
    rows: DataFrame,
    max_violations: Mapping[Dependency, float | Fraction],
    null_keys: bool,
    spread: ValueDistribution | None = None,
) -> dict[Dependency, DependencyStrength]:
    """Return the candidates whose violating row count is within ``max_violations``, with their strengths.

    A subset of the rows never has more violations than the full table. A large table is therefore checked on a 25%
    sample first, which prunes most candidates, and only those still within their limit are checked against all rows.
    """
    remaining, spread = list(max_violations), spread or estimate_value_distribution(
        rows
    )
    for slices in [1] if spread.is_small else [_KEY_SLICES, 1]:
        strengths = measure_dependencies(rows, remaining, null_keys, spread, slices)
        remaining = [
            candidate
            for candidate in remaining
            if strengths[candidate].violating_rows <= max_violations[candidate]
        ]
    return {candidate: strengths[candidate] for candidate in remaining}


def _search_lattice(
    columns: Sequence[str],
    validate: Callable[[set[Dependency]], set[Dependency]],
    seed_candidates: set[Dependency],
) -> tuple[set[Dependency], set[Dependency]]:
    """Return the minimal valid and maximal invalid dependencies, checking ``seed_candidates`` first."""
    determinants = (
        frozenset(subset)
        for size in range(1, len(columns))
        for subset in combinations(columns, size)
    )
    pending = {
        Dependency(determinant, name)
        for determinant in determinants
        for name in columns
        if name not in determinant
    }
    valid: set[Dependency] = set()
    invalid: set[Dependency] = set()

    def get_neighbours(
        candidate: Dependency, supersets: bool, search_space: Collection[Dependency]
    ) -> set[Dependency]:
        names = (
            name for name in columns if (name in candidate.determinant) != supersets
        )
        neighbours = (
            candidate._replace(determinant=candidate.determinant ^ {name})
            for name in names
        )
        return {neighbour for neighbour in neighbours if neighbour in search_space}

    def get_border(candidates: set[Dependency], maximal: bool) -> set[Dependency]:
        return {
            candidate
            for candidate in candidates
            if not get_neighbours(candidate, maximal, candidates)
        }

    def propagate_result(candidates: set[Dependency], is_valid: bool) -> None:
        while candidates:
            (valid if is_valid else invalid).update(candidates)
            pending.difference_update(candidates)
            candidates = {
                neighbour
                for candidate in candidates
                for neighbour in get_neighbours(candidate, is_valid, pending)
            }

    while pending:
        batch = seed_candidates & pending or get_border(
            pending, maximal=True
        ) | get_border(pending, maximal=False)
        valid_in_batch = validate(batch)
        propagate_result(valid_in_batch, is_valid=True)
        propagate_result(batch - valid_in_batch, is_valid=False)
    return get_border(valid, maximal=False), get_border(invalid, maximal=True)


def find_minimal_dependencies(
    rows: DataFrame, max_violation_rate: Fraction
) -> dict[Dependency, DependencyStrength]:
    """Return the dependencies that hold within ``max_violation_rate`` and for no subset of their determinant.

    Null is treated as a value. Adding columns to a determinant never adds violations, so each pass checks only the
    minimal and maximal pending candidates: a valid one validates its supersets, and an invalid one prunes its subsets.

    On a large table, a preliminary search over a sample selects the candidates to check first. If the sample's result
    is correct, they resolve all other candidates; otherwise the search continues. Results depend only on exact counts.

    Raises:
        ValueError: if there are more than ``MAX_COLUMNS`` columns, as each column doubles the search space.
    """
    columns = rows.columns
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"a dependency search takes at most {MAX_COLUMNS} columns")
    spread = estimate_value_distribution(rows)
    if not spread.row_count:
        return {}
    strengths: dict[Dependency, DependencyStrength] = {}

    def validate_on_sample(candidates: set[Dependency]) -> set[Dependency]:
        sample_strengths = measure_dependencies(
            rows, candidates, True, spread, math.ceil(spread.row_count / _SAMPLE_ROWS)
        )
        return {
            candidate
            for candidate, (count, _, violations) in sample_strengths.items()
            if count and violations <= max_violation_rate * count
        }

    def validate_on_full_table(candidates: set[Dependency]) -> set[Dependency]:
        strengths.update(measure_dependencies(rows, candidates, True, spread))
        return {
            candidate
            for candidate in candidates
            if strengths[candidate].violating_rows
            <= max_violation_rate * spread.row_count
        }

    seed_candidates = (
        set()
        if spread.is_small
        else set.union(*_search_lattice(columns, validate_on_sample, set()))
    )
    minimal, _ = _search_lattice(columns, validate_on_full_table, seed_candidates)
    return {candidate: strengths[candidate] for candidate in minimal}
