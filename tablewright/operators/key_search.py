"""Distinct counts of column sets, and discovery of minimal approximate keys."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import identifier
from tablewright.operators.frames import with_optimizer_barrier

ColumnSet = frozenset[str]

# Exhaustive searches reject wider tables, because the number of column sets doubles with every column.
MAX_COLUMNS = 14

_EXACT_SETS_PER_PASS = 32
# Approximate number of hashes sampled for a column set that is unique on every row.
_SKETCH_SIZE = 8_192


def estimate_combinations(
    df: DataFrame, column_sets: Sequence[ColumnSet], row_count: int
) -> dict[ColumnSet, float]:
    """Estimate the distinct count of each column set, to within about 1% of ``row_count``.

    Each row's value combination is hashed, and only a fixed fraction of the hash space is counted. The
    shuffle therefore stays small regardless of table size.
    """
    columns = sorted(frozenset.union(*column_sets))
    max_set_size = max(map(len, column_sets))
    fraction = min(1.0, _SKETCH_SIZE / max(row_count, 1))
    # Smaller column sets are padded with a zero hash.
    hash_exprs = [
        "0L",
        *(
            f"shiftrightunsigned(xxhash64({i}, {identifier(name)}), 1)"
            for i, name in enumerate(columns)
        ),
    ]
    hash_indices = [
        [columns.index(name) + 1 for name in column_set]
        + [0] * (max_set_size - len(column_set))
        for column_set in column_sets
    ]
    index_arrays = ", ".join(
        f"array({', '.join(map(str, indices))})" for indices in hash_indices
    )
    sampled_df = (
        with_optimizer_barrier(
            df.selectExpr(f"array({', '.join(hash_exprs)}) AS hashes"), "hashes"
        )
        .selectExpr("hashes", f"posexplode(array({index_arrays})) AS (set_no, slots)")
        .selectExpr(
            "set_no",
            " ^ ".join(f"hashes[slots[{i}]]" for i in range(max_set_size))
            + " AS digest",
        )
        .filter(f"digest <= {fraction * 2**63}D")
    )
    counts = dict(
        sampled_df.distinct().groupBy("set_no").count().collect()
    )  # one row per column set
    return {
        column_set: counts.get(index, 0) / fraction
        for index, column_set in enumerate(column_sets)
    }


def count_distinct_combinations(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Count the distinct value combinations of each column set in one scan, treating null as a value."""
    columns = sorted(frozenset.union(*column_sets))
    sets_by_grouping_id = {
        sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in column_set
        ): column_set
        for column_set in column_sets
    }
    grouped = df.groupingSets(
        [sorted(column_set) for column_set in column_sets], *columns
    )
    counts = (
        grouped.agg(F.grouping_id().alias("_set")).groupBy("_set").count().collect()
    )  # one row per column set
    return {sets_by_grouping_id[grouping_id]: count for grouping_id, count in counts}


def _propagate_lattice_results(
    lattice: Iterable[ColumnSet],
    counts: Mapping[ColumnSet, int],
    min_distinct: Fraction,
) -> dict[ColumnSet, bool]:
    """Return whether each column set is an approximate key, omitting sets that ``counts`` cannot yet resolve.

    ``lattice`` must list smaller sets first. A set is a key if any subset is. It is a non-key if any superset
    is a non-key, or if its upper bound (the product of the counts of two parts) is below ``min_distinct``.
    """
    non_keys = [
        column_set for column_set, count in counts.items() if count < min_distinct
    ]
    upper_bounds: dict[ColumnSet, int] = {}
    is_key: dict[ColumnSet, bool] = {}
    for columns in lattice:
        upper_bounds[columns] = counts.get(columns) or min(
            upper_bounds[columns - {name}] * upper_bounds[frozenset([name])]
            for name in columns
        )
        if upper_bounds[columns] < min_distinct or any(
            columns <= non_key for non_key in non_keys
        ):
            is_key[columns] = False
        elif columns in counts or any(is_key.get(columns - {name}) for name in columns):
            is_key[columns] = True
    return is_key


def _estimate_border(
    unresolved: Sequence[ColumnSet],
    estimates: Mapping[ColumnSet, float],
    min_distinct: Fraction,
) -> list[ColumnSet]:
    """Return the minimal likely keys and maximal likely non-keys among the unresolved column sets."""
    columns = frozenset.union(*unresolved)
    likely_keys = {
        candidate for candidate in unresolved if estimates[candidate] >= min_distinct
    }
    likely_non_keys = set(unresolved) - likely_keys
    minimal = [
        candidate
        for candidate in likely_keys
        if likely_keys.isdisjoint(candidate - {name} for name in candidate)
    ]
    maximal = [
        candidate
        for candidate in likely_non_keys
        if likely_non_keys.isdisjoint(
            candidate | {name} for name in columns - candidate
        )
    ]
    return sorted(minimal + maximal, key=sorted)


def find_approximate_keys(
    df: DataFrame, columns: Sequence[str], min_uniqueness: Fraction
) -> dict[ColumnSet, int]:
    """Return the minimal column sets whose distinct-to-row ratio is at least ``min_uniqueness``, with counts.

    Exact counts along the lattice border between keys and non-keys resolve all other sets. Estimates are only
    used to locate that border; if they are wrong, the unresolved sets are counted in further passes.

    Raises:
        ValueError: for more than ``MAX_COLUMNS`` columns.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"a key search takes at most {MAX_COLUMNS} columns")
    row_count = df.count()
    if not row_count:
        return {}
    min_distinct = min_uniqueness * row_count
    lattice = [
        frozenset(candidate)
        for size in range(len(columns))
        for candidate in combinations(columns, size + 1)
    ]
    counts = count_distinct_combinations(df, lattice[: len(columns)])
    is_key = _propagate_lattice_results(lattice, counts, min_distinct)
    estimates: dict[ColumnSet, float] = {}
    while unresolved := [candidate for candidate in lattice if candidate not in is_key]:
        estimates = estimates or estimate_combinations(df, unresolved, row_count)
        counts.update(
            count_distinct_combinations(
                df,
                _estimate_border(unresolved, estimates, min_distinct)[
                    :_EXACT_SETS_PER_PASS
                ],
            )
        )
        is_key = _propagate_lattice_results(lattice, counts, min_distinct)
    return {
        candidate: counts[candidate]
        for candidate in lattice
        if is_key[candidate]
        and not any(is_key.get(candidate - {name}) for name in candidate)
    }
