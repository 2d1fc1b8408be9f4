"""Decomposition of a flat table into third normal form, based on user-declared functional dependencies.

Each determinant gets its own table, deduplicated by keeping the first row per key. Real data often violates its
declared dependencies, so rows that conflict with the retained row, and rows with a null key, are reported separately.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tablewright.errors import InputError
from tablewright.functions.text import identifier
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import as_list
from tablewright.operators.grouping import first_per_key
from tablewright.operators.joins import lookup_join
from tablewright.schema import Table, declare, define_derived_table

Columns = str | Sequence[str]
DeclaredDependencies = Iterable[tuple[Columns, Columns]]


def _attribute_closure(
    columns: Iterable[str], cover: Mapping[tuple[str, ...], set[str]]
) -> set[str]:
    closure = set(columns)
    while (
        new_columns := {
            name
            for key, names in cover.items()
            if closure.issuperset(key)
            for name in names
        }
        - closure
    ):
        closure |= new_columns
    return closure


def _remove_transitive_dependencies(
    dependencies: DeclaredDependencies, columns: Sequence[str]
) -> dict[tuple[str, ...], set[str]]:
    """Map each determinant, as a tuple in column order, to its non-transitive dependents."""
    cover: dict[tuple[str, ...], set[str]] = {}
    for determinant, dependents in (
        map(as_list, dependency) for dependency in dependencies
    ):
        if unknown_columns := [
            name for name in [*determinant, *dependents] if name not in columns
        ]:
            raise InputError(
                f"a dependency names the unknown columns {', '.join(unknown_columns)}"
            )
        if not determinant:
            raise InputError("a dependency needs at least one determinant column")
        key = tuple(name for name in columns if name in determinant)
        cover.setdefault(key, set()).update(set(dependents) - set(key))
    # Remove one at a time, so that when two determinants determine each other, one keeps their shared dependents.
    for key, dependents in reversed(cover.items()):
        for name in sorted(dependents, key=columns.index, reverse=True):
            dependents.remove(name)
            if name not in _attribute_closure(key, cover):
                dependents.add(name)
    return cover


def design_tables(
    types: Mapping[str, str], dependencies: DeclaredDependencies, name: str
) -> dict[str, Table]:
    """Define one table ``<name>_<key columns>`` per determinant, parents first, without reading any data.

    Raises:
        InputError: if no dependencies are declared, or one references a column missing from ``types``.
    """
    cover = _remove_transitive_dependencies(dependencies, list(types))
    if not cover:
        raise InputError("declare at least one dependency")
    tables: list[Table] = []
    # A table's attribute closure contains those of its parents, so sorting by closure size puts parents first.
    for key in sorted(cover, key=lambda key: len(_attribute_closure(key, cover))):
        columns = {
            column: types[column]
            for column in [*key, *(col for col in types if col in cover[key])]
        }
        tables.append(
            define_derived_table(
                "_".join([name, *key]),
                f"One row per {' and '.join(key)}.",
                key,
                columns,
                tables,
            )
        )
    if len({table.name for table in tables}) < len(tables):
        raise InputError(
            "two determinants would give their tables the same name; rename one of their columns"
        )
    return declare(*tables)


def first_rows(flat_df: DataFrame, table: Table, order_column: str) -> DataFrame:
    """Select the table's columns and keep the row with the lowest ``order_column`` for each non-null key."""
    keyed_df = drop_null_keys(flat_df.select(*table.columns, order_column), table.key)
    return first_per_key(keyed_df, table.key, order_column).select(*table.columns)


def find_unrepresented_rows(
    flat_df: DataFrame, table: Table, stored_df: DataFrame, order_column: str
) -> DataFrame:
    """Return the flat rows that the stored table does not represent.

    ``problem`` is ``keyless`` if the key is null or unmatched, and ``overruled`` if the stored values differ.
    """
    quoted_columns = [identifier(name) for name in table.columns]
    lookup_df = stored_df.select(*table.key, struct(*table.columns).alias("_kept"))
    values_match = " AND ".join(f"{name} <=> _kept.{name}" for name in quoted_columns)
    problem_expr = f"CASE WHEN _kept IS NULL THEN 'keyless' WHEN NOT ({values_match}) THEN 'overruled' END AS _problem"
    flagged_df = lookup_join(
        flat_df.select(order_column, *table.columns), lookup_df, table.key
    ).selectExpr("*", problem_expr)
    return flagged_df.filter("_problem IS NOT NULL").select(
        order_column,
        F.col("_problem").alias("problem"),
        struct(*table.key).alias("key"),
        struct(*table.columns).alias("row"),
    )
