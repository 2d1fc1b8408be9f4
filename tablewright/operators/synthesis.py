"""Automatic decomposition of a flat table into third normal form (3NF).

1. Each column of comma-separated lists is exploded into a table of (row, position, token).
2. Approximate functional dependencies are measured among the remaining columns, starting with single-column
   determinants that have repeated values. Columns still without a determinant are tested against pairs, then
   triples, and so on.
3. Each dependent column is assigned to the determinant with the fewest columns and distinct values. This yields
   a minimal cover, so grouping by determinant produces 3NF tables (Bernstein, 1976).

Dependencies in real data hold only approximately. Each entity stores its most frequent values, and violating
rows go to an exceptions table so that ``recompose`` can reconstruct every row. All decisions use exact
counts. Strings are trimmed before comparison, lists are compared by token, and NaN is treated as null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count, expr, struct

from tablewright.errors import InputError
from tablewright.functions.text import identifier
from tablewright.operators import cleaning
from tablewright.operators.anchors import estimate_value_distribution
from tablewright.operators.dependency_search import (
    Dependency,
    DependencyStrength,
    find_approximate_dependencies,
    measure_dependencies,
)
from tablewright.operators.grouping import majority_vote
from tablewright.operators.joins import lookup_join
from tablewright.operators.key_search import ColumnSet
from tablewright.operators.lists import explode_list
from tablewright.operators.profiling import find_list_columns
from tablewright.schema import (
    Field,
    Schema,
    Table,
    Tables,
    declare,
    define_derived_table,
)
from tablewright.workspace import materialize, materialize_all

# Minimum fraction of a column's non-null rows that must repeat an earlier value to justify a separate table.
MIN_REPEAT_SHARE = 0.2
# Maximum fraction of those repeated rows that may differ from their key's most frequent dependent value.
DEFAULT_TOLERANCE = 0.15


def _key_columns(determinant: str) -> list[str]:
    return determinant.split(",")


@dataclass(frozen=True)
class Decomposition:
    """Specification for splitting a flat table into normalized tables.

    Attributes:
        row_key: the unique, non-null column that identifies a source row.
        types: all source columns, in order, with their data types.
        lists: the columns that contain comma-separated lists.
        entities: maps each determinant (comma-joined column names) to its dependent columns. An entity is
            listed after the entities that contain its key columns as attributes.
    """

    name: str
    row_key: str
    types: Mapping[str, str]
    lists: Sequence[str]
    entities: Mapping[str, Sequence[str]]

    def table_for(self, column: str) -> str:
        """Return the table name for a list column or a determinant."""
        return "_".join([self.name, *_key_columns(column)])

    def exceptions_for(self, determinant: str) -> str:
        """Return the name of the table for rows that violate a determinant's dependencies."""
        return f"{self.table_for(determinant)}_exceptions"

    @property
    def fact_columns(self) -> list[str]:
        """The columns that depend only on the row key and remain in the fact table."""
        extracted = {
            *self.lists,
            *(column for columns in self.entities.values() for column in columns),
        }
        return [column for column in self.types if column not in extracted]

    def _typed(self, columns: Sequence[str]) -> dict[str, str]:
        return {name: self.types[name] for name in columns}

    @property
    def schema(self) -> Schema:
        """The derived tables with their primary and foreign keys."""
        entities: list[Table] = []
        for determinant, columns in reversed(self.entities.items()):
            key = _key_columns(determinant)
            comment = f"One row per {' and '.join(key)}."
            types = self._typed([*key, *columns])
            entities.append(
                define_derived_table(
                    self.table_for(determinant), comment, key, types, entities
                )
            )
        fact_types = self._typed(self.fact_columns)
        tables = [
            *entities,
            define_derived_table(
                self.name,
                "One row per source row.",
                [self.row_key],
                fact_types,
                entities,
            ),
        ]

        row_key_field = Field(
            self.row_key, self.types[self.row_key], parent=self.name, cascade=True
        )
        for column in self.lists:
            fields = (
                row_key_field,
                Field("token_no", "int"),
                Field(column, required=True),
            )
            comment = f"The entries of {column}."
            tables.append(
                Table(
                    self.table_for(column), comment, (self.row_key, "token_no"), fields
                )
            )
        for key, columns in self.entities.items():
            comment = f"Source rows whose values are not those of their {key}."
            table = define_derived_table(
                self.exceptions_for(key),
                comment,
                [self.row_key],
                self._typed(columns),
                entities,
            )
            tables.append(replace(table, fields=(row_key_field, *table.fields)))
        return declare(*tables)


def _clean_for_comparison(flat_df: DataFrame) -> DataFrame:
    return cleaning.nan_to_null(cleaning.trim_strings(flat_df))


def _find_equivalent_columns(
    dependencies: Mapping[Dependency, DependencyStrength], columns: Sequence[str]
) -> set[str]:
    """Return single columns that determine each other, excluding each group's leftmost, which serves as its key."""
    pairs = {(*key, column) for key, column in dependencies if len(key) == 1}
    return {
        a for a, b in pairs if (b, a) in pairs and columns.index(b) < columns.index(a)
    }


def _transitive_determinants(
    key: ColumnSet, determinants: Mapping[str, ColumnSet]
) -> set[str]:
    """Return the key's columns together with their direct and transitive determinants."""
    return set(key).union(
        *(
            _transitive_determinants(determinants[name], determinants)
            for name in key
            if name in determinants
        )
    )


def _assign_determinants(
    dependencies: Mapping[Dependency, DependencyStrength], columns: Sequence[str]
) -> dict[str, ColumnSet]:
    """Map each dependent column to its narrowest, lowest-cardinality determinant that does not create a cycle."""

    def sort_key(dependency: Dependency) -> tuple:
        key, column = dependency
        return (
            len(key),
            dependencies[dependency].key_count,
            sorted(map(columns.index, key)),
            columns.index(column),
        )

    equivalents = _find_equivalent_columns(dependencies, columns)
    determinants = {}
    for key, column in sorted(dependencies, key=sort_key):
        if (
            equivalents.isdisjoint(key)
            and column not in determinants
            and column not in _transitive_determinants(key, determinants)
        ):
            determinants[column] = key
    return determinants


def _discover_dependencies(
    df: DataFrame, tolerance: float, max_key_columns: int
) -> dict[Dependency, DependencyStrength]:
    """Find approximate functional dependencies with a level-wise search.

    A wider key is tested only if every subset with one column removed has enough repeated values and does not
    determine the removed column.
    """
    columns = df.columns
    distribution = estimate_value_distribution(df)
    measure = partial(measure_dependencies, df, null_keys=False, spread=distribution)
    baseline = measure(Dependency(frozenset(), name) for name in columns)
    # Any key appears to determine a near-constant column, so a key must beat the baseline of predicting the mode.
    baseline_error = {
        name: stats.violating_rows / max(stats.row_count, 1)
        for (_, name), stats in baseline.items()
    }
    # Floating-point columns are treated as measures and excluded from the candidate keys.
    keys = {
        frozenset([name])
        for name in df.drop(*cleaning.columns_of_type(df, "double", "float")).columns
    }
    dependencies: dict[Dependency, DependencyStrength] = {}

    for _ in range(max_key_columns):
        key_stats = measure(map(Dependency, keys))
        repeat_counts = {
            key: stats.repeats
            for (key, _), stats in key_stats.items()
            if stats.repeats >= max(MIN_REPEAT_SHARE * stats.row_count, 1)
        }
        determinants = _assign_determinants(dependencies, columns)
        max_violations = {
            Dependency(key, name): min(tolerance, baseline_error[name] / 2)
            * repeat_counts[key]
            for key in repeat_counts
            for name in columns
            if baseline_error[name]
            and name not in determinants
            and name not in _transitive_determinants(key, determinants)
        }
        dependencies |= find_approximate_dependencies(
            df, max_violations, null_keys=False, spread=distribution
        )

        equivalents = _find_equivalent_columns(dependencies, columns)
        wider_keys = {
            key | {name} for key in repeat_counts for name in columns if name not in key
        }
        keys = {
            key
            for key in wider_keys
            if equivalents.isdisjoint(key)
            and all(
                key - {name} in repeat_counts
                and Dependency(key - {name}, name) not in dependencies
                for name in key
            )
        }
    return dependencies


def _order_entities(
    dependencies: Mapping[Dependency, DependencyStrength], columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group dependent columns by assigned determinant, ordered by join depth from the fact table."""
    determinants = _assign_determinants(dependencies, columns)

    def depth(key: ColumnSet) -> int:
        return max(
            (depth(determinants[name]) + 1 for name in key if name in determinants),
            default=0,
        )

    keys = sorted(
        set(determinants.values()),
        key=lambda key: (depth(key), -len(key), sorted(map(columns.index, key))),
    )
    return {
        ",".join(sorted(key, key=columns.index)): [
            name for name in columns if determinants.get(name) == key
        ]
        for key in keys
    }


def discover_decomposition(
    flat_df: DataFrame,
    name: str,
    row_key: str,
    tolerance: float = DEFAULT_TOLERANCE,
    max_key_columns: int | None = None,
) -> Decomposition:
    """Detect the list columns and functional dependencies of a flat table.

    Only one summary row per candidate is collected to the driver.

    Determinants of any width are tested unless ``max_key_columns`` limits the search. Set it for tables with dozens
    of low-cardinality columns, since most of their combinations have repeated values.
    """
    if row_key not in flat_df.columns:
        raise InputError(f"{name} lacks its row key {row_key}")
    cleaning.validate_column_names(flat_df.columns)
    list_profiles = (
        find_list_columns({name: flat_df.drop(row_key)}).filter("is_list").collect()
    )
    list_columns = [
        column
        for column in flat_df.columns
        if column in {row.column_name for row in list_profiles}
    ]
    scalar_df = materialize(_clean_for_comparison(flat_df.drop(*list_columns))).drop(
        row_key
    )
    dependencies = _discover_dependencies(
        scalar_df, tolerance, max_key_columns or len(scalar_df.columns)
    )
    return Decomposition(
        name,
        row_key,
        dict(flat_df.dtypes),
        list_columns,
        _order_entities(dependencies, scalar_df.columns),
    )


def _most_frequent_rows(
    df: DataFrame, determinant: str, columns: Sequence[str]
) -> DataFrame:
    key = _key_columns(determinant)
    value_counts = (
        cleaning.drop_null_keys(df, key)
        .groupBy(*key, *columns)
        .agg(count("*").alias("_votes"))
    )
    variants = value_counts.withColumn("_values", struct(*columns))
    most_frequent = variants.groupBy(*key).agg(
        majority_vote("_values", "_votes").alias("_values")
    )
    return most_frequent.select(*key, "_values.*")


def decompose(flat_df: DataFrame, design: Decomposition) -> dict[str, DataFrame]:
    """Split a flat table into the tables defined by ``design.schema``."""
    cleaned_df = _clean_for_comparison(flat_df)
    entities = {
        design.table_for(key): _most_frequent_rows(cleaned_df, key, columns)
        for key, columns in design.entities.items()
    }
    tables = {
        **materialize_all(flat_df.sparkSession, entities),
        design.name: cleaned_df.select(*design.fact_columns),
    }
    for column in design.lists:
        tables[design.table_for(column)] = explode_list(
            flat_df, column, [design.row_key], column
        )
    for determinant, columns in design.entities.items():
        key = _key_columns(determinant)
        expected_df = tables[design.table_for(determinant)].select(
            *key, struct(*columns).alias("_usual")
        )
        match_expr = " AND ".join(
            f"{name} <=> _usual.{name}" for name in map(identifier, columns)
        )
        joined_df = lookup_join(
            cleaned_df.select(design.row_key, *key, *columns), expected_df, key
        )
        tables[design.exceptions_for(determinant)] = joined_df.filter(
            f"NOT ({match_expr})"
        ).select(design.row_key, *columns)
    return tables


def recompose(tables: Tables, design: Decomposition) -> DataFrame:
    """Reconstruct the flat table, with strings trimmed and list tokens joined by ``, ``."""
    df = tables[design.name]
    for key, columns in design.entities.items():
        overrides = tables[design.exceptions_for(key)].select(
            design.row_key, struct(*columns).alias("_own")
        )
        df = lookup_join(df, tables[design.table_for(key)], _key_columns(key)).join(
            overrides, design.row_key, "left"
        )
        values = {
            name: expr(f"IF(_own IS NULL, {identifier(name)}, _own.{identifier(name)})")
            for name in columns
        }
        df = materialize(df.withColumns(values).drop("_own"))
    for column in design.lists:
        tokens_expr = f"sort_array(collect_list(struct(token_no, {identifier(column)} AS token))).token"
        grouped = tables[design.table_for(column)].groupBy(design.row_key)
        list_df = grouped.agg(array_join(expr(tokens_expr), ", ").alias(column))
        df = df.join(list_df, design.row_key, "left")
    return df.select(*design.types)
