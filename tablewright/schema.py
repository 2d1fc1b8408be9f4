"""Relational table definitions and constraints.

Spark does not enforce constraints on files, so they are declared once here and drive loading, auditing,
quarantining and cascading.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.functions.text import identifier


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        type: the Spark data type used to store the values.
        fits: a narrower SQL type that values must fit: ``varchar(n)``, ``smallint``, ``int``
            or ``decimal(p,s)``.
        check: a SQL CHECK condition, violated only when it evaluates to false.
        parent: the table that this foreign key references.
        cascade: whether the foreign key is ON DELETE CASCADE; otherwise this row blocks deleting its parent.
        follows_key: whether the foreign key is ON UPDATE CASCADE in a database.
        default: a SQL expression used when rows are appended without this column.
    """

    name: str
    type: str = "string"
    fits: str | None = None
    required: bool = False
    unique: bool = False
    check: str | None = None
    parent: str | None = None
    cascade: bool = False
    follows_key: bool = False
    default: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        serial: whether rows appended without a primary key get an auto-incremented one.
        joint_parents: the tables referenced through composite foreign keys, matched by column name.
    """

    name: str
    comment: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    serial: bool = False
    joint_parents: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id(self) -> str:
        """The primary key column. Only valid for single-column keys."""
        (column,) = self.key
        return column

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        """The names of the tables that this table references."""
        return [*(field.parent for field in self.foreign_keys), *self.joint_parents]

    @property
    def ddl(self) -> str:
        """The columns as a Spark DDL schema string."""
        return ", ".join(
            f"{identifier(field.name)} {field.type}" for field in self.fields
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({identifier(f.name)} AS {f.type}) AS {identifier(f.name)}"
                for f in self.fields
            )
        )


Schema = Mapping[str, Table]
Tables = Mapping[str, DataFrame]


def define_serial_table(
    name: str, comment: str, id_column: str, *fields: Field
) -> Table:
    """Define a table whose first column is an auto-incremented bigint primary key."""
    return Table(
        name, comment, (id_column,), (Field(id_column, "bigint"), *fields), serial=True
    )


def define_derived_table(
    name: str,
    comment: str,
    key: Sequence[str],
    column_types: Mapping[str, str],
    candidate_parents: Iterable[Table],
) -> Table:
    """Define a table with a foreign key to each of the ``candidate_parents`` whose full primary key it contains."""
    parents_by_key = {
        table.key: table.name
        for table in candidate_parents
        if set(table.key) <= column_types.keys()
    }
    fields = tuple(
        Field(column, data_type, parent=parents_by_key.get((column,)))
        for column, data_type in column_types.items()
    )
    composite_parents = tuple(
        parent for columns, parent in parents_by_key.items() if len(columns) > 1
    )
    return Table(name, comment, tuple(key), fields, joint_parents=composite_parents)


def declare(*tables: Table) -> dict[str, Table]:
    """Build a schema keyed by table name. Parents must precede their children, so this is also the load order."""
    schema: dict[str, Table] = {}
    for table in tables:
        for parent in table.parents:
            if parent not in schema:
                raise ValueError(f"{table.name} is declared before its parent {parent}")
        schema[table.name] = table
    return schema


def group_by_dependency_level(schema: Schema) -> list[list[Table]]:
    """Group tables into levels that reference only earlier levels, so each level's tables can load in parallel."""
    depth: dict[str, int] = {}
    for table in schema.values():
        depth[table.name] = max(
            (depth[parent] + 1 for parent in table.parents), default=0
        )
    return [
        [table for table in schema.values() if depth[table.name] == level]
        for level in sorted(set(depth.values()))
    ]


def get_referencing_fields(schema: Schema, parent: str) -> list[tuple[Table, Field]]:
    """Return a ``(table, field)`` pair for each foreign key that references ``parent``."""
    return [
        (table, field)
        for table in schema.values()
        for field in table.foreign_keys
        if field.parent == parent
    ]
