"""Register stored tables in the Spark catalog so they can be queried by name.

Spark's catalog is not transactional, so all names are validated up front, existing tables have their location updated
instead of being dropped where possible, and every step registers a rollback action. The tables are external, so no
step deletes data.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablewright.errors import PublishError
from tablewright.functions.text import identifier, string_literal
from tablewright.schema import Field, Schema, Table, Tables
from tablewright.sources.filesystem import Location
from tablewright.sources.store import Snapshot


def qualify_name(database: str, name: str) -> str:
    """Return the database-qualified name of a table or view, quoted for Spark SQL."""
    return f"{identifier(database)}.{identifier(name)}"


def _column_definition(field: Field) -> str:
    comment = f" COMMENT {string_literal(field.comment)}" if field.comment else ""
    return f"{identifier(field.name)} {field.type}{comment}"


def _matches_table_schema(table: Table, actual_schema: StructType) -> bool:
    actual_fields = [
        (col.name, col.dataType.simpleString(), col.metadata.get("comment"))
        for col in actual_schema
    ]
    return actual_fields == [
        (field.name, field.type, field.comment) for field in table.fields
    ]


def _register_external_table(
    spark: SparkSession,
    name: str,
    table: Table,
    path: str,
    exists: bool,
    rollback: ExitStack,
) -> None:
    location = string_literal(Location(spark, path).uri)
    if exists:
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        metadata_matches = (details["Provider"], details.get("Comment")) == (
            "parquet",
            table.comment,
        )
        if metadata_matches and _matches_table_schema(table, spark.table(name).schema):
            rollback.callback(
                spark.sql,
                f"ALTER TABLE {name} SET LOCATION {string_literal(details['Location'])}",
            )
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        rollback.callback(spark.sql, spark.sql(f"SHOW CREATE TABLE {name}").first()[0])
    rollback.callback(spark.sql, f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(map(_column_definition, table.fields))}) USING parquet "
        f"COMMENT {string_literal(table.comment)} LOCATION {location}"
    )


def _create_or_replace_view(
    spark: SparkSession, name: str, query: str, exists: bool, rollback: ExitStack
) -> None:
    if exists:
        rollback.callback(spark.sql, spark.sql(f"SHOW CREATE TABLE {name}").first()[0])
    rollback.callback(spark.sql, f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _list_existing_names(
    spark: SparkSession, database: str, expected_types: Mapping[str, str]
) -> set[str]:
    existing = {
        name
        for name in expected_types
        if spark.catalog.tableExists(qualify_name(database, name))
    }
    for name in sorted(existing):
        if (
            actual_type := spark.catalog.getTable(
                qualify_name(database, name)
            ).tableType
        ) != expected_types[name]:
            raise PublishError(
                f"refusing to drop {database}.{name}: its type is {actual_type}, not {expected_types[name]}"
            )
    return existing


@contextmanager
def registered(
    store: Snapshot,
    schema: Schema,
    database: str,
    views: Mapping[str, str] | None = None,
) -> Iterator[Tables]:
    """Register a snapshot or draft as external tables with types and comments, and create ``views`` over them.

    If registration or the ``with`` block fails, the catalog changes are rolled back. Publishing a draft inside the
    block therefore updates both the store and the database, or neither. Each table must be in a single directory.

    Raises:
        PublishError: If a name belongs to an object of another type, such as a managed table. That object is not
            modified.
    """
    spark, views = store.spark, views or {}
    existing = _list_existing_names(
        spark,
        database,
        dict.fromkeys(schema, "EXTERNAL") | dict.fromkeys(views, "VIEW"),
    )
    with ExitStack() as rollback:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}")
        for name, table in schema.items():
            (path,) = store.folders(name)
            _register_external_table(
                spark,
                qualify_name(database, name),
                table,
                path,
                name in existing,
                rollback,
            )
        for name, query in views.items():
            _create_or_replace_view(
                spark, qualify_name(database, name), query, name in existing, rollback
            )
        yield {
            name: spark.table(qualify_name(database, name))
            for name in [*schema, *views]
        }
        rollback.pop_all()


def create_catalog_tables(store: Snapshot, schema: Schema, database: str) -> Tables:
    """Register a published snapshot's tables, first compacting any that span multiple directories."""
    tables_to_compact = {
        name: store[name] for name in schema if len(store.folders(name)) > 1
    }
    draft = store.stage(replace=tables_to_compact)
    with registered(draft, schema, database) as tables:
        if tables_to_compact:
            draft.publish()
    return tables
