"""Atomically replace or append to a set of tables in a relational database.

Spark commits a JDBC write one partition at a time, and a retried task can insert duplicate rows. Rows are therefore
staged in ``<table>_incoming``, the row counts are validated, and one transaction then swaps or appends to all tables.
Swapping and creating tables are atomic where DDL is transactional, as in PostgreSQL, SQLite and Derby.
"""

import logging
import re
import tempfile
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConfigurationError, PublishError
from tablewright.schema import Schema, Table, Tables
from tablewright.sources import derby, sql_scripts
from tablewright.sources.sql_scripts import column_list
from tablewright.workspace import (
    run_concurrently,
    materialize,
    materialize_all,
    is_local_mode,
)

log = logging.getLogger(__name__)

URL_SETTING = "spark.tablewright.jdbc.url"

_STAGING_TABLE_TEMPLATE = "{}_incoming"
_MAX_LOAD_ATTEMPTS = 3
_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The driver jar must be on Spark's classpath or in ``spark.jars``.

    Attributes:
        properties: connection properties such as ``user`` and ``password``. ``driver`` is the JDBC driver class,
            which is only needed if it cannot be discovered through ``ServiceLoader``.
        connections: maximum number of concurrent connections writing to one table.
        attempts: maximum number of connection attempts, as the database may still be starting.
        pause_seconds: delay between connection attempts.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    attempts: int = 15
    pause_seconds: float = 3

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def address(self) -> str:
        """The URL without parameters or credentials, for log and error messages."""
        return re.sub(r"//[^/]*@", "//", re.split(r"[?;]", self.url)[0])


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-process Derby database for trial runs in local mode. It does not listen on a port."""
    if not is_local_mode(spark):
        raise ConfigurationError(
            "executors in other processes cannot see an embedded database; give a JDBC URL"
        )
    temp_dir = tempfile.mkdtemp(prefix="tablewright-derby-")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{temp_dir}/derby.log"
    )
    return Database(f"jdbc:derby:{temp_dir}/database;create=true", connections=2)


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.tablewright.jdbc.url``, or a new embedded one if it is unset."""
    url = spark.conf.get(URL_SETTING, None)
    return Database(url) if url else create_embedded_database(spark)


def _build_connection_error(database: Database, reason: str) -> PublishError:
    redacted_reason = reason.replace(database.url, database.address)
    return PublishError(
        f"cannot reach the database at {database.address}: {redacted_reason}"
    )


def _resolve_driver_class(spark: SparkSession, database: Database) -> str:
    """Find the JDBC driver class for the URL using Spark's class loader, the only one that sees ``spark.jars``."""
    if "driver" in database.properties:
        return database.properties["driver"]
    java = spark._jvm.java
    loader = spark._jvm.org.apache.spark.util.Utils.getContextOrSparkClassLoader()
    for driver in java.util.ServiceLoader.load(
        java.lang.Class.forName("java.sql.Driver"), loader
    ).iterator():
        if driver.acceptsURL(database.url):
            return driver.getClass().getName()
    raise _build_connection_error(
        database, "no JDBC jar accepts this URL; add one to spark.jars"
    )


def _build_jdbc_options(spark: SparkSession, database: Database) -> dict[str, str]:
    return {
        **database.properties,
        "driver": _resolve_driver_class(spark, database),
        "preferTimestampNTZ": "true",
    }


def _connect(spark: SparkSession, database: Database) -> JavaObject:
    driver_class = _resolve_driver_class(spark, database)
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        if key != "driver":
            properties.setProperty(key, value)
    try:
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            driver_class
        )
    except Py4JJavaError:
        raise _build_connection_error(
            database, f"cannot load {driver_class}; add its jar to spark.jars"
        ) from None
    for attempts_left in reversed(range(max(database.attempts, 1))):
        try:
            return spark._jvm.java.sql.DriverManager.getConnection(
                database.url, properties
            )
        except Py4JJavaError as error:
            last_error = _build_connection_error(
                database, str(error.java_exception.getMessage())
            )
        if attempts_left:
            log.warning("%s; trying %d more times", last_error, attempts_left)
            time.sleep(database.pause_seconds)
    raise last_error


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    """Yield a JDBC connection that commits on success and rolls back on any error."""
    connection = _connect(spark, database)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def _table_exists(connection: JavaObject, table: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    try:
        return result_set.next()
    finally:
        result_set.close()


def list_existing_tables(
    spark: SparkSession, database: Database, names: Iterable[str]
) -> list[str]:
    """Return the given table names that exist in the database."""
    with transaction(spark, database) as connection:
        return [name for name in names if _table_exists(connection, name)]


def _swap_staging_tables(
    spark: SparkSession, database: Database, names: Sequence[str]
) -> None:
    rename_sql = (
        "RENAME TABLE {} TO {}" if database.is_derby else "ALTER TABLE {} RENAME TO {}"
    )
    with transaction(spark, database) as connection:
        statement = connection.createStatement()
        for name in reversed(names):
            if _table_exists(connection, name):
                statement.executeUpdate(f"DROP TABLE {name}")
        for name in names:
            statement.executeUpdate(
                rename_sql.format(_STAGING_TABLE_TEMPLATE.format(name), name)
            )


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Push a query down to the database and return its result as a DataFrame."""
    reader = spark.read.format("jdbc").options(**_build_jdbc_options(spark, database))
    return reader.options(url=database.url, query=query).load()


def materialize_columns(
    spark: SparkSession, database: Database, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Materialize the given columns using a parallel JDBC read, range-partitioned on the table's integer key."""
    if not list_existing_tables(spark, database, [table.name]):
        raise PublishError(
            f"the database at {database.address} lacks the table {table.name}"
        )
    key = column_list(table.key)
    low, high = read_query(
        spark,
        database,
        f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table.name}",
    ).first()
    partition_args = (
        table.id,
        low or 0,
        (high or 0) + database.connections,
        database.connections,
    )
    options = {**_build_jdbc_options(spark, database), "fetchsize": str(_BATCH_SIZE)}
    return materialize(
        spark.read.jdbc(
            database.url, table.name, *partition_args, properties=options
        ).select(*columns)
    )


def _load_staging_table(database: Database, name: str, rows: DataFrame) -> None:
    expected_count = rows.count()
    staging_table = _STAGING_TABLE_TEMPLATE.format(name)
    writer = rows.write.options(
        numPartitions=database.connections, batchsize=_BATCH_SIZE
    )
    for _ in range(_MAX_LOAD_ATTEMPTS):
        writer.jdbc(
            database.url,
            staging_table,
            "overwrite",
            _build_jdbc_options(rows.sparkSession, database),
        )
        actual_count = read_query(
            rows.sparkSession, database, f"SELECT COUNT(*) AS n FROM {staging_table}"
        ).first()[0]
        if actual_count == expected_count:
            return
    raise PublishError(
        f"{staging_table} received {actual_count} rows instead of {expected_count}"
    )


def _load_staging_tables(
    spark: SparkSession, database: Database, tables: Tables
) -> None:
    for name in tables:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"not a plain table name: {name}")
    _connect(
        spark, database
    ).close()  # Wait until the database is reachable before any task connects.
    run_concurrently(
        spark,
        {
            name: partial(_load_staging_table, database, name, rows)
            for name, rows in tables.items()
        },
    )


def replace_tables(spark: SparkSession, database: Database, tables: Tables) -> None:
    """Replace database tables, which must be ordered parents first. On failure, the existing tables are unchanged.

    Pass materialized DataFrames: a lazy one is computed twice, with parallelism limited to the number of connections.
    """
    _load_staging_tables(spark, database, tables)
    _swap_staging_tables(spark, database, list(tables))


def append_tables(
    spark: SparkSession,
    database: Database,
    tables: Tables,
    schema: Schema,
    create: bool = False,
) -> None:
    """Append rows to a schema's tables in one transaction, parent tables first, matching columns by name.

    Existing rows, table definitions and constraints are preserved, and omitted columns get their defaults. If
    ``create`` is true, the tables are first created in the same transaction.

    Raises:
        PublishError: if the database rejects any row, in which case no target table is changed.
    """
    _load_staging_tables(
        spark, database, materialize_all(spark, {name: tables[name] for name in schema})
    )
    dialect = derby if database.is_derby else sql_scripts
    statements = [
        dialect.create_table_statement(table, schema)
        for table in schema.values()
        if create
    ]
    for name in schema:
        columns = column_list(tables[name].columns)
        staging = _STAGING_TABLE_TEMPLATE.format(name)
        statements += [
            f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging}",
            f"DROP TABLE {staging}",
        ]
    if database.url.startswith("jdbc:postgresql:"):
        statements += [
            sql_scripts.continue_serial_statement(table)
            for table in schema.values()
            if table.serial
        ]
    try:
        with transaction(spark, database) as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.execute(sql)
    except Py4JJavaError as error:
        reason = error.java_exception.getMessage()
        raise PublishError(
            f"the database at {database.address} refused the rows: {reason}"
        ) from None


def count_rows_and_nulls(
    spark: SparkSession, database: Database, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return a table's ``row_count`` and ``null_cells``, aggregated in the database to avoid transferring rows."""
    null_counts_sql = ", ".join(
        f'COUNT(CASE WHEN "{column}" IS NULL THEN 1 END) AS nulls_{index}'
        for index, column in enumerate(columns)
    )
    counts = read_query(
        spark, database, f"SELECT COUNT(*) AS n, {null_counts_sql} FROM {table}"
    )
    row_count, *null_counts = (f"bigint({name})" for name in counts.columns)
    return counts.selectExpr(
        f"{row_count} AS row_count", f"{' + '.join(null_counts)} AS null_cells"
    )
