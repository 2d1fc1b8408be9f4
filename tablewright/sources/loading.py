"""Load DataFrames and CSV tables into the declared tables of a store."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from tablewright.errors import InputError
from tablewright.functions.text import identifier, string_literal
from tablewright.operators.frames import inline_table
from tablewright.operators.integrity import verify_constraints
from tablewright.operators.numbering import (
    get_max_id,
    with_file_row_number,
    with_row_number,
)
from tablewright.schema import Schema, Table
from tablewright.sources.csv_columns import EMPTY_ONLY_NULL_VALUES, get_field_by_header
from tablewright.sources.csv_records import read_csv_records
from tablewright.sources.csv_tables import read_csv
from tablewright.sources.exports import current_export
from tablewright.sources.filesystem import Location
from tablewright.sources.store import Snapshot
from tablewright.workspace import run_concurrently

log = logging.getLogger(__name__)


def get_last_serial_id(store: Snapshot, table: Table) -> int:
    """Return the table's highest serial id, or 0 if the table is not in the store."""
    return get_max_id(store[table.name], table.id) if table.name in store else 0


def fill_omitted_columns(
    df: DataFrame, table: Table, order_by: str | None = None, last_id: int = 0
) -> DataFrame:
    """Conform ``df`` to the table's schema, filling omitted columns with defaults. Explicit nulls are preserved.

    An omitted serial id is generated from ``last_id + 1``, ordered by ``order_by``, a unique integer column.
    """
    if table.serial and table.id not in df.columns:
        if order_by is None:
            raise ValueError(
                f"rows for {table.name} need either {table.id} or a position to number them by"
            )
        df = with_row_number(df, order_by, table.id, last_id)
    omitted_fields = [field for field in table.fields if field.name not in df.columns]
    return table.conform(
        df.withColumns(
            {field.name: expr(field.default or "NULL") for field in omitted_fields}
        )
    )


def insert_rows(
    store: Snapshot, table: Table, df: DataFrame, order_by: str | None = None
) -> Snapshot:
    """Append a DataFrame to a declared table by column name, creating the table if it does not exist."""
    last_id = get_last_serial_id(store, table) if table.serial else 0
    return store.commit(
        append={table.name: fill_omitted_columns(df, table, order_by, last_id)}
    )


def _cast_strict(table: Table, column: str) -> Column:
    value = identifier(column)
    data_type = table[column].type
    error_sql = f"concat({string_literal(f'{table.name}.{column} is not a {data_type}: ')}, {value})"
    return expr(
        f"IF({value} IS NULL, NULL, coalesce(try_cast({value} AS {data_type}), raise_error({error_sql})))"
    )


def _needs_generated_ids(table: Table, header: list[str]) -> bool:
    unknown_columns = [name for name in header if name not in table.columns]
    if unknown_columns:
        raise InputError(
            f"{table.name} has no columns named {', '.join(unknown_columns)}"
        )
    return table.serial and table.id not in header


def _read_part_files(
    spark: SparkSession, path: str, table: Table, last_id: int
) -> DataFrame:
    df = read_csv(spark, path)
    if not _needs_generated_ids(table, df.columns):
        return df
    if len(df.inputFiles()) == 1:
        # Part files are never split, so a single file is read as partition 0 and its ids are consecutive from zero.
        return df.withColumn(table.id, monotonically_increasing_id() + (last_id + 1))
    return with_file_row_number(df, table.id, last_id)


def _read_file(spark: SparkSession, path: str, table: Table, last_id: int) -> DataFrame:
    records = read_csv_records(spark, path)
    if (
        bad_record := records.filter(
            "defect IS NOT NULL OR size(fields) <> size(header)"
        )
        .select("record_no")
        .first()
    ):
        raise InputError(
            f"record {bad_record.record_no} of {path} is damaged or does not match the header"
        )
    header = records.filter("record_no = 0").first().header
    columns = [
        get_field_by_header(name, EMPTY_ONLY_NULL_VALUES).alias(name) for name in header
    ]
    if _needs_generated_ids(table, header):
        columns.append(expr(f"record_no + {last_id}").alias(table.id))
    return records.filter("record_no > 0").select(*columns)


def _read_typed_table(
    spark: SparkSession, input_dir: Location, table: Table, last_id: int
) -> DataFrame:
    parts_dir = input_dir / table.name
    csv_file = input_dir / f"{table.name}.csv"
    if parts_dir.exists():
        df = _read_part_files(spark, parts_dir.path, table, last_id)
    elif csv_file.exists():
        df = _read_file(spark, csv_file.path, table, last_id)
    else:
        log.warning(
            "no CSV for table %s in %s; skipping it", table.name, input_dir.path
        )
        return inline_table(spark, [], table.ddl)
    return fill_omitted_columns(
        df.select(*(_cast_strict(table, name).alias(name) for name in df.columns)),
        table,
    )


def stage_csv_tables(
    store: Snapshot, path: str, schema: Schema, append: bool = False
) -> Snapshot:
    """Stage a directory of CSV tables, parents first, and return the unpublished snapshot after checking constraints.

    Each table is a ``<name>.csv`` file or a ``<name>`` directory of part files; missing tables are skipped with a
    warning. Columns are matched by header name, empty fields are null, omitted columns get their defaults, and an
    omitted serial id is generated in file order.

    Args:
        append: append to the existing tables instead of recreating them.

    Raises:
        InputError: if the directory is missing or a header does not match its table's schema.
        IntegrityError: if the loaded tables would violate a constraint.
    """
    spark = store.spark
    location = current_export(spark, path)

    def read_table(table: Table) -> DataFrame:
        return _read_typed_table(
            spark,
            location,
            table,
            get_last_serial_id(store, table) if append and table.serial else 0,
        )

    tables = run_concurrently(
        spark, {name: partial(read_table, table) for name, table in schema.items()}
    )
    staged_snapshot = store.stage_schema(tables, schema, append)
    verify_constraints(spark, staged_snapshot, schema)
    return staged_snapshot


def load_csv_tables(
    store: Snapshot, path: str, schema: Schema, append: bool = False
) -> Snapshot:
    """Stage CSV tables with ``stage_csv_tables`` and publish them atomically."""
    return stage_csv_tables(store, path, schema, append).publish()
