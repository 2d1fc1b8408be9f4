"""Helpers for building inputs and comparing results."""

import csv
import io
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.operators.frames import inline_table
from tablewright.sources.tables import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dict rows using a standard input schema. Missing columns are null."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_single_column_df(spark, values, data_type="string"):
    """Create a DataFrame with a ``value`` column and a zero-based ``position`` index."""
    return inline_table(spark, enumerate(values), f"position bigint, value {data_type}")


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_inputs(data_dir, tables, on_top_of=None):
    for table_name, rows in tables.items():
        base_rows = read_rows(on_top_of, table_name) if on_top_of else []
        pq.write_table(
            create_arrow_table(table_name, [*rows, *base_rows]),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return f"{value:.12g}" if isinstance(value, float) else value


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison, treating NaNs as equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def to_table_multisets(tables):
    return {name: to_multiset(rows) for name, rows in tables.items()}


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def adapt_ddl_for_duckdb(ddl):
    """Strip the identity and cascade clauses that DuckDB does not support from a DDL script."""
    return re.sub(
        " GENERATED BY DEFAULT AS IDENTITY| ON (UPDATE|DELETE) CASCADE", "", ddl
    )


def parse_csv(content, encoding="utf-8-sig"):
    """Parse CSV bytes with the standard library reader and return the non-empty records."""
    return [
        record
        for record in csv.reader(io.StringIO(content.decode(encoding), newline=""))
        if record
    ]


def write_csv_file(path, header, records, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows([header, *records])
    return str(path)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
