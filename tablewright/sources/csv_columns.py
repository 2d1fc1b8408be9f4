"""Convert the records returned by ``tablewright.sources.csv_records`` into named, typed columns."""

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tablewright.errors import InputError
from tablewright.functions import parsing
from tablewright.functions.text import identifier, string_literal

# Null markers written by spreadsheets and DataFrame libraries. They must match the entire field.
DEFAULT_NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
EMPTY_ONLY_NULL_VALUES = ("",)

_RECORD_KEY = ("file_no", "record_no")
_IS_VALID_RECORD = "defect IS NULL AND size(fields) <= size(header)"


def _field_sql(header_sql: str) -> str:
    return f"get(fields, int(array_position(header, {header_sql})) - 1)"


def _value_sql(field_sql: str, null_values: Sequence[str]) -> str:
    return f"IF({field_sql} IN ({', '.join(map(string_literal, null_values))}), NULL, {field_sql})"


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the well-formed data records that have no more fields than their header."""
    return records.filter(f"record_no > 0 AND {_IS_VALID_RECORD}")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return records that are malformed or have too many fields, with their record key and rejection ``reason``."""
    reason_sql = (
        "coalesce('broken ' || defect, 'more fields than the header') AS reason"
    )
    return records.filter(f"NOT ({_IS_VALID_RECORD})").selectExpr(
        *_RECORD_KEY, reason_sql, "fields"
    )


def get_field_by_header(
    header: str, null_values: Sequence[str] = DEFAULT_NULL_VALUES
) -> Column:
    """Look up a field by header name; null if the header or record lacks it, or its value is in ``null_values``."""
    return expr(_value_sql(_field_sql(string_literal(header)), null_values))


def select_columns_by_header(
    records: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Select string columns using each file's own header. ``headers`` maps column names to header names."""
    headers_sql = ", ".join(map(string_literal, headers.values()))
    fields_sql = f"transform(array({headers_sql}), _name -> {_field_sql('_name')})"
    values_sql = f"transform({fields_sql}, _field -> {_value_sql('_field', DEFAULT_NULL_VALUES)})"
    df = records.withColumn("values", expr(values_sql))
    return df.selectExpr(
        *_RECORD_KEY,
        *(f"values[{i}] AS {identifier(name)}" for i, name in enumerate(headers)),
    )


def select_columns_by_position(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select and name string columns by position, ignoring the header."""
    value_exprs = (
        _value_sql(f"get(fields, {index})", DEFAULT_NULL_VALUES)
        for index in range(len(names))
    )
    return records.selectExpr(*_RECORD_KEY, *value_exprs).toDF(*_RECORD_KEY, *names)


def try_cast_column(column: str, data_type: str) -> Column:
    """Cast a string column leniently: ``17.0`` is accepted as an integer, and unparsable values become null."""
    if data_type in ("bigint", "int"):
        return parsing.parse_bigint(column).try_cast(data_type)
    parsers = {
        "double": parsing.number,
        "boolean": parsing.boolean,
        "date": parsing.date,
        "timestamp_ntz": parsing.timestamp,
    }
    return (
        col(identifier(column)) if data_type == "string" else parsers[data_type](column)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types."""
    return df.withColumns(
        {
            name: try_cast_column(name, dtype)
            for name, dtype in types.items()
            if dtype != "string"
        }
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer a type per header name, as ``(column_name, inferred_type, file_count, filled_count, first_place)`` rows.

    The type is the first of ``bigint``, ``double``, ``boolean`` and ``string`` that fits every non-null value
    in the valid records, or ``double`` if all values are null. ``first_place`` is the name's lowest position.
    """
    # For duplicate header names, use only the first occurrence, as ``get_field_by_header`` does.
    cells = (
        records.filter(f"record_no = 0 OR {_IS_VALID_RECORD}")
        .selectExpr("record_no", "header", "posexplode(fields) AS (place, field)")
        .filter("array_position(header, header[place]) = place + 1")
        .selectExpr(
            "header[place] AS column_name",
            "place",
            "record_no = 0 AS in_header",
            f"IF(record_no = 0, NULL, {_value_sql('field', DEFAULT_NULL_VALUES)}) AS value",
        )
    )
    column_stats = cells.groupBy("column_name").agg(
        count_if("in_header").alias("file_count"),
        F.count("value").alias("filled_count"),
        F.count(parsing.integer("value")).alias("integers"),
        F.count(parsing.number("value")).alias("numbers"),
        F.count(parsing.boolean("value")).alias("booleans"),
        F.min("place").alias("first_place"),
    )
    inferred_type_sql = """
        CASE filled_count WHEN 0 THEN 'double' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
                          WHEN booleans THEN 'boolean' ELSE 'string' END"""
    return column_stats.selectExpr(
        "column_name",
        f"{inferred_type_sql} AS inferred_type",
        "file_count",
        "filled_count",
        "first_place",
    )


def build_inferred_table(
    records: DataFrame, inferred_types: DataFrame, max_columns: int = 10_000
) -> DataFrame:
    """Return the valid records cast to the types from ``infer_types``. Columns missing from a file are null.

    Header names that are empty or collide case-insensitively with another column get a numeric suffix.

    Raises:
        InputError: if there are more than ``max_columns`` header names, e.g. because the files have no headers.
    """
    columns = inferred_types.orderBy("first_place", "column_name").take(max_columns + 1)
    if len(columns) > max_columns:
        raise InputError(
            f"the files have more than {max_columns} distinct header names"
        )
    used_names = {"", *_RECORD_KEY}
    headers, types = {}, {}
    for header, data_type, *_ in columns:
        candidates = chain([header], (f"{header}_{suffix}" for suffix in count(2)))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        headers[name], types[name] = header, data_type
    return cast_columns(
        select_columns_by_header(filter_valid_records(records), headers), types
    )


def build_text_table(records: DataFrame) -> DataFrame:
    """Return the valid records with one string column per header name, named as in ``build_inferred_table``."""
    header_names = records.filter("record_no = 0").selectExpr(
        "posexplode(header) AS (place, column_name)"
    )
    string_types = header_names.groupBy("column_name", lit("string")).agg(
        F.min("place").alias("first_place")
    )
    return build_inferred_table(records, string_types)
