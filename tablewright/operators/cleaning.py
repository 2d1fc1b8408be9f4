"""Row-level DataFrame cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.errors import InputError
from tablewright.functions.text import identifier, trim_whitespace
from tablewright.operators.frames import as_list


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns that have one of the given Spark types."""
    return [name for name, data_type in df.dtypes if data_type in types]


def validate_column_names(columns: Sequence[str]) -> None:
    """Raise an ``InputError`` for column names that cannot be used in derived table names and key lists."""
    if invalid_columns := [column for column in columns if set(column) & set(".,`")]:
        raise InputError(
            f"rename the columns {', '.join(invalid_columns)} first: dots, commas and backticks are not supported"
        )


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing whitespace from the given columns, or from all string columns by default."""
    names = columns_of_type(df, "string") if columns is None else columns
    return df.withColumns({name: trim_whitespace(name) for name in names})


def drop_null_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(
        " AND ".join(f"{identifier(name)} IS NOT NULL" for name in as_list(key))
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    names = columns_of_type(df, "double", "float")
    return df.withColumns(
        {name: expr(f"nanvl({identifier(name)}, NULL)") for name in names}
    )
