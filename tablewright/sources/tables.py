"""Schemas and readers for the standard input tables, each stored as a ``<name>.parquet`` file or directory.

The first column of every table is a row number in source order, possibly with gaps. It is unique, except
in the feeds (``title_updates``, ``ward_stays``, ``medication_orders``), which may deliver duplicate rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import InputError
from tablewright.sources.filesystem import Location

_CATALOG_RECORD_SCHEMA = (
    "show_id string, show_type string, title string, director string, cast_names string, country string, "
    "date_added string, release_year int, rating string, duration string, listed_in string, "
    "description string"
)

INPUT_SCHEMAS = {
    "raw_titles": f"row_no bigint, {_CATALOG_RECORD_SCHEMA}",
    "raw_invoice_lines": (
        "row_no bigint, invoice_no string, stock_code string, description string, quantity string, "
        "invoice_date string, unit_price string, customer_id string, country string"
    ),
    "raw_encounters": (
        "row_no bigint, encounter_id bigint, patient_id bigint, hospital_id bigint, age double, "
        "gender string, icu_id bigint, icu_admit_source string, apache_3j_bodysystem string, "
        "pre_icu_los_days double, weight_kg double, heart_rate double, mean_pressure double, "
        "resp_rate double, temp_c double, creatinine double, risk_prob double"
    ),
    "csv_files": "file_no bigint, feed string, file_name string, file_bytes binary",
    "title_updates": f"update_no bigint, exported_at timestamp_ntz, {_CATALOG_RECORD_SCHEMA}",
    "title_links": (
        "link_no bigint, show_id string, link_kind string, link_name string, credit_order int, "
        "is_primary boolean"
    ),
    "catalog_edits": (
        "edit_no bigint, edit_kind string, entity string, old_name string, new_name string, new_id bigint"
    ),
    "ward_stays": (
        "stay_id bigint, patient_id bigint, room_number string, admitted_at timestamp_ntz, "
        "discharged_at timestamp_ntz, reason string"
    ),
    "medication_orders": (
        "order_no bigint, stay_id bigint, ordered_at timestamp_ntz, brand_name string, dose string, "
        "frequency string, duration_days int"
    ),
    "ward_rooms": "icu_id bigint, room_number string, room_type string, room_state string",
    "formulary": "medication_id bigint, brand_name string, ingredient string, presentation string",
}

FLAT_SOURCES = ("raw_titles", "raw_invoice_lines", "raw_encounters")


def get_data_columns(name: str) -> dict[str, str]:
    """Return an input table's column names and types in schema order, excluding the row number."""
    return dict(column.split() for column in INPUT_SCHEMAS[name].split(",")[1:])


def require_columns(
    actual_columns: Sequence[str], required_columns: Sequence[str], source_name: str
) -> None:
    """Raise an ``InputError`` listing any required columns that are missing from the source."""
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise InputError(f"{source_name} lacks the columns {', '.join(missing)}")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, raising ``InputError`` if the path does not exist."""
    return spark.read.parquet(Location(spark, path).require("input table").path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


class InputTables(Mapping[str, DataFrame]):
    """A lazily loaded mapping of the standard input tables in ``data_dir``, optionally limited to ``names``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        names: Sequence[str] = tuple(INPUT_SCHEMAS),
    ):
        self._names = names
        self._open = cache(partial(read_table, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a stream with its declared schema. New files are picked up in micro-batches."""
    location = Location(spark, f"{data_dir}/{name}.parquet").require("input table")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob, so read a single file through a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if location.is_file() else location.path
    )
