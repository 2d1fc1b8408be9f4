"""Read a flat source from a DataFrame, Parquet, or CSV with a header row."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    concat,
    expr,
    lit,
    size,
    when,
)

from tablewright.errors import InputError
from tablewright.operators.numbering import limit_by_position
from tablewright.sources import csv_columns
from tablewright.sources.csv_records import read_csv_records
from tablewright.sources.filesystem import Location
from tablewright.sources.tables import read_parquet, require_columns
from tablewright.workspace import materialize

Source = DataFrame | str


@dataclass(frozen=True)
class FlatFormat:
    """The schema and CSV read options of a flat source.

    Attributes:
        types: ordered mapping of the required data columns to their types. Other columns are ignored.
        headers: mapping of column names to CSV header names, where they differ.
        by_position: whether to match CSV columns by position instead of by header name.
    """

    name: str
    types: Mapping[str, str]
    encoding: str = "utf-8"
    headers: Mapping[str, str] = field(default_factory=dict)
    by_position: bool = False

    @property
    def all_headers(self) -> dict[str, str]:
        return {name: self.headers.get(name, name) for name in self.types}

    def from_records(self, records: DataFrame) -> DataFrame:
        """Return the valid CSV records as ``file_no``, ``record_no`` and the typed data columns."""
        valid_records = csv_columns.filter_valid_records(records)
        if self.by_position:
            raw_df = csv_columns.select_columns_by_position(
                valid_records, list(self.types)
            )
        else:
            raw_df = csv_columns.select_columns_by_header(
                valid_records, self.all_headers
            )
        return csv_columns.cast_columns(raw_df, self.types)

    def read(
        self, spark: SparkSession, source: Source, limit: int | None = None
    ) -> DataFrame:
        """Read the source as ``row_no`` and the data columns, keeping only the first ``limit`` rows if given.

        DataFrame and Parquet sources must include ``row_no``, a unique integer that defines the source order.
        For CSV, it is derived from each record's position in the files.

        Raises:
            InputError: if the source or one of its columns is missing, or a CSV record within the limit
                cannot be parsed.
        """
        if not isinstance(source, DataFrame):
            location = Location(spark, source).require(f"{self.name} input")
            if not (
                location.path.endswith(".parquet") or location.last_name("*.parquet")
            ):
                return self._read_csv(spark, location.path, limit)
            source = read_parquet(spark, location.path)
        require_columns(
            source.columns, ["row_no", *self.types], f"the {self.name} input"
        )
        df = source.select("row_no", *self.types)
        return (
            df if limit is None else materialize(limit_by_position(df, "row_no", limit))
        )

    def _read_csv(self, spark: SparkSession, path: str, limit: int | None) -> DataFrame:
        records = read_csv_records(
            spark, path, self.encoding, per_file=False, at_least=limit
        )
        if limit is not None:
            first_records = limit_by_position(
                records.filter("record_no > 0"), "record_no", limit
            )
            records = materialize(
                records.filter("record_no = 0").unionByName(first_records)
            )
        self._check(records, path)
        return materialize(
            self.from_records(records)
            .drop("file_no")
            .withColumnRenamed("record_no", "row_no")
        )

    def _check(self, records: DataFrame, path: str) -> None:
        """Raise on the first invalid header or record to prevent silent data loss."""
        if self.by_position:
            has_wrong_column_count = size("header") != len(self.types)
            header_error = when(
                has_wrong_column_count, f"does not have {len(self.types)} columns"
            )
        else:
            missing_headers = array_except(
                lit(list(self.all_headers.values())), "header"
            )
            missing_message = concat(
                lit("lacks the columns "), array_join(missing_headers, ", ")
            )
            header_error = when(size(missing_headers) > 0, missing_message)
        error_message = (
            when(expr("record_no = 0"), header_error)
            .when(expr("defect = 'encoding'"), f"is not valid {self.encoding}")
            .when(
                expr("defect = 'quoting'"),
                "has a quoted field that does not end properly",
            )
            .when(
                expr("size(fields) > size(header)"),
                "has a record with more fields than its header",
            )
        )
        errors = records.select("record_no", error_message.alias("problem")).filter(
            "problem IS NOT NULL"
        )
        if first_error := errors.orderBy("record_no").first():
            line_suffix = (
                f" at line {first_error.record_no}" if first_error.record_no else ""
            )
            raise InputError(
                f"the {self.name} input {path} {first_error.problem}{line_suffix}"
            )
