"""Export tables as CSV that other tools can load, and read those exports back.

Each table is a directory of UTF-8 part files, each with its own header. Nulls are written as empty fields, embedded
quotes are doubled, and nothing is trimmed or backslash-escaped. Empty strings are therefore read back as null.
"""

from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.formatting import TIME_FORMAT
from tablewright.schema import Tables
from tablewright.sources.exports import new_export
from tablewright.sources.filesystem import Location
from tablewright.workspace import run_concurrently

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "timestampNTZFormat": TIME_FORMAT,
}
# A part file with quoted newlines is read by a single task, so cap the size of each file.
ROWS_PER_PART = 2_000_000


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for this CSV dialect. Call ``save(path)`` on it to write the files."""
    # With a single column, an unquoted null would be an empty line, which readers skip.
    is_single_column = len(df.columns) == 1
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        quoteAll=is_single_column,
        emptyValue='""' if is_single_column else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_PART,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read an exported table with the given schema, or as string columns named by its header.

    The read fails if a part file has a mismatched header or a malformed record.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(Location(spark, path).require("CSV table").path, schema=schema)


def export_tables(
    spark: SparkSession, tables: Tables, path: str
) -> dict[str, DataFrame]:
    """Replace the export at ``path`` with these tables, and return DataFrames that read the written files."""
    with new_export(spark, path) as version_dir:

        def export_table(name: str) -> DataFrame:
            create_csv_writer(tables[name]).save(f"{version_dir}/{name}")
            return read_csv(spark, f"{version_dir}/{name}", tables[name].schema)

        return run_concurrently(
            spark, {name: partial(export_table, name) for name in tables}
        )
