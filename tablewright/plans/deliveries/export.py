"""Round-trip check that a CSV export preserves special characters."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.csv_tables import export_tables
from tablewright.sources.tables import read_table
from tablewright.workspace import new_scratch_path


def export_and_read_back(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite the export in ``output_dir`` with a single table and read it back.

    Values are preserved, except that empty strings become null. No data from a previous export remains.
    """
    return export_tables(df.sparkSession, {table_name: df}, output_dir)[table_name]


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalog, which contains quotes, newlines and backslashes, and read it back."""
    return export_and_read_back(
        read_table(spark, data_dir, "raw_titles"),
        new_scratch_path(spark, "export"),
        "titles",
    )
