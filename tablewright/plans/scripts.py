"""Export PostgreSQL scripts that create and populate the three normalized databases."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.frames import inline_table, union_with_label
from tablewright.operators.integrity import mark_rejected_rows
from tablewright.plans.all_sources import DATASETS
from tablewright.plans.catalog.flat_view import flat_view_postgres_query
from tablewright.plans.catalog.load import loadable_catalog, rejected_rows
from tablewright.plans.catalog.schema import FLAT_VIEW
from tablewright.plans.hospital.normalize import DEFAULT_RUN_TIME, normalize_hospital
from tablewright.plans.sales.publish import split_sales
from tablewright.plans.sales.schema import SALES
from tablewright.schema import Table, Tables
from tablewright.sources.flat import Source
from tablewright.sources.sql_scripts import write_database_scripts
from tablewright.sources.tables import read_table
from tablewright.workspace import run_concurrently, new_scratch_path

VIEWS = {"catalog": {FLAT_VIEW: flat_view_postgres_query()}}

_SUMMARY_SCHEMA = "object_name string, primary_key string, is_serial boolean, parents string, cascades string, insert_count bigint"


def _build_valid_tables(dataset: str, raw: DataFrame, run_time: datetime) -> Tables:
    """Build a dataset's tables, excluding rows that would be quarantined on load."""
    if dataset == "catalog":
        return loadable_catalog(raw, rejected_rows(raw))
    if dataset == "hospital":
        return normalize_hospital(raw, run_time)
    flagged_tables = mark_rejected_rows(
        raw.sparkSession, split_sales(raw.sparkSession, raw), SALES
    )
    return {
        name: df.filter("reason IS NULL").drop("reason")
        for name, df in flagged_tables.items()
    }


def _describe_table(table: Table) -> tuple[str, str, bool, str, str]:
    cascade_flags = {
        "update": any(field.follows_key for field in table.foreign_keys),
        "delete": any(field.cascade for field in table.foreign_keys),
    }
    cascades = ",".join(action for action, enabled in cascade_flags.items() if enabled)
    return (
        table.name,
        ",".join(table.key),
        table.serial,
        ",".join(sorted(table.parents)),
        cascades,
    )


def export_database_scripts(
    spark: SparkSession,
    dataset: str,
    source: Source,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write ``schema.sql`` and ``data.sql`` for one dataset, excluding rows that would violate a constraint.

    Returns one row per table and view, with its schema metadata and the number of INSERT statements in the files.
    """
    schema = DATASETS[dataset].loaded_schema
    views = VIEWS.get(dataset, {})
    tables = _build_valid_tables(
        dataset,
        DATASETS[dataset].layout.read(spark, source),
        run_time or datetime.now(),
    )
    insert_counts = write_database_scripts(spark, tables, schema, output_dir, views)
    summary = [
        (*_describe_table(table), insert_counts[name]) for name, table in schema.items()
    ]
    return inline_table(
        spark, summary + [(name, *[None] * 5) for name in views], _SUMMARY_SCHEMA
    )


def database_script_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DDL and data scripts for all three databases, and return a summary of each table and view."""
    output_dir = new_scratch_path(spark, "scripts")

    def export_dataset(name: str) -> DataFrame:
        source = read_table(spark, data_dir, DATASETS[name].input_table)
        return export_database_scripts(
            spark, name, source, f"{output_dir}/{name}", DEFAULT_RUN_TIME
        )

    return union_with_label(
        run_concurrently(
            spark, {name: partial(export_dataset, name) for name in DATASETS}
        ),
        "dataset",
    )
