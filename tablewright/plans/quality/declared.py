"""Normalize any flat table using declared functional dependencies, and report the rejected rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tablewright.operators.cleaning import nan_to_null, validate_column_names
from tablewright.operators.counting import row_counts
from tablewright.operators.declared_split import (
    DeclaredDependencies,
    design_tables,
    first_rows,
    find_unrepresented_rows,
)
from tablewright.operators.frames import union_all, union_with_label
from tablewright.plans.hospital.schema import CORE_COLUMNS
from tablewright.plans.sales.normalize import materialize_customer_lines
from tablewright.schema import Table
from tablewright.sources.filesystem import Location
from tablewright.sources.sql_scripts import SCHEMA_SCRIPT, create_table_script
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table, require_columns
from tablewright.workspace import run_concurrently

SALES_DEPENDENCIES = (
    (("invoice_no", "stock_code"), ("quantity", "unit_price")),
    ("stock_code", "description"),
    ("invoice_no", ("invoice_date", "customer_id", "country")),
    ("customer_id", "country"),
)
ENCOUNTER_DEPENDENCIES = (
    ("encounter_id", CORE_COLUMNS),
    ("patient_id", ("age", "gender", "icu_admit_source")),
    ("hospital_id", "apache_3j_bodysystem"),
)


def rejects_table_name(table_name: str) -> str:
    """Return the name of the rejects table that lists a table's conflicting and null-key rows."""
    return f"{table_name}_problems"


def _dependency_columns(table: Table) -> list[Column]:
    non_key_columns = table.columns[len(table.key) :]
    return [
        lit(",".join(table.key)).alias("key_columns"),
        lit(",".join(non_key_columns)).alias("other_columns"),
    ]


def split_by_dependencies(
    store: Snapshot,
    flat: DataFrame,
    dependencies: DeclaredDependencies,
    name: str,
    position: str = "row_no",
) -> DataFrame:
    """Publish one table per declared determinant, each with a rejects table of conflicting and null-key rows.

    NaN is treated as null, and columns not in any dependency are ignored. Also writes ``schema.sql`` to the store.
    Returns one row per table with its columns, row count, and counts of rejected rows and conflicting keys.

    Args:
        dependencies: (determinant, dependents) pairs, where each side is one or more columns.
        position: a unique column that defines the row order.
    """
    require_columns(flat.columns, [position], name)
    schema = design_tables(dict(flat.drop(position).dtypes), dependencies, name)
    declared_columns = list(
        dict.fromkeys(column for table in schema.values() for column in table.columns)
    )
    validate_column_names(declared_columns)
    df = nan_to_null(flat.select(position, *declared_columns))
    staged = store.stage(
        replace={
            table.name: first_rows(df, table, position) for table in schema.values()
        }
    )

    def find_rejects(table: Table) -> DataFrame:
        return find_unrepresented_rows(df, table, staged[table.name], position).select(
            "*", *_dependency_columns(table)
        )

    published = staged.commit(
        replace={
            rejects_table_name(table.name): find_rejects(table)
            for table in schema.values()
        }
    )
    Location(store.spark, f"{store.root}/{SCHEMA_SCRIPT}").write_text(
        create_table_script(schema)
    )
    table_row_counts = row_counts({table: published[table] for table in schema})

    def summarize_table(table: Table) -> DataFrame:
        reject_counts = (
            published[rejects_table_name(table.name)].groupBy("problem", "key").count()
        )
        return reject_counts.agg(
            *_dependency_columns(table),
            lit(table_row_counts[table.name]).cast("bigint").alias("row_count"),
            expr(
                "coalesce(sum(count) FILTER (WHERE problem = 'keyless'), 0) AS keyless_rows"
            ),
            expr(
                "coalesce(sum(count) FILTER (WHERE problem = 'overruled'), 0) AS overruled_rows"
            ),
            expr("count_if(problem = 'overruled') AS conflicting_keys"),
        )

    return union_all(map(summarize_table, schema.values()))


def normalize_by_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer invoice lines and encounters by their declared dependencies, and count the rejected rows."""
    lines = materialize_customer_lines(read_table(spark, data_dir, "raw_invoice_lines"))
    sources = {
        "raw_invoice_lines": (lines, SALES_DEPENDENCIES),
        "raw_encounters": (
            read_table(spark, data_dir, "raw_encounters"),
            ENCOUNTER_DEPENDENCIES,
        ),
    }
    tasks = {
        source: partial(
            split_by_dependencies,
            create_scratch_store(spark, "split"),
            *split_args,
            source.removeprefix("raw_"),
        )
        for source, split_args in sources.items()
    }
    return union_with_label(run_concurrently(spark, tasks), "source_table")
