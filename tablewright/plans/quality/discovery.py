"""Discover functional dependencies, foreign keys, candidate keys and normalized schemas from the source data."""

from dataclasses import asdict
from fractions import Fraction
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.operators.cleaning import columns_of_type, nan_to_null, trim_strings
from tablewright.operators.counting import row_counts
from tablewright.operators.dependencies import (
    measure_column_overlaps,
    measure_dependency_strengths,
)
from tablewright.operators.dependency_search import find_minimal_dependencies
from tablewright.operators.frames import inline_table, union_with_label
from tablewright.operators.integrity import verify_constraints
from tablewright.operators.key_search import find_approximate_keys
from tablewright.operators.synthesis import (
    DEFAULT_TOLERANCE,
    Decomposition,
    decompose,
    discover_decomposition,
    recompose,
)
from tablewright.plans.hospital.schema import CORE_COLUMNS
from tablewright.plans.quality.profiles import read_flat_sources
from tablewright.plans.sales.normalize import materialize_customer_lines
from tablewright.sources.filesystem import Location
from tablewright.sources.sql_scripts import SCHEMA_SCRIPT, create_table_script
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import InputTables, read_table
from tablewright.workspace import run_concurrently, repartition_if_needed

HOSPITAL_INPUTS = (
    "raw_encounters",
    "ward_stays",
    "medication_orders",
    "ward_rooms",
    "formulary",
)
MIN_KEY_UNIQUENESS = Fraction(95, 100)
MAX_VIOLATION_RATE = Fraction(1, 20)


def find_text_dependencies(df: DataFrame) -> DataFrame:
    """Measure the functional dependency for each ordered pair of string columns.

    ``nearly_holds`` is true if there are rows and at most 5% of them violate the dependency.
    """
    strengths = measure_dependency_strengths(
        trim_strings(df), list(permutations(columns_of_type(df, "string"), 2))
    )
    return strengths.withColumn(
        "nearly_holds", expr("row_count > 0 AND 20 * violating_rows <= row_count")
    )


def find_composite_dependencies(
    df: DataFrame, max_violation_rate: Fraction = MAX_VIOLATION_RATE
) -> DataFrame:
    """Find minimal approximate functional dependencies with a composite determinant. Null is treated as a value."""
    dependencies = [
        (
            ",".join(name for name in df.columns if name in determinant),
            dependent,
            counts.key_count,
            counts.violating_rows,
        )
        for (determinant, dependent), counts in find_minimal_dependencies(
            df, max_violation_rate
        ).items()
        if len(determinant) > 1
    ]
    output_schema = (
        "determinant string, dependent string, key_count bigint, violating_rows bigint"
    )
    return inline_table(df.sparkSession, sorted(dependencies), output_schema)


def find_candidate_keys(
    df: DataFrame, min_uniqueness: Fraction = MIN_KEY_UNIQUENESS
) -> DataFrame:
    """Find minimal column sets that are approximately unique. NaN is treated as null."""
    keys = [
        (",".join(name for name in df.columns if name in key), len(key), distinct_count)
        for key, distinct_count in find_approximate_keys(
            nan_to_null(df), df.columns, min_uniqueness
        ).items()
    ]
    return inline_table(
        df.sparkSession,
        keys,
        "key_columns string, column_count int, distinct_count bigint",
    )


def normalize_automatically(
    store: Snapshot,
    flat: DataFrame,
    name: str,
    row_key: str = "row_no",
    tolerance: float = DEFAULT_TOLERANCE,
    max_key_columns: int | None = None,
) -> DataFrame:
    """Decompose any flat table into third normal form (3NF), validate the keys, and publish the tables.

    Also writes ``schema.sql`` to the store. Returns one row per table with its key, columns, parents and row count.
    """
    decomposition = discover_decomposition(
        flat, name, row_key, tolerance, max_key_columns
    )
    schema = decomposition.schema
    staged = store.stage(
        replace=decompose(flat, decomposition), marks={"design": asdict(decomposition)}
    )
    verify_constraints(store.spark, staged, schema, keys_only=True)
    published = staged.publish()
    Location(store.spark, f"{store.root}/{SCHEMA_SCRIPT}").write_text(
        create_table_script(schema)
    )

    table_row_counts = row_counts({table: published[table] for table in schema})
    summary_rows = [
        (
            table.name,
            table.comment,
            ",".join(table.key),
            ",".join(table.columns),
            ",".join(table.parents),
            table_row_counts[table.name],
        )
        for table in schema.values()
    ]
    summary_schema = (
        "table_name string, content string, key_columns string, columns string, parent_tables string, "
        "row_count bigint"
    )
    return inline_table(store.spark, summary_rows, summary_schema)


def rebuild_flat_table(store: Snapshot) -> DataFrame:
    """Reconstruct the flat table decomposed by ``normalize_automatically``, using only the store's contents."""
    return recompose(store, Decomposition(**store.marks["design"]))


def dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate functional dependencies between invoice columns, which suggest tables to extract."""
    return find_text_dependencies(
        repartition_if_needed(
            read_table(spark, data_dir, "raw_invoice_lines"), "row_no"
        )
    )


def composite_dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice columns that depend on a combination of other columns and so belong under a composite key."""
    lines = materialize_customer_lines(read_table(spark, data_dir, "raw_invoice_lines"))
    return find_composite_dependencies(lines.drop("row_no"))


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely foreign keys between the hospital inputs, based on value overlap."""
    return measure_column_overlaps(InputTables(spark, data_dir, HOSPITAL_INPUTS))


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate primary keys among the nine core encounter columns."""
    return find_candidate_keys(
        repartition_if_needed(
            read_table(spark, data_dir, "raw_encounters"), "row_no"
        ).select(*CORE_COLUMNS)
    )


def third_normal_form_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each of the three flat sources without hand-written rules, and list the resulting tables."""
    tasks = {
        source: partial(
            normalize_automatically,
            create_scratch_store(spark, "synthesis"),
            df,
            source.removeprefix("raw_"),
        )
        for source, df in read_flat_sources(spark, data_dir).items()
    }
    return union_with_label(run_concurrently(spark, tasks), "source_table")
