"""Reports on the redundancy that normalization removes and the constraint violations that would block a load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import union_with_label
from tablewright.operators.integrity import violation_counts
from tablewright.operators.lists import explode_all_tokens
from tablewright.plans.catalog.normalize import filter_keyed_records, normalized_tables
from tablewright.plans.catalog.schema import CATALOG, LIST_ENTITIES, list_columns
from tablewright.plans.hospital.normalize import SOURCE_COLUMNS
from tablewright.plans.sales.normalize import (
    parse_customer_lines,
    normalize_sales,
    read_customer_lines,
)
from tablewright.plans.sales.schema import CUSTOMERS, INVOICES, PRODUCTS, SALES
from tablewright.schema import Tables
from tablewright.sources.tables import InputTables
from tablewright.workspace import run_concurrently


def measure_entity_redundancy(inputs: Tables) -> DataFrame:
    """Count the distinct non-null keys of each extracted table and their occurrences in the flat source.

    Updating an entity changes one row in its normalized table, but every occurrence in the flat source.
    """
    records = filter_keyed_records(inputs["raw_titles"])
    lines = parse_customer_lines(inputs["raw_invoice_lines"])
    keys_by_table = {
        **{
            table.name: explode_all_tokens(records, list_columns(table), "name")
            for table in LIST_ENTITIES.values()
        },
        **{
            table.name: lines.select(table.id)
            for table in (CUSTOMERS, PRODUCTS, INVOICES)
        },
        **{
            table.name: inputs["raw_encounters"].select(key)
            for table, (key, *_) in SOURCE_COLUMNS.items()
        },
    }

    def summarize_occurrences(keys: DataFrame) -> DataFrame:
        key_counts = (
            drop_null_keys(keys.toDF("member"), "member")
            .groupBy("member")
            .agg(count("*").alias("places"))
        )
        return key_counts.selectExpr(
            "count(*) AS members",
            "count_if(places > 1) AS repeated_members",
            "coalesce(sum(places), 0) AS total_places",
            "coalesce(max(places), 0) AS most_places",
        )

    return union_with_label(
        {name: summarize_occurrences(keys) for name, keys in keys_by_table.items()},
        "table_name",
    )


def update_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many flat source values must be updated to change one entity, such as a product or patient."""
    return measure_entity_redundancy(InputTables(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the normalized rows that violate each declared constraint of the catalog and sales tables."""
    tasks = {
        "catalog": partial(normalized_tables, spark, data_dir),
        "sales": partial(normalize_sales, read_customer_lines(spark, data_dir)),
    }
    catalog, sales = run_concurrently(spark, tasks).values()
    return violation_counts(spark, {**catalog, **sales}, {**CATALOG, **SALES})
