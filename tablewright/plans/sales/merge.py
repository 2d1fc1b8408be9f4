"""Incremental merge of new invoice files into the stored sales tables.

The five normalized tables keep only one description per product, which is not enough to detect when new
lines change the most frequent one. The store therefore also keeps ``description_votes``, the line count per
stock code and description. Each merge appends its counts and recomputes only the affected stock codes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.dimensions import find_new_members
from tablewright.operators.grouping import majority_vote
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import get_max_id, number_sorted
from tablewright.plans.deliveries.feeds import read_feed
from tablewright.plans.sales import normalize
from tablewright.plans.sales.schema import (
    COUNTRIES,
    CUSTOMERS,
    INVOICES,
    ITEMS,
    PRODUCTS,
    SALES,
    SALES_FORMAT,
)
from tablewright.schema import Table
from tablewright.sources.csv_columns import rejected_records
from tablewright.sources.csv_records import parse_records_from_table
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize

DESCRIPTION_COUNTS = "description_votes"
MERGED_FILES = "merged_files"
REJECTED_RECORDS = "rejected_records"


def _votes(lines: DataFrame, merged: bool) -> DataFrame:
    counts = (
        drop_null_keys(lines, "stock_code")
        .groupBy(*PRODUCTS.columns)
        .agg(count("*").alias("lines"))
    )
    return counts.withColumn("merged", lit(merged))


def initialize_sales_store(store: Snapshot, lines: DataFrame) -> Snapshot:
    """Write the five normalized tables and the description counts needed by later merges."""
    tables = {
        **normalize.normalize_sales(lines),
        DESCRIPTION_COUNTS: _votes(lines, merged=False),
    }
    return store.commit(
        replace={**tables, MERGED_FILES: store.spark.range(0).toDF("file_no")}
    )


def merge_invoice_files(store: Snapshot, files: DataFrame) -> Snapshot:
    """Merge a DataFrame of invoice files (``file_no``, ``file_bytes``), skipping files already merged.

    Item IDs continue from the current maximum, in file and record order. New invoices, customers and countries
    are inserted; existing ones are unchanged. Products are upserted with their most frequent description.
    """
    store.require(*SALES, DESCRIPTION_COUNTS, MERGED_FILES)
    files = files.join(store[MERGED_FILES], "file_no", "left_anti")
    records = materialize(parse_records_from_table(files, SALES_FORMAT.encoding))
    new_lines = normalize.parse_customer_lines(SALES_FORMAT.from_records(records))
    lines = number_sorted(
        new_lines,
        ["file_no", "record_no"],
        "row_no",
        get_max_id(store[ITEMS.name], ITEMS.id),
    )

    country_names = lines.select(col("country").alias("country_name"))
    new_countries = find_new_members(
        store[COUNTRIES.name], country_names, "country_name", COUNTRIES.id
    )
    countries = store[COUNTRIES.name].unionByName(new_countries)

    def filter_new_rows(table: Table, df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            store[table.name].select(table.id),
            table.id,
            "left_anti",
            null_safe=True,
        )

    new_counts = _votes(lines, merged=True)
    affected_codes = new_counts.select("stock_code").distinct()
    updated_products = (
        lookup_join(
            store[DESCRIPTION_COUNTS], affected_codes, "stock_code", "left_semi"
        )
        .unionByName(new_counts)
        .groupBy(*PRODUCTS.columns)
        .agg(F.sum("lines").alias("lines"))
        .groupBy("stock_code")
        .agg(majority_vote("description", "lines").alias("description"))
    )
    return store.commit(
        replace={
            PRODUCTS.name: store[PRODUCTS.name]
            .join(affected_codes, "stock_code", "left_anti")
            .unionByName(updated_products)
        },
        append={
            COUNTRIES.name: new_countries,
            CUSTOMERS.name: filter_new_rows(
                CUSTOMERS, normalize.build_customers(lines, countries)
            ),
            INVOICES.name: filter_new_rows(INVOICES, normalize.build_invoices(lines)),
            ITEMS.name: lines.withColumnRenamed("row_no", ITEMS.id),
            DESCRIPTION_COUNTS: new_counts,
            MERGED_FILES: files.select("file_no"),
            REJECTED_RECORDS: rejected_records(records),
        },
    )


def summarize_product_changes(store: Snapshot) -> DataFrame:
    """Return each product's initial and merged line counts, and whether merges ``inserted`` or ``changed`` it."""
    description_counts = (
        store[DESCRIPTION_COUNTS]
        .groupBy(*PRODUCTS.columns)
        .agg(
            expr("sum(IF(merged, 0, lines)) AS old_votes"),
            expr("sum(IF(merged, lines, 0)) AS new_votes"),
        )
    )
    history = description_counts.groupBy("stock_code").agg(
        majority_vote("description", "old_votes").alias("old_description"),
        F.sum("old_votes").alias("old_lines"),
        F.sum("new_votes").alias("new_lines"),
    )
    outcome_expr = """
        CASE WHEN old_lines = 0 THEN 'inserted' WHEN description <=> old_description THEN 'same'
             ELSE 'changed' END AS outcome"""
    products = store[PRODUCTS.name].join(history, "stock_code")
    return products.selectExpr(
        "stock_code", "description", "old_lines", "new_lines", outcome_expr
    )


def sales_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the invoice feed into the sales tables and return the per-product change summary."""
    lines = normalize.materialize_customer_lines(
        read_table(spark, data_dir, "raw_invoice_lines")
    )
    store = initialize_sales_store(create_scratch_store(spark, "sales"), lines)
    return summarize_product_changes(
        merge_invoice_files(store, read_feed(spark, data_dir, "invoices"))
    )
