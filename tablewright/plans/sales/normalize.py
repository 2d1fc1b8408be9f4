"""Clean the invoice lines and normalize them into five third-normal-form tables.

Only lines with a customer are normalized. Conflicting values for an invoice or customer are resolved from the
first line; products use their most frequent description. ``audit_dependency`` reports the discarded values.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import parsing
from tablewright.operators.cleaning import drop_null_keys, trim_strings
from tablewright.operators.dimensions import build_sorted_dimension
from tablewright.operators.frames import with_optimizer_barrier
from tablewright.operators.grouping import first_per_key, mode_per_key
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import with_row_number
from tablewright.plans.sales.schema import (
    COUNTRIES,
    CUSTOMERS,
    INVOICES,
    ITEMS,
    PRODUCTS,
)
from tablewright.schema import Table
from tablewright.sources.tables import read_table
from tablewright.workspace import run_concurrently, materialize, repartition_if_needed

_TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")


def _typed(raw: DataFrame, exact_prices: bool = False) -> DataFrame:
    parse_price = parsing.money if exact_prices else parsing.number
    return trim_strings(raw, _TEXT_COLUMNS).withColumns(
        {
            "quantity": parsing.parse_bigint("quantity"),
            "invoice_date": parsing.timestamp("invoice_date"),
            "unit_price": parse_price("unit_price"),
        }
    )


def stage_lines(raw: DataFrame) -> DataFrame:
    """Trim and cast all lines, setting unparseable values to null. ``customer_id`` remains a string."""
    return trim_strings(_typed(raw), ["customer_id"])


def _parse_customer_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("customer_id", parsing.parse_bigint("customer_id"))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Trim and cast all lines, parsing ``customer_id`` as a nullable bigint."""
    return _parse_customer_id(_typed(raw))


def filter_staged_customer_lines(staged: DataFrame) -> DataFrame:
    """Parse ``customer_id`` as a bigint and drop the staged lines where it is missing or invalid."""
    prefiltered = drop_null_keys(
        staged, "customer_id"
    )  # Pushed down to the scan, unlike the post-parse filter
    return drop_null_keys(
        with_optimizer_barrier(_parse_customer_id(prefiltered), "customer_id"),
        "customer_id",
    )


def parse_customer_lines(raw: DataFrame, exact_prices: bool = False) -> DataFrame:
    """Parse the raw lines and keep those with a valid customer ID.

    With ``exact_prices``, ``unit_price`` has its declared type ``decimal(10,2)`` instead of ``double``.
    """
    return filter_staged_customer_lines(_typed(raw, exact_prices))


def materialize_customer_lines(raw: DataFrame) -> DataFrame:
    """Parse and materialize the customer lines once, for jobs that derive several tables from them."""
    return materialize(parse_customer_lines(repartition_if_needed(raw, "row_no")))


def read_customer_lines(
    spark: SparkSession, data_dir: str, exact_prices: bool = False
) -> DataFrame:
    """Read and parse the customer lines in ``data_dir``."""
    return parse_customer_lines(
        read_table(spark, data_dir, "raw_invoice_lines"), exact_prices
    )


def build_countries(lines: DataFrame) -> DataFrame:
    """Build the country dimension from the customer lines, assigning IDs in sorted order."""
    return build_sorted_dimension(lines, "country", COUNTRIES.id).toDF(
        *COUNTRIES.columns
    )


def build_customers(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per customer with the country from their first line, even if it is null."""
    first_lines = first_per_key(
        lines.select("customer_id", "country", "row_no"), "customer_id", "row_no"
    )
    return lookup_join(
        first_lines, countries.toDF(COUNTRIES.id, "country"), "country"
    ).select(*CUSTOMERS.columns)


def build_products(lines: DataFrame) -> DataFrame:
    """Return one row per non-null stock code with its most frequent description."""
    return mode_per_key(
        drop_null_keys(lines, "stock_code"), "stock_code", "description"
    )


def build_invoices(lines: DataFrame) -> DataFrame:
    """Return one row per invoice number, including null, with the customer and timestamp of its first line."""
    return first_per_key(
        lines.select(*INVOICES.columns, "row_no"), "invoice_no", "row_no"
    ).drop("row_no")


def build_items(lines: DataFrame, id_offset: int = 0) -> DataFrame:
    """Return one item per line, with IDs assigned in source order starting at ``id_offset + 1``."""
    return with_row_number(lines, "row_no", ITEMS.id, id_offset).select(*ITEMS.columns)


def normalize_sales(lines: DataFrame) -> dict[str, DataFrame]:
    """Split the customer lines into the five sales tables, in load order. Each reads only the columns it needs."""
    tables_with_ids = run_concurrently(
        lines.sparkSession,
        {
            COUNTRIES.name: lambda: build_countries(lines),
            ITEMS.name: lambda: build_items(lines),
        },
    )
    return {
        COUNTRIES.name: tables_with_ids[COUNTRIES.name],
        CUSTOMERS.name: build_customers(lines, tables_with_ids[COUNTRIES.name]),
        PRODUCTS.name: build_products(lines),
        INVOICES.name: build_invoices(lines),
        ITEMS.name: tables_with_ids[ITEMS.name],
    }


def build_report_tables(lines: DataFrame, *parents: Table) -> dict[str, DataFrame]:
    """Build the tables that a report joins: items, customers, countries and the given ``parents`` of items.

    Item IDs are omitted because no report needs them. The other tables are materialized so that joins are
    planned with accurate size statistics.
    """

    def build_customers_and_countries() -> dict[str, DataFrame]:
        countries = build_countries(lines)
        return {
            COUNTRIES.name: countries,
            CUSTOMERS.name: materialize(build_customers(lines, countries)),
        }

    builders = {PRODUCTS: build_products, INVOICES: build_invoices}
    tasks = {
        table.name: partial(materialize, builders[table](lines)) for table in parents
    }
    tables = run_concurrently(
        lines.sparkSession, {"located": build_customers_and_countries, **tasks}
    )
    return (
        tables.pop("located") | tables | {ITEMS.name: lines.select(*ITEMS.columns[1:])}
    )


def sales_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table: all invoice lines, trimmed and cast."""
    return stage_lines(read_table(spark, data_dir, "raw_invoice_lines"))


def sales_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries table."""
    return build_countries(read_customer_lines(spark, data_dir))


def sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table."""
    lines = read_customer_lines(spark, data_dir)
    return build_customers(lines, build_countries(lines))


def sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table."""
    return build_products(read_customer_lines(spark, data_dir))


def sales_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice headers table."""
    return build_invoices(read_customer_lines(spark, data_dir))


def sales_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice items table."""
    return build_items(read_customer_lines(spark, data_dir))
