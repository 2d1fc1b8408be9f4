"""Reports built on the normalized sales tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, desc, expr, struct

from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.grouping import top_n_per_key
from tablewright.operators.integrity import violated_rules, exceeds_type_limit
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import with_row_number
from tablewright.plans.sales.normalize import read_customer_lines, build_report_tables
from tablewright.plans.sales.schema import (
    COUNTRIES,
    CUSTOMERS,
    INVOICES,
    ITEMS,
    PRODUCTS,
)
from tablewright.schema import Tables
from tablewright.workspace import materialize

_REBUILT_COLUMNS = ("description", "customer_id", "invoice_date", "country")


def _join_customer_countries(tables: Tables) -> DataFrame:
    return lookup_join(
        tables[CUSTOMERS.name], tables[COUNTRIES.name], COUNTRIES.id
    ).drop(COUNTRIES.id)


def _materialize_invoices_with_country(tables: Tables) -> DataFrame:
    """Add the customer's ``country_name`` to invoices, materialized so the join to items has accurate size stats."""
    invoices = lookup_join(tables[INVOICES.name], tables[CUSTOMERS.name], CUSTOMERS.id)
    return materialize(
        lookup_join(invoices, tables[COUNTRIES.name], COUNTRIES.id).drop(COUNTRIES.id)
    )


def _select_valid_items(tables: Tables, *columns: str) -> DataFrame:
    """Select ``columns`` from the items, dropping rows with a null in any of them or an out-of-range quantity."""
    items = tables[ITEMS.name].filter(
        ~exceeds_type_limit("quantity", ITEMS["quantity"].fits)
    )
    return drop_null_keys(items.select(*columns), columns)


def aggregate_monthly_revenue(tables: Tables) -> DataFrame:
    """Aggregate invoice count, customer count and revenue by customer country and month, keeping null groups.

    Prices are rounded to two decimals first. Pre-aggregating by invoice and then by customer and month turns both
    distinct counts into plain counts, and limits skew by reducing even the largest customer to one row per month.
    """
    items = _select_valid_items(tables, "invoice_no", "quantity", "unit_price")
    item_amounts = items.withColumn(
        "amount", expr("quantity * try_cast(unit_price AS DECIMAL(10, 2))")
    )
    invoice_totals = (
        drop_null_keys(item_amounts, "amount")
        .groupBy("invoice_no")
        .agg(F.sum("amount").alias("amount"))
    )
    customer_totals = (
        invoice_totals.join(tables[INVOICES.name], "invoice_no")
        .groupBy(
            "customer_id", expr("trunc(date(invoice_date), 'month') AS month_start")
        )
        .agg(count("*").alias("invoices"), F.sum("amount").alias("amount"))
    )
    return (
        customer_totals.join(_join_customer_countries(tables), "customer_id")
        .groupBy("country_name", "month_start")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            count("*").alias("customer_count"),
            F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        )
    )


def rank_top_products(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return each country's top products by units sold, net of cancellations. Ties go to the smaller stock code."""
    invoice_countries = drop_null_keys(
        _materialize_invoices_with_country(tables), "country_name"
    ).select("invoice_no", "country_name")
    items = _select_valid_items(tables, "invoice_no", "stock_code", "quantity")
    units_sold = (
        lookup_join(items, invoice_countries, "invoice_no", "inner")
        .groupBy("country_name", "stock_code")
        .agg(F.sum("quantity").alias("units"))
        .filter("units > 0")
    )
    top_products = top_n_per_key(
        units_sold, "country_name", [desc("units"), "stock_code"], top_n, "rank_no"
    )
    enriched = top_products.join(tables[PRODUCTS.name], "stock_code")
    return enriched.select(
        "country_name", "rank_no", "stock_code", "description", "units"
    )


def denormalize_sales(tables: Tables) -> DataFrame:
    """Join each item to its product description, its invoice's customer and timestamp, and the customer's country."""
    invoices = _materialize_invoices_with_country(tables).withColumnRenamed(
        "country_name", "country"
    )
    return lookup_join(
        lookup_join(tables[ITEMS.name], tables[PRODUCTS.name], PRODUCTS.id),
        invoices,
        INVOICES.id,
    )


def reconcile_lines(lines: DataFrame) -> DataFrame:
    """Normalize and rejoin the customer lines, listing each line's mismatches in ``changed_columns``."""
    # Carry the source values on each item to avoid a self-join of the largest table.
    source_values = struct(*_REBUILT_COLUMNS).alias("own")
    items = with_row_number(lines, "row_no", ITEMS.id).select(
        ITEMS.id, "invoice_no", "stock_code", source_values
    )
    denormalized = denormalize_sales(
        {**build_report_tables(lines, INVOICES, PRODUCTS), ITEMS.name: items}
    )
    changed_columns = violated_rules(
        {name: expr(f"NOT {name} <=> own.{name}") for name in _REBUILT_COLUMNS}
    )
    return denormalized.withColumn(
        "changed_columns", array_join(changed_columns, ",")
    ).drop("own")


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by customer country."""
    lines = read_customer_lines(spark, data_dir, exact_prices=True)
    return aggregate_monthly_revenue(build_report_tables(lines, INVOICES))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each country."""
    return rank_top_products(
        build_report_tables(read_customer_lines(spark, data_dir), INVOICES, PRODUCTS)
    )


def sales_lossless_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flat lines from the five tables and flag the values that no longer match the source."""
    return reconcile_lines(read_customer_lines(spark, data_dir))
