"""Analyses of the flat invoice lines that need detail lost during normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tablewright.operators.cleaning import drop_null_keys, trim_strings
from tablewright.operators.dimensions import with_value_ids
from tablewright.operators.graphs import connected_components
from tablewright.operators.grouping import distinct_with_counts
from tablewright.operators.joins import lookup_join
from tablewright.operators.sequences import asof_join, build_scd2_history
from tablewright.plans.sales.normalize import read_customer_lines
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize

_IS_CANCELLATION = "startswith(invoice_no, 'C')"


def build_country_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's country, ordered by invoice date."""
    valid_lines = drop_null_keys(lines, ["country", "invoice_date"])
    history = build_scd2_history(
        valid_lines, "customer_id", "country", "invoice_date", "row_no"
    )
    return history.withColumnRenamed("row_count", "line_count")


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each cancellation to the customer's latest purchase of the product at or before the cancellation."""
    join_keys = ["customer_id", "stock_code"]
    lines = lines.select(*join_keys, "invoice_date", "row_no", "invoice_no")
    cancellations = lines.filter(_IS_CANCELLATION)
    purchases = lines.filter(f"NOT {_IS_CANCELLATION}")
    return asof_join(
        cancellations, purchases, join_keys, "invoice_date", "row_no", "purchase"
    ).selectExpr(
        "row_no",
        *join_keys,
        "purchase.row_no AS purchase_row_no",
        "purchase.invoice_no AS purchase_invoice_no",
        "bigint(invoice_date - purchase.invoice_date) AS seconds_between",
    )


def cluster_stock_codes(lines: DataFrame) -> DataFrame:
    """Cluster stock codes by shared descriptions, labeling each with its cluster's smallest code and size."""
    code_descriptions = materialize(
        lines.filter("stock_code <> ''")
        .selectExpr("stock_code", "nullif(description, '') AS description")
        .distinct()
    )
    # Linking each code to the smallest code with the same description connects them all with one edge per code.
    hubs = (
        drop_null_keys(code_descriptions, "description")
        .groupBy("description")
        .agg(F.min("stock_code").alias("hub"), count("*").alias("codes"))
        .filter("codes > 1")
    )
    components = connected_components(
        lookup_join(code_descriptions, hubs, "description", "inner").select(
            "stock_code", "hub"
        )
    )
    components = components.toDF("stock_code", "family_code")
    family_sizes = components.groupBy("family_code").agg(
        expr("count(*) + 1 AS family_size")
    )
    codes = (
        code_descriptions.select("stock_code")
        .distinct()
        .join(components, "stock_code", "left")
    )
    families = codes.withColumn("family_code", coalesce("family_code", "stock_code"))
    return lookup_join(families, family_sizes, "family_code").fillna(1, ["family_size"])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice lines on their trimmed values, returning each one's first row number and count."""
    return distinct_with_counts(
        trim_strings(read_table(spark, data_dir, "raw_invoice_lines")), "row_no"
    )


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the heavily skewed raw ``customer_id`` strings as integer IDs, in order of first appearance."""
    lines = read_table(spark, data_dir, "raw_invoice_lines").select(
        "row_no", "customer_id"
    )
    return with_value_ids(lines, "customer_id", "row_no", "value_id")


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country changes that the customers table discards, as validity periods."""
    return build_country_history(read_customer_lines(spark, data_dir))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the purchase it most likely reverses."""
    return match_cancellations(read_customer_lines(spark, data_dir))


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that likely refer to the same product, based on shared descriptions."""
    return cluster_stock_codes(read_customer_lines(spark, data_dir))
