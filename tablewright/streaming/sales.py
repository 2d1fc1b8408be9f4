"""Maintain sales tables from a stream of invoice lines. There is no watermark, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, min_by
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.grouping import majority_vote
from tablewright.plans.sales.normalize import parse_customer_lines, parse_lines
from tablewright.plans.sales.schema import INVOICES, PRODUCTS
from tablewright.sources.store import Snapshot, open_store
from tablewright.sources.tables import read_table_stream
from tablewright.streaming.sinks import (
    BATCH_COLUMN,
    get_latest_rows,
    run_available_now,
    create_store_writer,
)
from tablewright.workspace import new_scratch_path

_REQUIRED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "invoice_date",
    "country",
)


def route_lines(raw: DataFrame) -> DataFrame:
    """Parse invoice lines and set ``route`` to ``no_customer``, ``incomplete`` or ``ready`` (for normalization)."""
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
    route_expr = f"CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN {is_incomplete} THEN 'incomplete' ELSE 'ready' END"
    return parse_lines(raw).selectExpr(
        "row_no", f"{route_expr} AS route", "* EXCEPT (row_no)"
    )


def staging_writer(raw: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that appends each line exactly once to ``<root>/lines``, partitioned by route."""
    writer = route_lines(raw).writeStream.format("parquet").partitionBy("route")
    return writer.options(
        path=f"{root}/lines", checkpointLocation=f"{root}/_checkpoint"
    )


def current_invoices(store: Snapshot) -> dict[str, DataFrame]:
    """Return the current state of the invoices table written by ``invoices_writer``."""
    return {INVOICES.name: get_latest_rows(store, INVOICES.name, INVOICES.id)}


def invoices_writer(raw: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that upserts invoice headers, correcting them when an earlier line arrives out of order."""
    headers = (
        parse_customer_lines(raw)
        .groupBy("invoice_no")
        .agg(
            min_by("customer_id", "row_no").alias("customer_id"),
            min_by("invoice_date", "row_no").alias("invoice_date"),
            F.min("row_no").alias("first_row_no"),
            count("*").alias("line_count"),
        )
    )
    return create_store_writer(
        headers,
        root,
        lambda store, batch_df: store.stage(append={INVOICES.name: batch_df}),
        current_invoices,
    )


def _get_top_descriptions(description_counts: DataFrame) -> DataFrame:
    """Return each product's description with the highest running count, and its total number of variants."""
    return description_counts.groupBy("stock_code").agg(
        majority_vote("description", "votes").alias("description"),
        F.max("votes").alias("votes"),
        F.sum("variants").alias("variants"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
    )


def current_products(store: Snapshot) -> dict[str, DataFrame]:
    """Return the current state of the products table written by ``products_writer``."""
    return {
        PRODUCTS.name: _get_top_descriptions(
            store.require(PRODUCTS.name)[PRODUCTS.name]
        )
    }


def products_writer(raw: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that upserts each product's most frequent description.

    Counts are held in keyed state, so each micro-batch updates only the descriptions it contains and reads no stored
    table. Counts never decrease, so the highest count emitted by any batch identifies the most frequent description
    overall. A description is counted as a variant only in the batch where it first appears.
    """
    lines = drop_null_keys(parse_customer_lines(raw), "stock_code").withColumn(
        "batch_time", current_timestamp()
    )
    description_counts = lines.groupBy(*PRODUCTS.columns).agg(
        count("description").alias("votes"),
        expr(
            "bigint(count(description) > 0 AND min(batch_time) = max(batch_time)) AS variants"
        ),
    )

    def stage_top_descriptions(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        return store.stage(append={PRODUCTS.name: _get_top_descriptions(batch_df)})

    return create_store_writer(
        description_counts, root, stage_top_descriptions, current_products
    )


def stream_sales_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice lines into staging files partitioned by route, and return the staged rows."""
    raw = read_table_stream(spark, data_dir, "raw_invoice_lines")
    root = new_scratch_path(spark, "staging")
    run_available_now(staging_writer(raw, root))
    schema = route_lines(raw).schema
    return spark.read.schema(schema).parquet(f"{root}/lines").select(*schema.names)


def stream_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice lines into the invoices table and return it."""
    root = new_scratch_path(spark, "invoices")
    run_available_now(
        invoices_writer(read_table_stream(spark, data_dir, "raw_invoice_lines"), root)
    )
    return current_invoices(open_store(spark, root))[INVOICES.name].drop(BATCH_COLUMN)


def stream_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice lines into the products table and return it."""
    root = new_scratch_path(spark, "products")
    run_available_now(
        products_writer(read_table_stream(spark, data_dir, "raw_invoice_lines"), root)
    )
    return current_products(open_store(spark, root))[PRODUCTS.name].drop(BATCH_COLUMN)
