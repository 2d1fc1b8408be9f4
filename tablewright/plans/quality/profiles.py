"""Profiles and estimates of the flat sources, used to design their target schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tablewright.operators import profiling
from tablewright.operators.cleaning import trim_strings
from tablewright.operators.frames import union_all
from tablewright.operators.profiling import approx_distinct_count
from tablewright.plans.catalog.flat_file import explode_list_columns
from tablewright.plans.catalog.normalize import filter_keyed_records
from tablewright.plans.catalog.schema import PEOPLE, ROLES, list_columns
from tablewright.plans.hospital.schema import PATIENTS
from tablewright.plans.sales.normalize import parse_customer_lines
from tablewright.plans.sales.schema import CUSTOMERS, INVOICES, PRODUCTS
from tablewright.schema import Tables
from tablewright.sources.tables import FLAT_SOURCES, InputTables, read_table
from tablewright.workspace import repartition_if_needed

LENGTH_PERCENTS = (50, 90, 99)
MIN_FREQUENCY_RATIO = 0.01
REDUNDANT_LINE_COLUMNS = ("stock_code", "description", "customer_id", "country")


def estimate_table_sizes(inputs: Tables) -> DataFrame:
    """Estimate the row counts of the large normalized tables, scanning each source once without shuffling its rows."""
    is_person_list = col("list_name").isin(list_columns(PEOPLE))
    catalog = explode_list_columns(filter_keyed_records(inputs["raw_titles"])).agg(
        approx_distinct_count("token", where=is_person_list).alias(PEOPLE.name),
        *(
            approx_distinct_count(
                "show_id", "token", where=col("list_name") == role.column
            ).alias(role.bridge.name)
            for role in ROLES
        ),
    )
    sales = parse_customer_lines(inputs["raw_invoice_lines"]).agg(
        approx_distinct_count("customer_id").alias(CUSTOMERS.name),
        approx_distinct_count("stock_code", where=isnotnull("stock_code")).alias(
            PRODUCTS.name
        ),
        approx_distinct_count(isnull("invoice_no"), "invoice_no").alias(INVOICES.name),
    )
    hospital = inputs["raw_encounters"].agg(
        approx_distinct_count("patient_id").alias(PATIENTS.name)
    )
    return union_all(
        sizes.unpivot([], sizes.columns, "table_name", "estimated_rows")
        for sizes in (catalog, sales, hospital)
    )


def read_flat_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three flat sources in a data directory, repartitioning each as needed to use all cores."""
    return {
        name: repartition_if_needed(df, "row_no")
        for name, df in InputTables(spark, data_dir, FLAT_SOURCES).items()
    }


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every text column, for choosing target types, sizes and nullability."""
    return profiling.profile_text_columns(read_flat_sources(spark, data_dir))


def detect_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect text columns that hold comma-separated lists and therefore violate first normal form."""
    return profiling.find_list_columns(read_flat_sources(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text and id column, to distinguish dimensions from keys."""
    sources = InputTables(spark, data_dir, FLAT_SOURCES)
    return profiling.estimate_cardinalities(
        {name: df.drop("row_no") for name, df in sources.items()}
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of value length for each text column."""
    return profiling.length_quantiles(
        InputTables(spark, data_dir, FLAT_SOURCES), LENGTH_PERCENTS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 1% of invoice lines: the main sources of redundancy and key skew."""
    lines = trim_strings(
        repartition_if_needed(
            read_table(spark, data_dir, "raw_invoice_lines"), "row_no"
        )
    )
    frequent_values = profiling.find_frequent_values(
        lines, REDUNDANT_LINE_COLUMNS, MIN_FREQUENCY_RATIO
    )
    return frequent_values.withColumnRenamed("count", "estimated_count")


def approx_table_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row counts of the large normalized tables without running the normalization."""
    return estimate_table_sizes(InputTables(spark, data_dir))
