"""Recipes that select, clean, parse and derive columns. None of them requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, lit, size

from tablewright.functions import dates, formatting, labels, parsing, text
from tablewright.operators import cleaning
from tablewright.plans.catalog.schema import (
    CATALOG_FORMAT,
    DEFAULT_RATING_LABEL,
    RATING_LABELS,
)
from tablewright.plans.hospital import scheduling
from tablewright.plans.hospital.normalize import (
    AGE_REFERENCE_YEAR,
    ENCOUNTER_TIME_OFFSET,
    DEFAULT_RUN_TIME,
    fill_missing_values,
)
from tablewright.sources.tables import read_table


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog's twelve data columns and rename them to match the source file headers."""
    headers = CATALOG_FORMAT.all_headers
    return (
        read_table(spark, data_dir, "raw_titles")
        .select(*headers)
        .toDF(*headers.values())
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop encounters with a null ``patient_id`` or ``hospital_id``."""
    return cleaning.drop_null_keys(
        read_table(spark, data_dir, "raw_encounters"), ["patient_id", "hospital_id"]
    )


def predicate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter link requests to top-billed actors and primary countries; the whole predicate is pushed down."""
    return read_table(spark, data_dir, "title_links").filter(
        "(link_kind = 'cast' AND credit_order IN (1, 2, 3)) OR (link_kind = 'country' AND is_primary)"
    )


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from every string column of the invoice lines."""
    return cleaning.trim_strings(read_table(spark, data_dir, "raw_invoice_lines"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's age, ICU id, admission source and body system, with defaults for missing values."""
    encounters = fill_missing_values(read_table(spark, data_dir, "raw_encounters"))
    return encounters.select(
        "row_no", "age", "icu_id", "icu_admit_source", "apache_3j_bodysystem"
    )


def restrict_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map any encounter gender other than exactly ``M`` or ``F`` to ``O``."""
    gender = labels.restrict_domain("gender", ["M", "F"], "O")
    return read_table(spark, data_dir, "raw_encounters").select(
        "row_no", gender.alias("gender")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's raw and parsed price. Non-numeric strings parse to null."""
    lines = read_table(spark, data_dir, "raw_invoice_lines")
    return lines.select(
        "row_no", "unit_price", parsing.number("unit_price").alias("price")
    )


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's raw customer id and its integer value, e.g. ``40017.0`` parses to 40017."""
    lines = read_table(spark, data_dir, "raw_invoice_lines")
    return lines.select(
        "row_no", "customer_id", parsing.parse_bigint("customer_id").alias("customer")
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog record's rating code and its descriptive label."""
    label = labels.decode_label("rating", RATING_LABELS, DEFAULT_RATING_LABEL)
    return read_table(spark, data_dir, "raw_titles").select(
        "row_no", "rating", label.alias("label")
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standard prescription to every stay as literal columns."""
    prescription_columns = {
        "dosis": lit("500 mg"),
        "frecuencia": lit("Cada 8 horas"),
        "duracion_dias": lit(5),
    }
    return (
        read_table(spark, data_dir, "ward_stays")
        .select("stay_id")
        .withColumns(prescription_columns)
    )


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in each catalog description, including line breaks, to single spaces."""
    titles = read_table(spark, data_dir, "raw_titles")
    return titles.select("row_no", text.collapsed("description").alias("description"))


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalog record's cast into cleaned tokens and return their count and a ``|``-delimited string."""
    cast_tokens = text.tokens("cast_names")
    titles = read_table(spark, data_dir, "raw_titles")
    return titles.select(
        "row_no",
        size(cast_tokens).alias("token_count"),
        array_join(cast_tokens, "|").alias("tokens"),
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog record's raw and parsed date. Invalid dates parse to null."""
    titles = read_table(spark, data_dir, "raw_titles")
    return titles.select(
        "row_no", "date_added", parsing.date("date_added").alias("added_on")
    )


def split_quantity_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalog record's duration into an amount and a unit. Both are null if it is malformed."""
    return read_table(spark, data_dir, "raw_titles").select(
        "row_no",
        parsing.parse_quantity_amount("duration").alias("amount"),
        parsing.parse_quantity_unit("duration").alias("unit"),
    )


def join_quantity_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each catalog record's duration in canonical format from its amount and unit."""
    duration_parts = split_quantity_unit(spark, data_dir)
    return duration_parts.select(
        "row_no", formatting.format_quantity("amount", "unit").alias("duration")
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's raw and parsed timestamp. Invalid timestamps parse to null."""
    lines = read_table(spark, data_dir, "raw_invoice_lines")
    return lines.select(
        "row_no", "invoice_date", parsing.timestamp("invoice_date").alias("invoiced_at")
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each medication order's timestamp as ISO datetime and date strings."""
    return read_table(spark, data_dir, "medication_orders").select(
        "order_no",
        formatting.time_text("ordered_at").alias("time_text"),
        expr("string(date(ordered_at)) AS date_text"),
    )


def template_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each encounter's room and licence labels from its ICU and hospital ids."""
    return read_table(spark, data_dir, "raw_encounters").select(
        "row_no",
        formatting.template("Hab-{}", "icu_id").alias("room"),
        formatting.template("CED-{}", "hospital_id").alias("licence"),
    )


def birth_date_from_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a birth date for each encounter: January 1 of the birth year implied by the age."""
    encounters = fill_missing_values(read_table(spark, data_dir, "raw_encounters"))
    return encounters.select(
        "row_no", dates.birth_date("age", AGE_REFERENCE_YEAR).alias("born_on")
    )


def run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant timestamp, 30 days before the run time, to every encounter."""
    recorded_at = dates.timestamp_ntz_literal(DEFAULT_RUN_TIME - ENCOUNTER_TIME_OFFSET)
    return read_table(spark, data_dir, "raw_encounters").select(
        "row_no", recorded_at.alias("recorded_at")
    )


def date_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's follow-up date as the day after discharge."""
    stays = read_table(spark, data_dir, "ward_stays")
    return stays.select(
        "stay_id", dates.add_days("discharged_at", 1).alias("follow_up_on")
    )


def _read_scored_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_encounters").filter(
        "risk_prob BETWEEN 0 AND 1"
    )


def interval_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a timestamp within a 60-day period from each scored encounter's risk probability."""
    scheduled_at = dates.interpolate_timestamp(
        "risk_prob", scheduling.SCHEDULE_START, scheduling.SCHEDULE_PERIOD
    )
    return _read_scored_encounters(spark, data_dir).select(
        "row_no", scheduled_at.alias("scheduled_at")
    )


def bucket_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each scored encounter's risk probability into the nearest of ``low``, ``medium`` and ``high``."""
    risk_level = labels.bucket_label("risk_prob", ["low", "medium", "high"])
    return _read_scored_encounters(spark, data_dir).select(
        "row_no", risk_level.alias("risk_level")
    )
