"""Recipes that sort, number and group rows, and that build dimension and bridge tables from list columns."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import dimensions, grouping, lists, numbering
from tablewright.operators.cleaning import drop_null_keys
from tablewright.sources.tables import read_table

SAMPLE_ENCOUNTER_LIMIT = 5_000


def sort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the catalog's titles by code point, so that ``USA`` precedes ``United``."""
    return (
        read_table(spark, data_dir, "raw_titles")
        .select("title", "row_no")
        .orderBy("title", "row_no")
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 encounters in source order, as read by a trial run with a row limit."""
    return numbering.limit_by_position(
        read_table(spark, data_dir, "raw_encounters"), "row_no", SAMPLE_ENCOUNTER_LIMIT
    )


def row_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gapless surrogate key to every invoice line, in source order."""
    lines = read_table(spark, data_dir, "raw_invoice_lines").select("row_no")
    return numbering.with_row_number(lines, "row_no", "line_id")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first medication order for each stay, with all of its columns."""
    return grouping.first_per_key(
        read_table(spark, data_dir, "medication_orders"), "stay_id", "order_no"
    )


def mode_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent body system for each hospital."""
    encounters = drop_null_keys(
        read_table(spark, data_dir, "raw_encounters"), "hospital_id"
    )
    return grouping.mode_per_key(encounters, "hospital_id", "apache_3j_bodysystem")


def sorted_string_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the distinct brands ordered during each stay into a sorted, comma-separated string."""
    orders = read_table(spark, data_dir, "medication_orders")
    return orders.groupBy("stay_id").agg(
        lists.join_sorted_distinct("brand_name").alias("brands")
    )


def dimension_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension of ward stay reasons, with ids assigned in order of first appearance."""
    return dimensions.build_first_seen_dimension(
        read_table(spark, data_dir, "ward_stays"), "reason", "stay_id", "reason_id"
    )


def dimension_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension of raw product descriptions, with ids assigned in sorted order."""
    lines = read_table(spark, data_dir, "raw_invoice_lines")
    return dimensions.build_sorted_dimension(lines, "description", "description_id")


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalog export's cast list into one row per entry."""
    return lists.explode_list(
        read_table(spark, data_dir, "title_updates"), "cast_names", ["update_no"]
    )


def list_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension of the genres listed in the catalog exports, with ids assigned in sorted order."""
    return lists.build_list_dimension(
        read_table(spark, data_dir, "title_updates"),
        ["listed_in"],
        "token",
        "member_id",
    )


def shared_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shared dimension of the catalog exports' directors and actors, with one id per name across roles."""
    updates = read_table(spark, data_dir, "title_updates")
    return lists.build_list_dimension(
        updates, ["director", "cast_names"], "token", "member_id"
    )


def _build_export_bridge(
    spark: SparkSession, data_dir: str, list_column: str
) -> DataFrame:
    updates = read_table(spark, data_dir, "title_updates")
    dimension = lists.build_list_dimension(updates, [list_column], "token", "member_id")
    return lists.build_bridge(
        updates, "update_no", list_column, "exported_at", dimension
    )


def bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table of distinct (catalog export, genre id) pairs."""
    return _build_export_bridge(spark, data_dir, "listed_in").drop("token_no")


def bridge_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table of (catalog export, actor id) pairs, with the actor's first position in the credits."""
    return _build_export_bridge(spark, data_dir, "cast_names")


def bridge_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table of (catalog export, country id) pairs, flagging the first listed country as primary."""
    return _build_export_bridge(spark, data_dir, "country").selectExpr(
        "update_no", "member_id", "token_no = 1 AS is_primary"
    )
