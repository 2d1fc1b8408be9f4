"""Recipes that resolve natural keys to surrogate keys, and that join and union tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import frames
from tablewright.operators.joins import (
    join_by_rules,
    max_id_per_key,
    lookup_join,
    lookup_scalar,
)
from tablewright.plans.catalog.normalize import (
    build_dimension,
    number_records,
    read_keyed_records,
)
from tablewright.plans.catalog.schema import GENRES, PEOPLE, RATING_LABELS, TITLES
from tablewright.plans.hospital.normalize import get_key_mapping, assign_surrogate_keys
from tablewright.plans.hospital.schema import PATIENTS
from tablewright.plans.sales.normalize import (
    build_items,
    read_customer_lines,
    build_report_tables,
)
from tablewright.plans.sales.reports import denormalize_sales
from tablewright.plans.sales.schema import INVOICES, ITEMS, PRODUCTS
from tablewright.sources.tables import read_table


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inline lookup table of the known ratings and count the catalog records for each."""
    ratings = frames.inline_table(
        spark, RATING_LABELS.items(), "rating string, label string"
    )
    rating_counts = (
        read_table(spark, data_dir, "raw_titles")
        .groupBy("rating")
        .count()
        .toDF("rating", "records")
    )
    return ratings.join(rating_counts, "rating", "left").fillna(0)


def _join_stays_to_patients(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    patients = get_key_mapping(
        assign_surrogate_keys(
            read_table(spark, data_dir, "raw_encounters"), [PATIENTS]
        ),
        PATIENTS,
    )
    stays = read_table(spark, data_dir, "ward_stays").select("stay_id", "patient_id")
    return lookup_join(stays, patients, "patient_id", how)


def resolve_fk_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the patient surrogate key for each ward stay, leaving it null for unmatched stays."""
    return _join_stays_to_patients(spark, data_dir, "left")


def resolve_fk_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the patient surrogate key for each ward stay, dropping unmatched stays."""
    return _join_stays_to_patients(spark, data_dir, "inner")


def _build_title_id_lookup(records: DataFrame) -> DataFrame:
    return max_id_per_key(number_records(records), "show_id", TITLES.id)


def resolve_fk_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title id for each link request. A duplicate ``show_id`` resolves to its last title."""
    links = read_table(spark, data_dir, "title_links").select("link_no", "show_id")
    return lookup_join(
        links, _build_title_id_lookup(read_keyed_records(spark, data_dir)), "show_id"
    )


def scalar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the genre id for each genre link request by name. Multiple matches raise an error."""
    links = read_table(spark, data_dir, "title_links").filter("link_kind = 'genre'")
    genres = build_dimension(read_keyed_records(spark, data_dir), GENRES)
    return lookup_scalar(
        links.selectExpr("link_no", "link_name AS nombre"), genres, "nombre", GENRES.id
    )


def disjunctive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (title id, person id) pairs that match at least one director link request."""
    records = read_keyed_records(spark, data_dir)
    links = read_table(spark, data_dir, "title_links").filter("link_kind = 'director'")
    rules = links.selectExpr("show_id", "link_name AS nombre_completo")
    return join_by_rules(
        _build_title_id_lookup(records), build_dimension(records, PEOPLE), rules
    ).select(TITLES.id, PEOPLE.id)


def snowflake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize invoice items by joining them to products, invoices, customers and countries."""
    lines = read_customer_lines(spark, data_dir)
    return denormalize_sales(
        {
            **build_report_tables(lines, INVOICES, PRODUCTS),
            ITEMS.name: build_items(lines),
        }
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of the catalog file and its later exports, keeping duplicates."""
    titles = read_table(spark, data_dir, "raw_titles").drop("row_no")
    updates = read_table(spark, data_dir, "title_updates").select(*titles.columns)
    return frames.union_with_label({"file": titles, "export": updates}, "origin")
