"""Recipes for reading, writing, publishing and counting sets of tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.counting import cell_reduction, table_sizes
from tablewright.operators.integrity import verify_constraints
from tablewright.operators.numbering import get_max_id
from tablewright.plans.catalog.flat_view import flatten_catalog
from tablewright.plans.catalog.normalize import normalize_catalog, normalized_tables
from tablewright.plans.catalog.schema import FLAT_VIEW
from tablewright.plans.deliveries.append import WARD_STAYS
from tablewright.plans.deliveries.export import export_and_read_back
from tablewright.plans.deliveries.feeds import read_feed
from tablewright.plans.deliveries.ingest import RECORDS, ingest_text
from tablewright.plans.hospital.normalize import DEFAULT_RUN_TIME, normalize_hospital
from tablewright.plans.hospital.schema import DOCTORS, HOSPITAL, SPECIALTIES
from tablewright.plans.sales.normalize import (
    build_invoices,
    normalize_sales,
    read_customer_lines,
    materialize_customer_lines,
)
from tablewright.plans.sales.schema import SALES
from tablewright.schema import declare
from tablewright.sources.loading import insert_rows, fill_omitted_columns
from tablewright.sources.spark_catalog import create_catalog_tables
from tablewright.sources.store import create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import new_scratch_path


def csv_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the encounter feed with all columns as strings, quarantining malformed records."""
    return ingest_text(
        create_scratch_store(spark, "encounter-text"),
        read_feed(spark, data_dir, "encounters"),
    )[RECORDS]


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoices table as CSV and read it back with the same schema."""
    invoices = build_invoices(read_customer_lines(spark, data_dir))
    return export_and_read_back(invoices, new_scratch_path(spark, "export"), "invoices")


def table_set_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales tables without cancellations, atomically overwrite them with the full data, and count rows."""
    lines = materialize_customer_lines(read_table(spark, data_dir, "raw_invoice_lines"))
    store = create_scratch_store(spark, "sales").commit(
        replace=normalize_sales(lines.filter("invoice_no NOT LIKE 'C%'"))
    )
    store = store.commit(replace=normalize_sales(lines))
    return table_sizes(spark, {name: store[name] for name in SALES}).select(
        "table_name", "row_count"
    )


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the hospital tables, publish them only if all constraints pass, and return their row counts."""
    tables = normalize_hospital(
        read_table(spark, data_dir, "raw_encounters"), DEFAULT_RUN_TIME
    )
    staged = create_scratch_store(spark, "hospital").stage(replace=tables)
    verify_constraints(spark, staged, HOSPITAL)
    return table_sizes(spark, staged.publish()).select("table_name", "row_count")


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the doctors and specialties tables in the Spark catalog, with types and comments, and query them."""
    schema = declare(SPECIALTIES, DOCTORS)
    raw = read_table(spark, data_dir, "raw_encounters")
    tables = normalize_hospital(raw, DEFAULT_RUN_TIME, [SPECIALTIES, DOCTORS])
    create_catalog_tables(
        create_scratch_store(spark, "staff").commit(replace=tables),
        schema,
        "hospital_staff",
    )
    return spark.sql("""SELECT nombre_especialidad, count(id_medico) AS doctors
           FROM hospital_staff.cat_especialidades LEFT JOIN hospital_staff.medicos USING (id_especialidad)
           GROUP BY nombre_especialidad""")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert three columns selected from the encounters into an empty ward stays table, and return the table."""
    stays = read_table(spark, data_dir, "raw_encounters").selectExpr(
        "row_no AS stay_id", "apache_3j_bodysystem AS reason", "patient_id"
    )
    return insert_rows(create_scratch_store(spark, "stays"), WARD_STAYS, stays)[
        WARD_STAYS.name
    ]


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ward stay for each encounter's patient, with an auto-incremented ID and the default reason."""
    max_id = get_max_id(read_table(spark, data_dir, "ward_stays"), WARD_STAYS.id)
    patients = read_table(spark, data_dir, "raw_encounters").select(
        "row_no", "patient_id"
    )
    return fill_omitted_columns(patients, WARD_STAYS, "row_no", max_id).select(
        "stay_id", "patient_id", "room_number", "reason"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each catalog table and of the flat view."""
    tables = normalized_tables(spark, data_dir)
    return table_sizes(spark, {**tables, FLAT_VIEW: flatten_catalog(tables)}).select(
        "table_name", "row_count"
    )


def redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell counts for the flat catalog and its ten normalized tables, with the percentage reduction."""
    raw = read_table(spark, data_dir, "raw_titles")
    return cell_reduction(
        spark, "raw_titles", raw.drop("row_no"), normalize_catalog(raw)
    )
