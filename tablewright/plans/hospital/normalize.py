"""Fill missing values in the flat encounter file and normalize it into eleven hospital tables.

Strings are not trimmed. Each entity's attributes and surrogate key order come from its first encounter. A null
patient or hospital ID is treated as a single separate entity, whose templated labels are null.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.functions.dates import birth_date, timestamp_ntz_literal
from tablewright.functions.formatting import template
from tablewright.functions.labels import restrict_domain
from tablewright.operators.counting import table_sizes
from tablewright.operators.frames import inline_table, union_with_label
from tablewright.operators.grouping import first_per_key
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import with_row_number, number_sorted
from tablewright.plans.hospital import schema
from tablewright.plans.hospital.schema import (
    DOCTORS,
    ENCOUNTER_TABLES,
    HOSPITAL,
    INSURERS,
    MEDICATIONS,
    PATIENTS,
    ROOMS,
    SPECIALTIES,
)
from tablewright.schema import Table, Tables
from tablewright.sources.csv_tables import export_tables
from tablewright.sources.flat import Source
from tablewright.sources.tables import read_table
from tablewright.workspace import run_concurrently, materialize, new_scratch_path

# Fixed run time for the (spark, data_dir) queries, so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 1, 31, 12)
# Reference year for source ages, and the offset subtracted from the run time to date encounters.
AGE_REFERENCE_YEAR = 2026
ENCOUNTER_TIME_OFFSET = timedelta(days=30)

GENERAL_MEDICINE = "Medicina General"
# Defaults for missing values.
FILL_VALUES = {
    "age": 40,
    "icu_id": 999,
    "icu_admit_source": "Particular",
    "apache_3j_bodysystem": GENERAL_MEDICINE,
}

# Medication seed data: ID, brand, active ingredient, dosage form.
MEDICATION_ROWS = (
    (1, "Paracetamol", "Paracetamol", "Tabletas 500mg"),
    (2, "Ibuprofeno", "Ibuprofeno", "Cápsulas 400mg"),
    (3, "Omeprazol", "Omeprazol", "Cápsulas 20mg"),
    (4, "Amoxicilina", "Amoxicilina", "Suspensión"),
)

# Source columns per entity: the natural key first, followed by its attributes.
SOURCE_COLUMNS = {
    SPECIALTIES: ("apache_3j_bodysystem",),
    INSURERS: ("icu_admit_source",),
    ROOMS: ("icu_id",),
    DOCTORS: ("hospital_id", "apache_3j_bodysystem"),
    PATIENTS: ("patient_id", "age", "gender", "icu_admit_source"),
}


def _entity_attributes(table: Table) -> dict[str, Column]:
    """Return expressions for an entity's derived and placeholder columns, which the source lacks."""
    if table == SPECIALTIES:
        return {"nombre_especialidad": col("apache_3j_bodysystem")}
    if table == INSURERS:
        return {
            "nombre_aseguradora": col("icu_admit_source"),
            "telefono_contacto": lit("555-000-0000"),
        }
    if table == ROOMS:
        return {
            "numero_habitacion": template("Hab-{}", "icu_id"),
            "tipo_habitacion": lit("UCI"),
            "estado_habitacion": lit("Ocupada"),
        }
    if table == DOCTORS:
        return {
            "nombre": lit("Médico"),
            "apellido": template("Hosp_{}", "hospital_id"),
            "cedula_profesional": template("CED-{}", "hospital_id"),
            "telefono": lit("555-123-4567"),
            "email": template("med_{}@hospital.com", "hospital_id"),
        }
    return {
        "nombre": lit("Paciente"),
        "apellido": template("ID_{}", "patient_id"),
        "fecha_nacimiento": birth_date("age", AGE_REFERENCE_YEAR),
        "genero": restrict_domain("gender", ["M", "F"], "O"),
        "telefono": lit("555-987-6543"),
        "email": template("paciente_{}@mail.com", "patient_id"),
        "nss_seguro": template("NSS-{}", "patient_id"),
    }


def _encounter_attributes(run_time: datetime) -> dict[str, Column]:
    """Return expressions for the IDs, timestamps and placeholder columns of the five per-encounter tables."""
    encounter_ts = timestamp_ntz_literal(run_time - ENCOUNTER_TIME_OFFSET)
    return {
        **{table.id: col("encounter_no") for table in ENCOUNTER_TABLES},
        "fecha_hora": encounter_ts,
        "motivo_consulta": lit("Evaluación inicial UCI"),
        "estado_cita": lit("Completada"),
        "fecha_ingreso": encounter_ts,
        "fecha_alta": lit(None).cast("timestamp_ntz"),
        "motivo_ingreso": col("apache_3j_bodysystem"),
        "fecha_registro": encounter_ts,
        "sintomas": template("Síntomas de {}", "apache_3j_bodysystem"),
        "diagnostico": template("Diagnóstico APACHE: {}", "apache_3j_bodysystem"),
        "fecha_emision": encounter_ts.cast("date"),
        "id_medicamento": lit(1).cast("bigint"),
        "dosis": lit("500 mg"),
        "frecuencia": lit("Cada 8 horas"),
        "duracion_dias": lit(5),
    }


def fill_missing_values(raw_df: DataFrame) -> DataFrame:
    """Fill null or NaN ages and null ICU IDs, admission sources and body systems with defaults."""
    return raw_df.fillna(FILL_VALUES)


def _required_entities(tables: Sequence[Table]) -> list[Table]:
    """Return the entity tables that are in ``tables`` or referenced by their foreign keys."""
    names = {table.name for table in tables} | {
        field.parent for table in tables for field in table.foreign_keys
    }
    return [entity for entity in SOURCE_COLUMNS if entity.name in names]


def get_first_encounters(
    encounters: DataFrame, entities: Sequence[Table]
) -> dict[Table, DataFrame]:
    """For each entity table, return the ``row_no`` and source columns of the first encounter per natural key.

    All entities except patients have low cardinality, so they can share one pre-aggregation over their columns.
    """
    small_tables = [table for table in entities if table != PATIENTS]
    preaggregated_df = encounters
    if len(small_tables) > 2:
        columns = dict.fromkeys(
            column for table in small_tables for column in SOURCE_COLUMNS[table]
        )
        preaggregated_df = materialize(
            encounters.groupBy(*columns).agg(F.min("row_no").alias("row_no"))
        )

    def deduplicate_entity(table: Table) -> DataFrame:
        columns = SOURCE_COLUMNS[table]
        entity_df = (preaggregated_df if table in small_tables else encounters).select(
            "row_no", *columns
        )
        return first_per_key(entity_df, columns[0], "row_no")

    return {table: deduplicate_entity(table) for table in entities}


def assign_surrogate_keys(
    encounters: DataFrame, entities: Sequence[Table]
) -> dict[str, DataFrame]:
    """Assign each entity a surrogate key, keeping the source columns of its first encounter."""
    tasks = {
        table.name: partial(number_sorted, df, "row_no", table.id)
        for table, df in get_first_encounters(encounters, entities).items()
    }
    return run_concurrently(encounters.sparkSession, tasks)


def get_key_mapping(entities: Tables, table: Table) -> DataFrame:
    """Return an entity's mapping from natural key to surrogate key."""
    return entities[table.name].select(SOURCE_COLUMNS[table][0], table.id)


def _lookup_foreign_keys(
    df: DataFrame, entities: Tables, parents: Sequence[Table], sample_from: DataFrame
) -> DataFrame:
    for parent in parents:
        mapping_df = get_key_mapping(entities, parent)
        join_key = SOURCE_COLUMNS[parent][0]
        df = lookup_join(
            df, mapping_df, join_key, "inner", null_safe=True, sample_from=sample_from
        )
    return df


def build_entity_rows(
    table: Table, entity_df: DataFrame, entities: Tables
) -> DataFrame:
    """Build an entity table from ``entity_df``, which has surrogate keys, looking up foreign keys in ``entities``."""
    joined_df = _lookup_foreign_keys(
        entity_df, entities, [HOSPITAL[parent] for parent in table.parents], entity_df
    )
    return table.conform(joined_df.withColumns(_entity_attributes(table)))


def build_encounter_keys(
    encounters: DataFrame, entities: Tables, tables: Sequence[Table]
) -> DataFrame:
    """Return the non-constant columns of the per-encounter ``tables``: ``encounter_no``, body system and entity IDs.

    If the input has no ``encounter_no`` column, encounters are numbered from 1.
    """
    parents = _required_entities(tables)
    numbered_df = encounters
    if "encounter_no" not in encounters.columns:
        numbered_df = with_row_number(encounters, "row_no", "encounter_no")
    joined_df = _lookup_foreign_keys(numbered_df, entities, parents, encounters)
    return joined_df.select(
        "encounter_no", "apache_3j_bodysystem", *(parent.id for parent in parents)
    )


def build_encounter_records(
    keys_df: DataFrame, tables: Sequence[Table], run_time: datetime
) -> DataFrame:
    """Expand each ``build_encounter_keys`` row into a wide row with all columns of the per-encounter ``tables``."""
    records = keys_df.withColumns(_encounter_attributes(run_time))
    return records.select(
        *dict.fromkeys(name for table in tables for name in table.columns)
    )


def normalize_hospital(
    raw_df: DataFrame,
    run_time: datetime,
    target_tables: Sequence[Table] | None = None,
    share: Callable[[DataFrame], DataFrame] = materialize,
) -> dict[str, DataFrame]:
    """Build the eleven hospital tables in load order, or only ``target_tables``, with consistent IDs and timestamps.

    When building multiple per-encounter tables, the source is scanned once to count its rows and once to stage them.
    Those tables are projections of a single key DataFrame, which ``share`` materializes once for reuse.
    """
    target_tables = target_tables or list(HOSPITAL.values())
    encounter_tables = [table for table in ENCOUNTER_TABLES if table in target_tables]
    encounters = fill_missing_values(raw_df).select(
        "row_no", *dict.fromkeys(chain(*SOURCE_COLUMNS.values()))
    )
    if len(encounter_tables) > 1:
        encounters = materialize(with_row_number(encounters, "row_no", "encounter_no"))
    entities = assign_surrogate_keys(encounters, _required_entities(target_tables))

    tables = {
        table: build_entity_rows(table, entities[table.name], entities)
        for table in SOURCE_COLUMNS.keys() & target_tables
    }
    tables[MEDICATIONS] = inline_table(
        raw_df.sparkSession, MEDICATION_ROWS, MEDICATIONS.ddl
    )
    if encounter_tables:
        keys_df = build_encounter_keys(encounters, entities, encounter_tables)
        records = build_encounter_records(
            share(keys_df) if len(encounter_tables) > 1 else keys_df,
            encounter_tables,
            run_time,
        )
        tables.update({table: table.conform(records) for table in encounter_tables})
    return {table.name: tables[table] for table in target_tables}


def export_hospital(
    spark: SparkSession,
    source: Source,
    output: str,
    limit: int | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Normalize an encounter table or a UTF-8 CSV with a header into eleven CSV tables under ``output``.

    If ``limit`` is set, only the first ``limit`` source rows are read. ``run_time`` defaults to now. A rerun
    overwrites the previous output. Returns each table's ``load_order`` and the ``row_count`` written.
    """
    tables = normalize_hospital(
        schema.HOSPITAL_FORMAT.read(spark, source, limit), run_time or datetime.now()
    )
    return table_sizes(spark, export_tables(spark, tables, output)).select(
        "table_name", "load_order", "row_count"
    )


def _build_tables(
    spark: SparkSession, data_dir: str, *target_tables: Table
) -> dict[str, DataFrame]:
    return normalize_hospital(
        read_table(spark, data_dir, "raw_encounters"), DEFAULT_RUN_TIME, target_tables
    )


def _build_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return _build_tables(spark, data_dir, table)[table.name]


def _build_wide_table(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    encounters = fill_missing_values(read_table(spark, data_dir, "raw_encounters"))
    entities = assign_surrogate_keys(encounters, _required_entities(tables))
    return build_encounter_records(
        build_encounter_keys(encounters, entities, tables), tables, DEFAULT_RUN_TIME
    )


def hospital_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven hospital tables as CSV and return their row counts."""
    raw_df = read_table(spark, data_dir, "raw_encounters")
    return export_hospital(
        spark, raw_df, new_scratch_path(spark, "hospital"), run_time=DEFAULT_RUN_TIME
    )


def hospital_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union specialties, insurers, rooms and medications, each with a label and up to two detail columns."""
    output_columns = ["id", "label", "detail_1", "detail_2"]
    null_detail = lit(None).cast("string")
    padded_dfs = {
        name: df.select(
            "*", *[null_detail] * (len(output_columns) - len(df.columns))
        ).toDF(*output_columns)
        for name, df in _build_tables(
            spark, data_dir, SPECIALTIES, INSURERS, ROOMS, MEDICATIONS
        ).items()
    }
    return union_with_label(padded_dfs, "table_name")


def hospital_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter with its appointment and admission columns."""
    visits = _build_wide_table(spark, data_dir, schema.APPOINTMENTS, schema.ADMISSIONS)
    id_columns = ["id_cita", "id_ingreso", "id_paciente", "id_medico", "id_habitacion"]
    return visits.select(*id_columns, *visits.drop(*id_columns).columns)


def hospital_clinical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter with its clinical history, prescription and prescription line columns."""
    return _build_wide_table(
        spark,
        data_dir,
        schema.HISTORIES,
        schema.PRESCRIPTIONS,
        schema.PRESCRIPTION_LINES,
    )


def hospital_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the specialties table: one row per body system."""
    return _build_table(spark, data_dir, SPECIALTIES)


def hospital_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insurers table: one row per admission source."""
    return _build_table(spark, data_dir, INSURERS)


def hospital_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rooms table: one row per ICU."""
    return _build_table(spark, data_dir, ROOMS)


def hospital_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the doctors table: one row per hospital, with the specialty from its first encounter."""
    return _build_table(spark, data_dir, DOCTORS)


def hospital_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patients table, taking birth year, gender and insurer from each patient's first encounter."""
    return _build_table(spark, data_dir, PATIENTS)


def hospital_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the appointments table: one row per encounter."""
    return _build_table(spark, data_dir, schema.APPOINTMENTS)


def hospital_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the admissions table: one row per encounter, with no discharge date."""
    return _build_table(spark, data_dir, schema.ADMISSIONS)


def hospital_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clinical histories table: one row per encounter."""
    return _build_table(spark, data_dir, schema.HISTORIES)


def hospital_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prescriptions table: one row per clinical history."""
    return _build_table(spark, data_dir, schema.PRESCRIPTIONS)


def hospital_prescription_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prescription lines table: one default line per prescription."""
    return _build_table(spark, data_dir, schema.PRESCRIPTION_LINES)
