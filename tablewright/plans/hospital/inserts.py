"""Insert ward stays and medication orders into the stored hospital tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.dates import add_days
from tablewright.operators.joins import max_id_per_key, lookup_join, unique_id_per_key
from tablewright.operators.numbering import with_row_number
from tablewright.plans.hospital import normalize
from tablewright.plans.hospital.schema import (
    ADMISSIONS,
    PATIENTS,
    PRESCRIPTION_LINES,
    PRESCRIPTIONS,
    ROOMS,
)
from tablewright.plans.requests import IS_INSERTED, RequestLog
from tablewright.sources.loading import (
    insert_rows,
    get_last_serial_id,
    fill_omitted_columns,
)
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize

STAY_LOG = RequestLog("stays", "stay_id")
ORDER_LOG = RequestLog("orders", "order_no")

# Natural-to-surrogate key mappings for patients and ICUs. Ward data references both by natural key.
PATIENT_KEYS = "patient_keys"
ROOM_KEYS = "room_keys"


def create_admissions(
    store: Snapshot, raw_df: DataFrame, run_time: datetime
) -> Snapshot:
    """Write the admissions table and the key mappings used to look up the patient and room of later stays."""
    encounters = normalize.fill_missing_values(raw_df)
    entities = normalize.assign_surrogate_keys(encounters, [PATIENTS, ROOMS])
    encounter_keys = normalize.build_encounter_keys(encounters, entities, [ADMISSIONS])
    tables = {
        PATIENT_KEYS: normalize.get_key_mapping(entities, PATIENTS),
        ROOM_KEYS: normalize.get_key_mapping(entities, ROOMS),
        ADMISSIONS.name: normalize.build_encounter_records(
            encounter_keys, [ADMISSIONS], run_time
        ),
    }
    return store.commit(replace=tables)


def insert_stays(store: Snapshot, stays: DataFrame, ward_rooms: DataFrame) -> Snapshot:
    """Append ward stays to the admissions, continuing the id sequence, and log each outcome. Idempotent.

    A stay is rejected as ``unknown_patient`` if its patient is not found, or as ``ambiguous_room`` if its room
    number matches multiple ICUs. A stay with an unknown room is inserted with a null room id.
    """
    store.require(ADMISSIONS.name, PATIENT_KEYS, ROOM_KEYS)
    room_lookup = unique_id_per_key(ward_rooms, "room_number", "icu_id").join(
        store[ROOM_KEYS], "icu_id", "left"
    )
    resolved_df = lookup_join(
        STAY_LOG.unseen(store, stays.distinct()), store[PATIENT_KEYS], "patient_id"
    )
    validated_df = materialize(
        lookup_join(resolved_df, room_lookup, "room_number").selectExpr(
            "stay_id",
            """CASE WHEN id_paciente IS NULL THEN 'unknown_patient' WHEN ambiguous THEN 'ambiguous_room'
                    ELSE 'inserted' END AS outcome""",
            "bigint(NULL) AS id_ingreso",
            "id_paciente",
            "id_habitacion",
            "admitted_at AS fecha_ingreso",
            "discharged_at AS fecha_alta",
            "reason AS motivo_ingreso",
        )
    )
    inserted_df = with_row_number(
        validated_df.filter(IS_INSERTED),
        "stay_id",
        ADMISSIONS.id,
        get_last_serial_id(store, ADMISSIONS),
    )
    outcomes = inserted_df.unionByName(
        validated_df.filter(f"NOT {IS_INSERTED}")
    ).select(*validated_df.columns)
    return STAY_LOG.commit(store, outcomes, {ADMISSIONS.name: inserted_df})


def insert_prescriptions(store: Snapshot, stays: DataFrame) -> Snapshot:
    """Insert a prescription, dated the day after admission, for each stay without one. The history id is the stay id."""
    candidates_df = stays.select(
        col("stay_id").alias("id_historial"),
        add_days("admitted_at", 1).alias("fecha_emision"),
    )
    existing_df = store.or_empty(PRESCRIPTIONS.name, PRESCRIPTIONS.ddl)
    new_df = lookup_join(
        candidates_df.distinct(),
        existing_df.select("id_historial"),
        "id_historial",
        "left_anti",
    )
    return insert_rows(store, PRESCRIPTIONS, new_df, "id_historial")


def insert_prescription_lines(
    store: Snapshot, orders: DataFrame, formulary: DataFrame
) -> Snapshot:
    """Append medication orders to their stays' prescriptions and log each outcome. Idempotent.

    An order is rejected if its stay has no prescription, or if its brand does not match exactly one medication.
    """
    prescriptions = max_id_per_key(
        store.require(PRESCRIPTIONS.name)[PRESCRIPTIONS.name],
        "id_historial",
        PRESCRIPTIONS.id,
    )
    new_orders = ORDER_LOG.unseen(store, orders.distinct())
    resolved_df = lookup_join(
        new_orders, prescriptions.toDF("stay_id", PRESCRIPTIONS.id), "stay_id"
    )
    validated_df = materialize(
        lookup_join(
            resolved_df,
            unique_id_per_key(formulary, "brand_name", "medication_id"),
            "brand_name",
        ).selectExpr(
            "order_no",
            """CASE WHEN id_receta IS NULL THEN 'unknown_stay' WHEN ambiguous THEN 'ambiguous_medication'
                    WHEN medication_id IS NULL THEN 'unknown_medication' ELSE 'inserted' END AS outcome""",
            "id_receta",
            "medication_id AS id_medicamento",
            "dose AS dosis",
            "frequency AS frecuencia",
            "duration_days AS duracion_dias",
        )
    )
    last_id = get_last_serial_id(store, PRESCRIPTION_LINES)
    new_lines = fill_omitted_columns(
        validated_df.filter(IS_INSERTED), PRESCRIPTION_LINES, "order_no", last_id
    )
    return ORDER_LOG.commit(store, validated_df, {PRESCRIPTION_LINES.name: new_lines})


def _create_scratch_prescriptions(spark: SparkSession, data_dir: str) -> Snapshot:
    return insert_prescriptions(
        create_scratch_store(spark, "hospital"),
        read_table(spark, data_dir, "ward_stays"),
    )


def hospital_stays_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ward stays to the encounters' admissions and return the outcome of each stay."""
    raw_df = read_table(spark, data_dir, "raw_encounters")
    store = create_admissions(
        create_scratch_store(spark, "hospital"), raw_df, normalize.DEFAULT_RUN_TIME
    )
    stays = read_table(spark, data_dir, "ward_stays")
    rooms = read_table(spark, data_dir, "ward_rooms")
    return insert_stays(store, stays, rooms)[STAY_LOG.name]


def prescriptions_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty prescriptions table from the ward stays and return it."""
    return _create_scratch_prescriptions(spark, data_dir)[PRESCRIPTIONS.name]


def prescription_lines_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the medication orders as prescription lines and return the outcome of each order."""
    orders = read_table(spark, data_dir, "medication_orders")
    formulary = read_table(spark, data_dir, "formulary")
    return insert_prescription_lines(
        _create_scratch_prescriptions(spark, data_dir), orders, formulary
    )[ORDER_LOG.name]
