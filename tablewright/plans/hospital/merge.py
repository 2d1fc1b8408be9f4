"""Append-only incremental merge of new encounter files into the eleven stored hospital tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablewright.operators.frames import union_all
from tablewright.operators.integrity import verify_constraints
from tablewright.operators.joins import lookup_join
from tablewright.operators.numbering import get_max_id, number_sorted
from tablewright.plans.deliveries.feeds import read_feed
from tablewright.plans.hospital import normalize
from tablewright.plans.hospital.normalize import SOURCE_COLUMNS, DEFAULT_RUN_TIME
from tablewright.plans.hospital.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    DOCTORS,
    ENCOUNTER_TABLES,
    HOSPITAL,
    HOSPITAL_FORMAT,
    INSURERS,
    PATIENTS,
    ROOMS,
    SPECIALTIES,
)
from tablewright.schema import Table, Tables
from tablewright.sources.csv_columns import rejected_records
from tablewright.sources.csv_records import parse_records_from_table
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import run_concurrently, materialize

MERGED_FILES = "merged_files"
QUARANTINE = "quarantine"

# SQL expressions that recover each entity's natural key from its stored label.
_NATURAL_KEY_EXPRS = {
    SPECIALTIES: "nombre_especialidad",
    INSURERS: "nombre_aseguradora",
    ROOMS: "bigint(replace(numero_habitacion, 'Hab-'))",
    DOCTORS: "bigint(replace(cedula_profesional, 'CED-'))",
    PATIENTS: "bigint(replace(nss_seguro, 'NSS-'))",
}


def _get_existing_keys(tables: Tables, table: Table) -> DataFrame:
    return tables[table.name].select(
        expr(_NATURAL_KEY_EXPRS[table]).alias(SOURCE_COLUMNS[table][0]), table.id
    )


def get_max_encounter_no(tables: Tables) -> int:
    """Return the maximum id across the five per-encounter tables. New ids in all five start after it."""
    return get_max_id(
        union_all(
            tables[table.name].select(table.id).toDF("id") for table in ENCOUNTER_TABLES
        ),
        "id",
    )


def _build_new_rows(
    store: Snapshot, encounters: DataFrame, run_time: datetime
) -> dict[str, DataFrame]:
    def assign_new_ids(table: Table, candidates_df: DataFrame) -> DataFrame:
        new_df = lookup_join(
            candidates_df,
            _get_existing_keys(store, table),
            SOURCE_COLUMNS[table][0],
            "left_anti",
            null_safe=True,
        )
        return number_sorted(
            new_df, "row_no", table.id, get_max_id(store[table.name], table.id)
        )

    first_encounters = normalize.get_first_encounters(encounters, list(SOURCE_COLUMNS))
    new_entities = run_concurrently(
        store.spark,
        {
            table.name: partial(assign_new_ids, table, first_encounters[table])
            for table in first_encounters
        },
    )
    key_mappings = {
        table.name: _get_existing_keys(store, table).unionByName(
            normalize.get_key_mapping(new_entities, table)
        )
        for table in first_encounters
    }
    encounter_keys = materialize(
        normalize.build_encounter_keys(encounters, key_mappings, ENCOUNTER_TABLES)
    )
    records = normalize.build_encounter_records(
        encounter_keys, ENCOUNTER_TABLES, run_time
    )
    return {
        **{
            table.name: normalize.build_entity_rows(
                table, new_entities[table.name], key_mappings
            )
            for table in first_encounters
        },
        **{table.name: table.conform(records) for table in ENCOUNTER_TABLES},
    }


def merge_encounter_files(
    store: Snapshot, files: DataFrame, run_time: datetime
) -> Snapshot:
    """Merge encounter files (``file_no``, ``file_bytes``) in a single commit, skipping files already merged.

    Equivalent to normalizing the existing encounters followed by the new ones: existing patients, doctors and
    lookup rows keep their ids and values, and new ones continue the id sequence. Malformed or oversized
    records are written to ``quarantine``.
    """
    store.require(*HOSPITAL)
    files = files.join(
        store.or_empty(MERGED_FILES, "file_no bigint"), "file_no", "left_anti"
    )
    records = materialize(parse_records_from_table(files, HOSPITAL_FORMAT.encoding))
    max_encounter_no = get_max_encounter_no(store)
    filled_df = normalize.fill_missing_values(HOSPITAL_FORMAT.from_records(records))
    encounters = number_sorted(
        filled_df, ["file_no", "record_no"], "encounter_no", max_encounter_no
    )
    new_rows = _build_new_rows(
        store, encounters.withColumn("row_no", col("encounter_no")), run_time
    )
    staged = store.stage(
        append={
            **new_rows,
            MERGED_FILES: files.select("file_no"),
            QUARANTINE: rejected_records(records),
        }
    )

    # Skip existing per-encounter rows, the bulk of the data: their ids are lower than any a new row has or references.
    new_encounter_rows = {
        table.name: staged[table.name].filter(col(table.id) > max_encounter_no)
        for table in ENCOUNTER_TABLES
    }
    verify_constraints(
        store.spark, {**staged, **new_encounter_rows}, HOSPITAL, keys_only=True
    )
    return staged.publish()


def get_visits_after(tables: Tables, encounter_no: int) -> DataFrame:
    """Return the appointments and admissions after ``encounter_no``, enriched with patient and doctor attributes."""
    appointments = tables[APPOINTMENTS.name].select(
        "id_cita", "id_paciente", "id_medico"
    )
    admissions = tables[ADMISSIONS.name].selectExpr(
        "id_ingreso AS id_cita", "id_habitacion", "motivo_ingreso"
    )
    appointments = appointments.filter(col("id_cita") > encounter_no)
    visits = appointments.join(admissions, "id_cita")
    lookup_columns = {
        PATIENTS: ["nss_seguro", "fecha_nacimiento", "genero", "id_aseguradora"],
        DOCTORS: ["id_especialidad"],
    }
    for table, columns in lookup_columns.items():
        enriched_df = lookup_join(
            visits,
            tables[table.name].select(table.id, *columns),
            table.id,
            sample_from=appointments,
        )
        visits = enriched_df.select(*visits.columns, *columns)
    return visits


def hospital_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered encounter files into the hospital tables, and return the new visits as stored."""
    tables = normalize.normalize_hospital(
        read_table(spark, data_dir, "raw_encounters"), DEFAULT_RUN_TIME
    )
    store = create_scratch_store(spark, "hospital").commit(replace=tables)
    updated_store = merge_encounter_files(
        store, read_feed(spark, data_dir, "encounters"), DEFAULT_RUN_TIME
    )
    return get_visits_after(updated_store, get_max_encounter_no(store))
