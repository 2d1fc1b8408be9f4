"""Export and load the hospital tables as CSV files without primary key columns.

A row's id is implied by its position in the file. Foreign keys stay valid only if the export writes rows
in id order and the load assigns ids in file order across all part files.
"""

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tablewright.operators.joins import lookup_join
from tablewright.plans.hospital.normalize import DEFAULT_RUN_TIME, normalize_hospital
from tablewright.plans.hospital.schema import (
    APPOINTMENTS,
    DOCTORS,
    ENCOUNTER_TABLES,
    HOSPITAL,
    PATIENTS,
    SPECIALTIES,
)
from tablewright.schema import Tables
from tablewright.sources.csv_tables import ROWS_PER_PART, export_tables
from tablewright.sources.loading import load_csv_tables
from tablewright.sources.store import Snapshot, create_scratch_store
from tablewright.sources.tables import read_table
from tablewright.workspace import new_scratch_path


def export_without_ids(
    raw_df: DataFrame,
    run_time: datetime,
    output_dir: str,
    part_rows: int = ROWS_PER_PART,
) -> None:
    """Normalize the encounters and write the eleven tables as CSV in id order, without their primary key columns.

    The five per-encounter tables reuse a single sort, range-partitioned into about ``part_rows`` rows per partition.
    """
    num_partitions = raw_df.count() // part_rows + 1
    with ExitStack() as cleanup:

        def sort_and_cache(encounter_keys: DataFrame) -> DataFrame:
            # Caching preserves partition order, unlike writing to a table, and lost partitions are recomputed.
            sorted_df = (
                encounter_keys.repartitionByRange(num_partitions, "encounter_no")
                .sortWithinPartitions("encounter_no")
                .persist()
            )
            cleanup.callback(sorted_df.unpersist)
            sorted_df.count()
            return sorted_df

        tables = normalize_hospital(raw_df, run_time, share=sort_and_cache)
        for name, table in HOSPITAL.items():
            sorted_df = (
                tables[name]
                if table in ENCOUNTER_TABLES
                else tables[name].orderBy(table.id)
            )
            tables[name] = sorted_df.drop(table.id)
        export_tables(raw_df.sparkSession, tables, output_dir)


def load_hospital_files(store: Snapshot, input_dir: str) -> Snapshot:
    """Atomically truncate and reload the eleven tables from CSV files, with or without id columns."""
    return load_csv_tables(store, input_dir, HOSPITAL)


def compute_doctor_caseloads(tables: Tables) -> DataFrame:
    """Return each doctor's specialty and counts of appointments, patients and female patients."""
    female_flags = tables[PATIENTS.name].selectExpr(
        PATIENTS.id, "genero = 'F' AS female"
    )
    visit_counts = tables[APPOINTMENTS.name].groupBy(DOCTORS.id, PATIENTS.id).count()
    caseloads = (
        lookup_join(visit_counts, female_flags, PATIENTS.id)
        .groupBy(DOCTORS.id)
        .agg(
            F.sum("count").alias("appointments"),
            count("*").alias("patients"),
            count_if("female").alias("female_patients"),
        )
    )
    doctors = lookup_join(
        tables[DOCTORS.name], tables[SPECIALTIES.name], SPECIALTIES.id
    )
    doctor_details = doctors.select(
        DOCTORS.id, "cedula_profesional", "nombre_especialidad"
    )
    return doctor_details.join(caseloads, DOCTORS.id, "left").fillna(0)


def hospital_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hospital tables without ids, reload them, and compute each doctor's caseload from the result."""
    export_dir = new_scratch_path(spark, "hospital-csv")
    export_without_ids(
        read_table(spark, data_dir, "raw_encounters"), DEFAULT_RUN_TIME, export_dir
    )
    return compute_doctor_caseloads(
        load_hospital_files(create_scratch_store(spark, "hospital"), export_dir)
    )
