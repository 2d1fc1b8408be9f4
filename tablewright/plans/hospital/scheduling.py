"""Appointment candidates, appointment schedules and room occupancy."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from tablewright.functions.dates import interpolate_timestamp
from tablewright.functions.labels import bucket_label
from tablewright.operators.cleaning import drop_null_keys
from tablewright.operators.frames import union_with_label
from tablewright.operators.grouping import first_per_key
from tablewright.operators.joins import combinations, lookup_join, unique_id_per_key
from tablewright.plans.hospital.normalize import GENERAL_MEDICINE, fill_missing_values
from tablewright.sources.tables import read_table
from tablewright.workspace import materialize, materialize_all

ELDERLY_MIN_AGE = 85

SCHEDULE_START = datetime(2025, 3, 1, 10)
SCHEDULE_PERIOD = timedelta(days=60)
# Appointment reasons and statuses, ordered from the lowest risk bucket to the highest.
APPOINTMENT_REASONS = ("Dolor de cabeza", "Chequeo general", "Dificultad respiratoria")
APPOINTMENT_STATUSES = ("Programada", "Completada", "Cancelada", "No Asistió")

CENSUS_START = date(2023, 1, 1)
CENSUS_END = date(2024, 12, 31)


def find_appointment_candidates(
    raw_df: DataFrame, min_age: int = ELDERLY_MIN_AGE
) -> DataFrame:
    """Cross join patients aged ``min_age`` or older with general-medicine doctors, counting past encounters per pair.

    Both sides are filtered on their first encounter before the cross join. Each patient row carries an array of
    encounter counts per doctor, which avoids another join on the cross product.
    """
    encounters = fill_missing_values(raw_df)

    def get_first_encounter(key: str, column: str) -> DataFrame:
        return first_per_key(
            drop_null_keys(encounters, key).select(key, column, "row_no"), key, "row_no"
        )

    is_general_medicine = col("apache_3j_bodysystem") == GENERAL_MEDICINE
    join_inputs = {
        "patients": get_first_encounter("patient_id", "age")
        .filter(col("age") >= min_age)
        .select("patient_id"),
        "doctors": get_first_encounter("hospital_id", "apache_3j_bodysystem")
        .filter(is_general_medicine)
        .select("hospital_id"),
    }
    patients, doctors = materialize_all(raw_df.sparkSession, join_inputs).values()
    pair_columns = ["patient_id", "hospital_id"]
    doctor_encounters = lookup_join(
        raw_df.select(*pair_columns), doctors, "hospital_id", "left_semi"
    )
    past_counts = doctor_encounters.groupBy(*pair_columns).count().groupBy("patient_id")
    past_counts = past_counts.agg(
        expr("sort_array(collect_list(struct(hospital_id, count))) AS past")
    )
    candidates = combinations(
        materialize(patients.join(past_counts, "patient_id", "left")), doctors
    )
    count_expr = (
        "get(past, int(array_position(past.hospital_id, hospital_id)) - 1).count"
    )
    return candidates.selectExpr(
        *pair_columns, f"coalesce({count_expr}, 0) AS past_encounters"
    )


def schedule_appointments(raw_df: DataFrame, stays: DataFrame) -> DataFrame:
    """Create one appointment per encounter with a valid risk score, and one completed appointment per stay.

    The risk score determines the time, reason and status of an encounter's appointment.
    """
    encounter_appointments = raw_df.filter("risk_prob BETWEEN 0 AND 1").select(
        "patient_id",
        "hospital_id",
        interpolate_timestamp("risk_prob", SCHEDULE_START, SCHEDULE_PERIOD).alias(
            "fecha_hora"
        ),
        bucket_label("risk_prob", APPOINTMENT_REASONS).alias("motivo_consulta"),
        bucket_label("risk_prob", APPOINTMENT_STATUSES).alias("estado_cita"),
    )
    stay_appointments = stays.selectExpr(
        "patient_id",
        "bigint(NULL) AS hospital_id",
        "admitted_at AS fecha_hora",
        "reason AS motivo_consulta",
        "'Completada' AS estado_cita",
    )
    return union_with_label(
        {"encounter": encounter_appointments, "stay": stay_appointments}, "origin"
    )


def _occupancy_deltas(stays: DataFrame, start: date, end: date) -> DataFrame:
    """Return admissions and the net change in stays and patients, per room and day with a start or end event."""
    intervals = stays.selectExpr(
        "icu_id",
        "patient_id",
        f"int(date(admitted_at) >= DATE '{start}') AS admitted",
        f"greatest(date(admitted_at), DATE '{start}') AS first_day",
        f"least(date(discharged_at), DATE '{end}') AS last_day",
    ).filter("first_day <= last_day")
    events_expr = "stack(2, first_day, 1, admitted, last_day + 1, -1, 0) AS (day, stays, admissions)"
    patient_deltas = (
        intervals.selectExpr("icu_id", "patient_id", events_expr)
        .groupBy("icu_id", "patient_id", "day")
        .agg(F.sum("stays").alias("stays"), F.sum("admissions").alias("admissions"))
        .withColumn(
            "open",
            F.sum("stays").over(
                Window.partitionBy("icu_id", "patient_id").orderBy("day")
            ),
        )
    )
    # Count a patient with overlapping stays once: +1 when the first stay starts, -1 when the last one ends.
    return patient_deltas.groupBy("icu_id", "day").agg(
        F.sum("stays").alias("stays"),
        F.sum("admissions").alias("admissions"),
        expr(
            "sum(IF(patient_id IS NULL, 0, int(open > 0) - int(open - stays > 0))) AS patients"
        ),
    )


def compute_daily_census(
    stays: DataFrame,
    rooms: DataFrame,
    start: date = CENSUS_START,
    end: date = CENSUS_END,
) -> DataFrame:
    """Count stays, admissions and distinct patients per occupied room and day. Undischarged stays run through ``end``.

    Each stay becomes two delta events instead of one row per day. Deltas are aggregated by day before
    any window function, so window partition size is bounded by the number of days in the report.
    """
    valid_stays = stays.filter(
        "admitted_at IS NOT NULL AND (discharged_at IS NULL OR discharged_at >= admitted_at)"
    )
    room_lookup = unique_id_per_key(rooms, "room_number", "icu_id").filter(
        "NOT ambiguous"
    )
    matched_stays = lookup_join(
        valid_stays.drop("reason").distinct(), room_lookup, "room_number", "inner"
    )

    room_window = Window.partitionBy("icu_id").orderBy("day")
    running_totals = _occupancy_deltas(matched_stays, start, end).withColumns(
        {
            "stay_count": F.sum("stays").over(room_window),
            "patient_count": F.sum("patients").over(room_window),
            "next_change": lead("day").over(room_window),
        }
    )
    daily_df = running_totals.filter("stay_count > 0").withColumn(
        "census_date", expr("explode(sequence(day, next_change - 1))")
    )
    return daily_df.join(rooms.select("icu_id", "room_type"), "icu_id").selectExpr(
        "icu_id",
        "census_date",
        "room_type",
        "stay_count",
        "IF(census_date = day, admissions, 0) AS admitted_count",
        "patient_count",
    )


def appointment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair elderly patients with general-medicine doctors as appointment candidates."""
    return find_appointment_candidates(read_table(spark, data_dir, "raw_encounters"))


def appointment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive appointments from encounter risk scores and union them with those from ward stays."""
    raw_df = read_table(spark, data_dir, "raw_encounters")
    stays = read_table(spark, data_dir, "ward_stays")
    return schedule_appointments(raw_df, stays)


def room_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy per room for 2023 and 2024."""
    return compute_daily_census(
        read_table(spark, data_dir, "ward_stays"),
        read_table(spark, data_dir, "ward_rooms"),
    )
