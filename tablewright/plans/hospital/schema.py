"""Schemas for the flat encounter file and the eleven tables it is normalized into.

The model repurposes source columns: hospitals map to doctors, body systems to specialties,
admission sources to insurers and intensive care units (ICUs) to rooms.
"""

from tablewright.schema import Field, Table, declare, define_serial_table
from tablewright.sources.flat import FlatFormat
from tablewright.sources.tables import get_data_columns

CORE_COLUMNS = (
    "encounter_id",
    "patient_id",
    "hospital_id",
    "age",
    "gender",
    "icu_id",
    "icu_admit_source",
    "apache_3j_bodysystem",
    "pre_icu_los_days",
)
HOSPITAL_FORMAT = FlatFormat(
    "hospital",
    {name: get_data_columns("raw_encounters")[name] for name in CORE_COLUMNS},
)


def _foreign_key(parent: Table, required: bool = True) -> Field:
    return Field(parent.id, "bigint", required=required, parent=parent.name)


SPECIALTIES = define_serial_table(
    "cat_especialidades",
    "Medical specialties.",
    "id_especialidad",
    Field("nombre_especialidad"),
)
INSURERS = define_serial_table(
    "cat_aseguradoras",
    "Insurers.",
    "id_aseguradora",
    Field("nombre_aseguradora"),
    Field("telefono_contacto"),
)
ROOMS = define_serial_table(
    "cat_habitaciones",
    "Rooms.",
    "id_habitacion",
    Field("numero_habitacion"),
    Field("tipo_habitacion"),
    Field("estado_habitacion"),
)
MEDICATIONS = define_serial_table(
    "cat_medicamentos",
    "Medications.",
    "id_medicamento",
    Field("nombre_comercial"),
    Field("componente_actico"),
    Field("presentacion"),
)
DOCTORS = define_serial_table(
    "medicos",
    "Doctors, one per hospital of the source.",
    "id_medico",
    Field("nombre"),
    Field("apellido"),
    Field("cedula_profesional"),
    _foreign_key(SPECIALTIES),
    Field("telefono"),
    Field("email"),
)
PATIENTS = define_serial_table(
    "pacientes",
    "Patients, as their first encounter describes them.",
    "id_paciente",
    Field("nombre"),
    Field("apellido"),
    Field("fecha_nacimiento", "date"),
    Field("genero"),
    Field("telefono"),
    Field("email"),
    _foreign_key(INSURERS, required=False),
    Field("nss_seguro"),
)
APPOINTMENTS = define_serial_table(
    "citas_medicas",
    "Appointments.",
    "id_cita",
    _foreign_key(PATIENTS),
    _foreign_key(DOCTORS),
    Field("fecha_hora", "timestamp_ntz"),
    Field("motivo_consulta"),
    Field("estado_cita"),
)
ADMISSIONS = define_serial_table(
    "ingresos_hospitalarios",
    "Admissions.",
    "id_ingreso",
    _foreign_key(PATIENTS),
    _foreign_key(ROOMS, required=False),
    Field("fecha_ingreso", "timestamp_ntz"),
    Field("fecha_alta", "timestamp_ntz"),
    Field("motivo_ingreso"),
)
HISTORIES = define_serial_table(
    "historiales_clinicos",
    "Clinical histories.",
    "id_historial",
    _foreign_key(PATIENTS),
    _foreign_key(DOCTORS),
    Field("fecha_registro", "timestamp_ntz"),
    Field("sintomas"),
    Field("diagnostico"),
)
PRESCRIPTIONS = define_serial_table(
    "recetas_medicas",
    "Prescriptions.",
    "id_receta",
    _foreign_key(HISTORIES),
    Field("fecha_emision", "date"),
)
PRESCRIPTION_LINES = define_serial_table(
    "detalles_recetas",
    "The medications on each prescription.",
    "id_detalle",
    _foreign_key(PRESCRIPTIONS),
    _foreign_key(MEDICATIONS),
    Field("dosis"),
    Field("frecuencia"),
    Field("duracion_dias", "int"),
)

ENCOUNTER_TABLES = (
    APPOINTMENTS,
    ADMISSIONS,
    HISTORIES,
    PRESCRIPTIONS,
    PRESCRIPTION_LINES,
)
HOSPITAL = declare(
    SPECIALTIES, INSURERS, ROOMS, MEDICATIONS, DOCTORS, PATIENTS, *ENCOUNTER_TABLES
)
