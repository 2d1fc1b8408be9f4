"""DuckDB SQL for the expected results of the hospital queries. Each constant is named after its query."""

from tablewright.plans.duckdb_terms import HOSPITAL_CTES

HOSPITAL_SPECIALTIES = f"""
WITH {HOSPITAL_CTES} SELECT DISTINCT id_especialidad, body_system AS nombre_especialidad FROM encounters"""

HOSPITAL_INSURERS = f"""
WITH {HOSPITAL_CTES}
SELECT DISTINCT id_aseguradora, source AS nombre_aseguradora, '555-000-0000' AS telefono_contacto
FROM encounters"""

HOSPITAL_ROOMS = f"""
WITH {HOSPITAL_CTES}
SELECT DISTINCT id_habitacion, 'Hab-' || icu_id AS numero_habitacion, 'UCI' AS tipo_habitacion,
       'Ocupada' AS estado_habitacion
FROM encounters"""

HOSPITAL_CATALOGS = f"""
SELECT 'cat_habitaciones' AS table_name, * FROM ({HOSPITAL_ROOMS}) AS rooms(id, label, detail_1, detail_2)
UNION ALL SELECT 'cat_especialidades', *, NULL, NULL FROM ({HOSPITAL_SPECIALTIES})
UNION ALL SELECT 'cat_aseguradoras', *, NULL FROM ({HOSPITAL_INSURERS})
UNION ALL SELECT 'cat_medicamentos', id, brand, brand, form
FROM (VALUES (1, 'Paracetamol', 'Tabletas 500mg'), (2, 'Ibuprofeno', 'Cápsulas 400mg'),
             (3, 'Omeprazol', 'Cápsulas 20mg'), (4, 'Amoxicilina', 'Suspensión')) AS fixed(id, brand, form)"""

HOSPITAL_DOCTORS = f"""
WITH {HOSPITAL_CTES}
SELECT id_medico, 'Médico' AS nombre, 'Hosp_' || hospital_id AS apellido,
       'CED-' || hospital_id AS cedula_profesional, id_especialidad, '555-123-4567' AS telefono,
       'med_' || hospital_id || '@hospital.com' AS email
FROM encounters WHERE row_no = doctor_row"""

HOSPITAL_PATIENTS = f"""
WITH {HOSPITAL_CTES}
SELECT id_paciente, 'Paciente' AS nombre, 'ID_' || patient_id AS apellido,
       CASE WHEN 2026 - trunc(age) BETWEEN 1 AND 9999
            THEN make_date((2026 - trunc(age))::INTEGER, 1, 1) END AS fecha_nacimiento,
       IF(gender IN ('M', 'F'), gender, 'O') AS genero, '555-987-6543' AS telefono,
       'paciente_' || patient_id || '@mail.com' AS email, id_aseguradora, 'NSS-' || patient_id AS nss_seguro
FROM encounters WHERE row_no = patient_row"""

HOSPITAL_VISITS = f"""
WITH {HOSPITAL_CTES}
SELECT id AS id_cita, id AS id_ingreso, id_paciente, id_medico, id_habitacion, moment AS fecha_hora,
       'Evaluación inicial UCI' AS motivo_consulta, 'Completada' AS estado_cita, moment AS fecha_ingreso,
       NULL::TIMESTAMP AS fecha_alta, body_system AS motivo_ingreso
FROM encounters"""

HOSPITAL_APPOINTMENTS = f"""
SELECT id_cita, id_paciente, id_medico, fecha_hora, motivo_consulta, estado_cita FROM ({HOSPITAL_VISITS})"""

HOSPITAL_ADMISSIONS = f"""
SELECT id_ingreso, id_paciente, id_habitacion, fecha_ingreso, fecha_alta, motivo_ingreso
FROM ({HOSPITAL_VISITS})"""

HOSPITAL_CLINICAL_RECORDS = f"""
WITH {HOSPITAL_CTES}
SELECT id AS id_historial, id_paciente, id_medico, moment AS fecha_registro,
       'Síntomas de ' || body_system AS sintomas, 'Diagnóstico APACHE: ' || body_system AS diagnostico,
       id AS id_receta, moment::DATE AS fecha_emision, id AS id_detalle, 1::BIGINT AS id_medicamento,
       '500 mg' AS dosis, 'Cada 8 horas' AS frecuencia, 5 AS duracion_dias
FROM encounters"""

HOSPITAL_HISTORIES = f"""
SELECT id_historial, id_paciente, id_medico, fecha_registro, sintomas, diagnostico
FROM ({HOSPITAL_CLINICAL_RECORDS})"""

HOSPITAL_PRESCRIPTIONS = (
    f"SELECT id_receta, id_historial, fecha_emision FROM ({HOSPITAL_CLINICAL_RECORDS})"
)

HOSPITAL_PRESCRIPTION_LINES = f"""
SELECT id_detalle, id_receta, id_medicamento, dosis, frecuencia, duracion_dias
FROM ({HOSPITAL_CLINICAL_RECORDS})"""

HOSPITAL_NORMALIZE = f"""
WITH {HOSPITAL_CTES}
SELECT unnest(['cat_especialidades', 'cat_aseguradoras', 'cat_habitaciones', 'cat_medicamentos', 'medicos',
               'pacientes', 'citas_medicas', 'ingresos_hospitalarios', 'historiales_clinicos',
               'recetas_medicas', 'detalles_recetas']) AS table_name,
       unnest(range(1, 12))::INTEGER AS load_order,
       unnest([count(DISTINCT id_especialidad), count(DISTINCT id_aseguradora), count(DISTINCT id_habitacion),
               4, count(DISTINCT id_medico), count(DISTINCT id_paciente),
               count(*), count(*), count(*), count(*), count(*)]) AS row_count
FROM encounters"""

HOSPITAL_LOAD = f"""
WITH {HOSPITAL_CTES},
women AS (SELECT id_paciente FROM encounters WHERE row_no = patient_row AND gender = 'F')
SELECT id_medico, 'CED-' || hospital_id AS cedula_profesional,
       nullif(arg_min(body_system, row_no), '') AS nombre_especialidad, count(*) AS appointments,
       count(DISTINCT id_paciente) AS patients,
       count(DISTINCT id_paciente) FILTER (id_paciente IN (FROM women)) AS female_patients
FROM encounters GROUP BY id_medico, hospital_id"""

HOSPITAL_STAYS_INSERT = f"""
WITH {HOSPITAL_CTES},
rooms AS (
    SELECT room_number, count(*) AS units, IF(count(*) = 1, min(icu_id), NULL) AS icu_id
    FROM ward_rooms GROUP BY room_number),
judged AS (
    SELECT *, CASE WHEN id_paciente IS NULL THEN 'unknown_patient' WHEN units > 1 THEN 'ambiguous_room'
                   ELSE 'inserted' END AS outcome
    FROM (SELECT DISTINCT * FROM ward_stays)
    LEFT JOIN (SELECT DISTINCT patient_id, id_paciente FROM encounters) USING (patient_id)
    LEFT JOIN rooms USING (room_number)
    LEFT JOIN (SELECT DISTINCT icu_id, id_habitacion FROM encounters) USING (icu_id))
SELECT stay_id, outcome,
       CASE WHEN outcome = 'inserted'
            THEN (SELECT count(*) FROM encounters) + row_number() OVER (PARTITION BY outcome ORDER BY stay_id)
       END AS id_ingreso,
       id_paciente, id_habitacion, admitted_at AS fecha_ingreso, discharged_at AS fecha_alta,
       reason AS motivo_ingreso
FROM judged"""

PRESCRIPTIONS_INSERT_SELECT = """
SELECT DISTINCT dense_rank() OVER (ORDER BY stay_id) AS id_receta, stay_id AS id_historial,
       admitted_at::DATE + 1 AS fecha_emision
FROM ward_stays"""

PRESCRIPTION_LINES_INSERT = f"""
WITH brands AS (SELECT brand_name, count(*) AS matches, min(medication_id) AS id FROM formulary GROUP BY ALL)
SELECT DISTINCT order_no,
       CASE WHEN id_receta IS NULL THEN 'unknown_stay' WHEN matches > 1 THEN 'ambiguous_medication'
            WHEN matches IS NULL THEN 'unknown_medication' ELSE 'inserted' END AS outcome,
       id_receta, IF(matches = 1, id, NULL) AS id_medicamento, dose AS dosis, frequency AS frecuencia,
       duration_days AS duracion_dias
FROM medication_orders
LEFT JOIN ({PRESCRIPTIONS_INSERT_SELECT}) ON id_historial = stay_id
LEFT JOIN brands USING (brand_name)"""

APPOINTMENT_PAIRS = f"""
WITH {HOSPITAL_CTES},
patients AS (SELECT patient_id FROM encounters WHERE row_no = patient_row AND age >= 85),
doctors AS (SELECT hospital_id FROM encounters WHERE row_no = doctor_row AND body_system = 'Medicina General')
SELECT *, (SELECT count(*) FROM raw_encounters
           WHERE patient_id = patients.patient_id AND hospital_id = doctors.hospital_id) AS past_encounters
FROM patients, doctors WHERE patient_id IS NOT NULL AND hospital_id IS NOT NULL"""

APPOINTMENT_SCHEDULE = """
SELECT 'encounter' AS origin, patient_id, hospital_id,
       TIMESTAMP '2025-03-01 10:00:00' + to_seconds(round_even(risk_prob * 5184000, 0)) AS fecha_hora,
       CASE round_even(risk_prob * 2, 0) WHEN 0 THEN 'Dolor de cabeza' WHEN 1 THEN 'Chequeo general'
            ELSE 'Dificultad respiratoria' END AS motivo_consulta,
       CASE round_even(risk_prob * 3, 0) WHEN 0 THEN 'Programada' WHEN 1 THEN 'Completada'
            WHEN 2 THEN 'Cancelada' ELSE 'No Asistió' END AS estado_cita
FROM raw_encounters WHERE risk_prob BETWEEN 0 AND 1 AND NOT isnan(risk_prob)
UNION ALL SELECT 'stay', patient_id, NULL, admitted_at, reason, 'Completada' FROM ward_stays"""

ROOM_DAILY_CENSUS = """
WITH rooms AS (FROM ward_rooms QUALIFY count(*) OVER (PARTITION BY room_number) = 1),
days AS (SELECT DATE '2023-01-01' + unnest(range(731))::INTEGER AS census_date)
SELECT icu_id, census_date, room_type, count(*) AS stay_count,
       count(*) FILTER (admitted_at::DATE = census_date) AS admitted_count,
       count(DISTINCT patient_id) AS patient_count
FROM (SELECT DISTINCT * FROM ward_stays WHERE (discharged_at < admitted_at) IS NOT TRUE)
JOIN rooms USING (room_number)
JOIN days ON census_date BETWEEN admitted_at::DATE AND coalesce(discharged_at::DATE, DATE '9999-12-31')
GROUP BY ALL"""
