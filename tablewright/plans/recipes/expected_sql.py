"""Expected results of the recipes, written in DuckDB SQL. Each constant is named after its recipe."""

from tablewright.plans import duckdb_terms as terms
from tablewright.plans.catalog.expected_sql import (
    CATALOG_FLAT_VIEW,
    CATALOG_NORMALIZE,
    RATING_LABELS,
)
from tablewright.plans.duckdb_terms import CATALOG_CTES, HOSPITAL_CTES, SALES_CTES
from tablewright.plans.hospital.expected_sql import HOSPITAL_NORMALIZE
from tablewright.plans.sales.expected_sql import SALES_LOSSLESS_CHECK, SALES_NORMALIZE

PROJECT_RENAME = 'SELECT * EXCLUDE (row_no) RENAME (show_type AS "type", cast_names AS "cast") FROM raw_titles'

DROP_NULL_KEYS = "SELECT * FROM raw_encounters WHERE patient_id IS NOT NULL AND hospital_id IS NOT NULL"

PREDICATE_FILTER = """
SELECT * FROM title_links WHERE link_kind = 'cast' AND credit_order BETWEEN 1 AND 3
UNION ALL SELECT * FROM title_links WHERE link_kind = 'country' AND is_primary"""

TRIM_STRINGS = (
    f"SELECT row_no, {terms.trim('COLUMNS(* EXCLUDE (row_no))')} FROM raw_invoice_lines"
)

FILL_DEFAULTS = f"""
WITH {HOSPITAL_CTES}
SELECT row_no, age, icu_id, source AS icu_admit_source, body_system AS apache_3j_bodysystem FROM filled"""

RESTRICT_DOMAIN = (
    "SELECT row_no, IF(gender IN ('M', 'F'), gender, 'O') AS gender FROM raw_encounters"
)

COERCE_NUMERIC = f"SELECT row_no, unit_price, {terms.number('unit_price')} AS price FROM raw_invoice_lines"

COERCE_INTEGER = f"""
SELECT row_no, customer_id, {terms.parse_integer('customer_id')} AS customer FROM raw_invoice_lines"""

DECODE_LABELS = f"""
WITH {RATING_LABELS}
SELECT row_no, rating, coalesce(label, 'Sin descripción') AS label
FROM raw_titles LEFT JOIN rating_labels ON code = rating"""

CONSTANT_COLUMNS = """
SELECT stay_id, '500 mg' AS dosis, 'Cada 8 horas' AS frecuencia, 5 AS duracion_dias FROM ward_stays"""

COLLAPSE_WHITESPACE = f"SELECT row_no, {terms.collapse_whitespace('description')} AS description FROM raw_titles"

SPLIT_LIST = f"""
SELECT row_no, len(names)::INTEGER AS token_count, coalesce(array_to_string(names, '|'), '') AS tokens
FROM (SELECT row_no, {terms.tokens('cast_names')} AS names FROM raw_titles)"""

STANDARDIZE_DATES = (
    f"SELECT row_no, date_added, {terms.date('date_added')} AS added_on FROM raw_titles"
)

SPLIT_QUANTITY_UNIT = f"""
SELECT row_no, {terms.amount('duration')} AS amount, {terms.unit('duration')} AS unit FROM raw_titles"""

JOIN_QUANTITY_UNIT = (
    f"SELECT row_no, amount || ' ' || unit AS duration FROM ({SPLIT_QUANTITY_UNIT})"
)

COERCE_TIMESTAMP = f"""
SELECT row_no, invoice_date, {terms.time('invoice_date')} AS invoiced_at FROM raw_invoice_lines"""

FORMAT_TIMESTAMP = """
SELECT order_no, strftime(ordered_at, '%Y-%m-%d %H:%M:%S') AS time_text,
       strftime(ordered_at, '%Y-%m-%d') AS date_text
FROM medication_orders"""

TEMPLATE_COLUMNS = """
SELECT row_no, 'Hab-' || icu_id AS room, 'CED-' || hospital_id AS licence FROM raw_encounters"""

BIRTH_DATE_FROM_AGE = f"""
WITH {HOSPITAL_CTES}
SELECT row_no, CASE WHEN born BETWEEN 1 AND 9999 THEN make_date(born::INTEGER, 1, 1) END AS born_on
FROM (SELECT row_no, 2026 - trunc(age) AS born FROM filled)"""

RUN_TIMESTAMP = (
    "SELECT row_no, TIMESTAMP '2026-01-01 12:00:00' AS recorded_at FROM raw_encounters"
)

DATE_OFFSET = "SELECT stay_id, discharged_at::DATE + 1 AS follow_up_on FROM ward_stays"

INTERVAL_OFFSET = """
SELECT row_no,
       TIMESTAMP '2025-03-01 10:00:00' + to_seconds(round_even(risk_prob * 5184000, 0)) AS scheduled_at
FROM raw_encounters WHERE risk_prob BETWEEN 0 AND 1 AND NOT isnan(risk_prob)"""

BUCKET_LABEL = """
SELECT row_no,
       CASE WHEN risk_prob <= 0.25 THEN 'low' WHEN risk_prob < 0.75 THEN 'medium'
            ELSE 'high' END AS risk_level
FROM raw_encounters WHERE risk_prob BETWEEN 0 AND 1 AND NOT isnan(risk_prob)"""

SORT_VALUES = "SELECT title, row_no FROM raw_titles ORDER BY title NULLS FIRST, row_no"

HEAD_ROWS = "SELECT * FROM raw_encounters ORDER BY row_no LIMIT 5000"

ROW_SURROGATE_KEY = "SELECT row_no, row_number() OVER (ORDER BY row_no) AS line_id FROM raw_invoice_lines"

FIRST_PER_KEY = """
SELECT stay_id, * EXCLUDE (stay_id) FROM medication_orders
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY order_no) = 1"""

MODE_PER_KEY = """
SELECT hospital_id, apache_3j_bodysystem FROM raw_encounters WHERE hospital_id IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (
    PARTITION BY hospital_id ORDER BY count(apache_3j_bodysystem) DESC, apache_3j_bodysystem) = 1"""

SORTED_STRING_AGG = """
SELECT stay_id, string_agg(DISTINCT brand_name, ', ' ORDER BY brand_name) AS brands
FROM medication_orders GROUP BY stay_id"""

DIMENSION_FIRST_SEEN = """
SELECT row_number() OVER (ORDER BY min(stay_id)) AS reason_id, reason
FROM ward_stays WHERE reason IS NOT NULL GROUP BY reason"""

DIMENSION_SORTED = """
SELECT row_number() OVER (ORDER BY description) AS description_id, description
FROM raw_invoice_lines WHERE description IS NOT NULL GROUP BY description"""

_EXPORT_ENTRIES = f"({terms.explode_lists_sql('title_updates')})"

EXPLODE_LIST = f"SELECT update_no, token_no, token FROM {_EXPORT_ENTRIES} WHERE list_name = 'cast_names'"

LIST_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY token) AS member_id, token
FROM {_EXPORT_ENTRIES} WHERE entity = 'genre' GROUP BY token"""

SHARED_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY token) AS member_id, token
FROM {_EXPORT_ENTRIES} WHERE entity = 'person' GROUP BY token"""

_EXPORT_PAIRS = f"""(
    SELECT list_name, update_no, dense_rank() OVER (PARTITION BY list_name ORDER BY token) AS member_id,
           min(token_no) AS token_no
    FROM {_EXPORT_ENTRIES} GROUP BY list_name, update_no, token)"""

BRIDGE = (
    f"SELECT update_no, member_id FROM {_EXPORT_PAIRS} WHERE list_name = 'listed_in'"
)

BRIDGE_ORDINAL = f"SELECT update_no, member_id, token_no FROM {_EXPORT_PAIRS} WHERE list_name = 'cast_names'"

BRIDGE_PRIMARY = f"""
SELECT update_no, member_id, token_no = 1 AS is_primary FROM {_EXPORT_PAIRS} WHERE list_name = 'country'"""

INLINE_TABLE = f"""
WITH {RATING_LABELS}
SELECT code AS rating, label, (SELECT count(*) FROM raw_titles WHERE rating = code) AS records
FROM rating_labels"""

RESOLVE_FK_LEFT = f"""
WITH {HOSPITAL_CTES}
SELECT stay_id, patient_id, id_paciente
FROM ward_stays LEFT JOIN (SELECT DISTINCT patient_id, id_paciente FROM encounters) USING (patient_id)"""

RESOLVE_FK_INNER = f"{RESOLVE_FK_LEFT} WHERE id_paciente IS NOT NULL"

RESOLVE_FK_LAST = f"""
WITH {CATALOG_CTES} SELECT link_no, show_id, id_titulo FROM title_links LEFT JOIN owners USING (show_id)"""

SCALAR_LOOKUP = f"""
WITH {CATALOG_CTES}
SELECT link_no, link_name AS nombre,
       (SELECT member_id FROM members WHERE entity = 'genre' AND token = link_name) AS id_genero
FROM title_links WHERE link_kind = 'genre'"""

DISJUNCTIVE_JOIN = f"""
WITH {CATALOG_CTES}
SELECT DISTINCT id_titulo, member_id AS id_persona
FROM title_links JOIN owners USING (show_id) JOIN members ON entity = 'person' AND token = link_name
WHERE link_kind = 'director'"""

SNOWFLAKE_JOIN = f"""
WITH {SALES_CTES}
SELECT invoice_items.*, description, customer_id, invoice_date, country
FROM invoice_items JOIN ({SALES_LOSSLESS_CHECK}) USING (item_id)"""

UNION_ALL = """
SELECT 'file' AS origin, * EXCLUDE (row_no) FROM raw_titles
UNION ALL SELECT 'export', * EXCLUDE (update_no, exported_at) FROM title_updates"""

CSV_SINK = f"WITH {SALES_CTES} SELECT * REPLACE (nullif(invoice_no, '') AS invoice_no) FROM invoices"

TABLE_SET_OVERWRITE = f"""
SELECT table_name, row_count FROM ({SALES_NORMALIZE}) WHERE table_name <> 'ecommerce_raw'"""

VALIDATED_PUBLISH = f"SELECT table_name, row_count FROM ({HOSPITAL_NORMALIZE})"

REGISTER_TABLES = f"""
WITH {HOSPITAL_CTES}
SELECT body_system AS nombre_especialidad, count(*) FILTER (row_no = doctor_row) AS doctors
FROM encounters GROUP BY body_system"""

INSERT_SELECT = """
SELECT row_no AS stay_id, NULL::BIGINT AS file_no, patient_id, NULL::VARCHAR AS room_number,
       NULL::TIMESTAMP AS admitted_at, NULL::TIMESTAMP AS discharged_at, apache_3j_bodysystem AS reason
FROM raw_encounters"""

APPLY_DEFAULTS = """
SELECT (SELECT coalesce(max(stay_id), 0) FROM ward_stays) + row_number() OVER (ORDER BY row_no) AS stay_id,
       patient_id, NULL::VARCHAR AS room_number, 'Medicina General' AS reason
FROM raw_encounters"""

TABLE_ROW_COUNTS = f"""
SELECT table_name, row_count FROM ({CATALOG_NORMALIZE})
UNION ALL SELECT 'v_titulos_planos', count(*) FROM ({CATALOG_FLAT_VIEW})"""

REDUNDANCY_REPORT = f"""
WITH sizes AS (
    SELECT table_name, row_count, [3, 3, 2, 2, 2, 10, 2, 3, 3, 2][load_order] AS column_count
    FROM ({CATALOG_NORMALIZE}))
SELECT *, row_count * column_count AS cell_count,
       100 * (1 - (SELECT sum(row_count * column_count) FROM sizes)
                / (SELECT nullif(12 * count(*), 0) FROM raw_titles)) AS reduction_pct
FROM (FROM sizes UNION ALL SELECT 'raw_titles', count(*), 12 FROM raw_titles)"""
