"""Shared DuckDB SQL expressions and CTEs for the ``expected_sql`` modules, which define each query's expected result.

The tests validate the Spark jobs against these reference queries. They are written for clarity on a single
node, read the standard input tables as views, and share no logic with the jobs.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def tokens(expr: str) -> str:
    return f"[{collapse_whitespace('piece')} FOR piece IN string_split(coalesce({expr}, ''), ',') IF {collapse_whitespace('piece')} <> '']"


def number(expr: str) -> str:
    value = f"try_cast({trim(expr)} AS DOUBLE)"
    is_numeric = (
        rf"regexp_full_match({trim(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({trim(expr)}, '[+-]?\d+\.?\d*')
             THEN try_cast(split_part({trim(expr)}, '.', 1) AS BIGINT)
             ELSE try_cast(trunc({number(expr)}) AS BIGINT) END"""


def date(expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({collapse_whitespace(expr)}, '[A-Za-z]+ \d\d?, \d{{4}}|\d{{4}}-\d\d?-\d\d?')
                  AND NOT contains({expr}, '0000')
             THEN try_strptime({collapse_whitespace(expr)}, ['%B %d, %Y', '%b %d, %Y', '%Y-%m-%d'])::DATE END"""


def time(expr: str) -> str:
    formats = (
        "['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']"
    )
    pattern = r"(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) \d\d?:\d\d(:\d\d)?"
    return f"""
        CASE WHEN regexp_full_match({trim(expr)}, '{pattern}') AND NOT contains({expr}, '0000')
             THEN try_strptime({trim(expr)}, {formats}) END"""


def amount(expr: str) -> str:
    return rf"try_cast(regexp_extract({collapse_whitespace(expr)}, '^([+-]?\d+) ', 1) AS INTEGER)"


def unit(expr: str) -> str:
    unit_token = f"lower(split_part({collapse_whitespace(expr)}, ' ', 2))"
    return f"""
        CASE WHEN {amount(expr)} IS NULL THEN NULL WHEN {unit_token} LIKE 'min%' THEN 'min'
             ELSE upper(left({unit_token}, 1)) || substring({unit_token}, 2) END"""


def explode_lists_sql(relation: str) -> str:
    """Return SQL that explodes the four list columns into rows with ``list_name``, ``token`` and ``token_no``."""
    return " UNION ALL ".join(
        f"""SELECT * EXCLUDE (pieces), '{column}' AS list_name, '{entity}' AS entity,
                   unnest(pieces) AS token, generate_subscripts(pieces, 1)::INTEGER AS token_no
            FROM (SELECT *, {tokens(column)} AS pieces FROM {relation})"""
        for column, entity in (
            ("director", "person"),
            ("cast_names", "person"),
            ("country", "country"),
            ("listed_in", "genre"),
        )
    )


CATALOG_CTES = f"""
records AS (
    SELECT * REPLACE ({trim('show_id')} AS show_id), row_number() OVER (ORDER BY row_no) AS id_titulo
    FROM raw_titles WHERE show_id IS NOT NULL),
owners AS (SELECT show_id, max(id_titulo) AS id_titulo FROM records GROUP BY show_id),
entries AS ({explode_lists_sql('records')}),
members AS (
    SELECT entity, token, row_number() OVER (PARTITION BY entity ORDER BY token) AS member_id
    FROM entries GROUP BY entity, token),
pairs AS (
    SELECT list_name, entity, show_id, token, owners.id_titulo, member_id,
           first(token_no ORDER BY row_no, token_no) AS token_no
    FROM entries JOIN owners USING (show_id) JOIN members USING (entity, token) GROUP BY ALL),
types AS (
    SELECT row_number() OVER (ORDER BY min(row_no)) AS id, show_type AS code
    FROM records WHERE show_type IS NOT NULL GROUP BY show_type),
ratings AS (
    SELECT row_number() OVER (ORDER BY min(row_no)) AS id, rating AS code
    FROM records WHERE rating IS NOT NULL GROUP BY rating),
titles AS (
    SELECT id_titulo, show_id, types.id AS id_tipo, ratings.id AS id_clasificacion,
           coalesce({trim('title')}, 'Sin título') AS titulo, {date('date_added')} AS fecha_agregado,
           release_year AS anio_estreno, {amount('duration')} AS duracion_valor,
           {unit('duration')} AS duracion_unidad, {trim('description')} AS descripcion, row_no
    FROM records
    LEFT JOIN types ON types.code = {trim('show_type')}
    LEFT JOIN ratings ON ratings.code = {trim('rating')})"""

UPDATE_CTES = f"""
updates AS (
    SELECT DISTINCT * REPLACE ({trim('show_id')} AS show_id) FROM title_updates WHERE show_id IS NOT NULL),
update_entries AS ({explode_lists_sql('updates')}),
winners AS (
    SELECT *, min(update_no) OVER (PARTITION BY show_id) AS first_update_no FROM updates
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, update_no DESC) = 1)"""

SALES_CTES = f"""
typed AS (
    SELECT row_no, {trim('invoice_no')} AS invoice_no, {trim('stock_code')} AS stock_code,
           {trim('description')} AS description, {parse_integer('quantity')} AS quantity,
           {time('invoice_date')} AS invoice_date, {number('unit_price')} AS unit_price,
           {parse_integer('customer_id')} AS customer_id, {trim('country')} AS country
    FROM raw_invoice_lines),
lines AS (SELECT *, row_number() OVER (ORDER BY row_no) AS item_id FROM typed WHERE customer_id IS NOT NULL),
countries AS (
    SELECT row_number() OVER (ORDER BY country) AS country_id, country AS country_name
    FROM lines WHERE country IS NOT NULL GROUP BY country),
first_of_customer AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1),
first_of_invoice AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY row_no) = 1),
customers AS (
    SELECT customer_id, country_id FROM first_of_customer LEFT JOIN countries ON country_name = country),
invoices AS (SELECT invoice_no, customer_id, invoice_date FROM first_of_invoice),
products AS (
    SELECT stock_code, description FROM lines WHERE stock_code IS NOT NULL GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(description) DESC, description) = 1),
invoice_items AS (SELECT item_id, invoice_no, stock_code, quantity, unit_price FROM lines)"""

HOSPITAL_CTES = """
filled AS (
    SELECT row_no, patient_id, hospital_id, gender,
           CASE WHEN age IS NULL OR isnan(age) THEN 40 ELSE age END AS age, coalesce(icu_id, 999) AS icu_id,
           coalesce(icu_admit_source, 'Particular') AS source,
           coalesce(apache_3j_bodysystem, 'Medicina General') AS body_system
    FROM raw_encounters),
first_rows AS (
    SELECT *, min(row_no) OVER (PARTITION BY patient_id) AS patient_row,
           min(row_no) OVER (PARTITION BY hospital_id) AS doctor_row,
           min(row_no) OVER (PARTITION BY icu_id) AS room_row,
           min(row_no) OVER (PARTITION BY source) AS insurer_row,
           min(row_no) OVER (PARTITION BY body_system) AS specialty_row
    FROM filled),
encounters AS (
    SELECT *, row_number() OVER (ORDER BY row_no) AS id, TIMESTAMP '2026-01-01 12:00:00' AS moment,
           dense_rank() OVER (ORDER BY patient_row) AS id_paciente,
           dense_rank() OVER (ORDER BY doctor_row) AS id_medico,
           dense_rank() OVER (ORDER BY room_row) AS id_habitacion,
           dense_rank() OVER (ORDER BY insurer_row) AS id_aseguradora,
           dense_rank() OVER (ORDER BY specialty_row) AS id_especialidad
    FROM first_rows)"""
