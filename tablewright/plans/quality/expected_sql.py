"""Expected results of the audit, profiling and discovery queries, written in DuckDB SQL.

Each constant is named after its query, except the ``EXACT_*`` constants, which compute the exact values that
the approximate queries estimate.
"""

from itertools import permutations

from tablewright.plans.duckdb_terms import (
    CATALOG_CTES,
    SALES_CTES,
    number,
    tokens,
    trim,
)

_TEXT_COLUMNS = {
    "raw_titles": (
        "show_id show_type title director cast_names country date_added rating duration listed_in description"
    ).split(),
    "raw_invoice_lines": (
        "invoice_no stock_code description quantity invoice_date unit_price customer_id country"
    ).split(),
    "raw_encounters": "gender icu_admit_source apache_3j_bodysystem".split(),
}
_INTEGER_COLUMNS = {
    "raw_titles": ["release_year"],
    "raw_encounters": "encounter_id patient_id hospital_id icu_id".split(),
}


def _unpivot_sql(columns_by_table: dict[str, list[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS given FROM {table}"
        for table, columns in columns_by_table.items()
        for column in columns
    )


_TEXT_CELL_CTES = f"""
text_columns(table_name, column_name) AS (
    VALUES {', '.join(str((table, column)) for table, columns in _TEXT_COLUMNS.items() for column in columns)}),
cells AS (SELECT *, {trim('given')} AS cell FROM ({_unpivot_sql(_TEXT_COLUMNS)}))"""

_CANDIDATE_KEY_CTES = f"""
{CATALOG_CTES}, {SALES_CTES},
keyed(dataset, rule_name, row_no, key_1, key_2, has_null) AS (
    SELECT 'catalog', 'show_id', row_no, show_id, NULL, false FROM records
    UNION ALL
    SELECT 'sales', 'invoice_product', row_no, invoice_no, stock_code, invoice_no || stock_code IS NULL
    FROM lines
    UNION ALL
    SELECT 'hospital', 'encounter_id', row_no, encounter_id::VARCHAR, NULL, encounter_id IS NULL
    FROM raw_encounters)"""

AUDIT_UNIQUE = f"""
WITH {_CANDIDATE_KEY_CTES}
SELECT rule_name, min(row_no) AS first_row_no, key_1, key_2, count(*) AS copies
FROM keyed WHERE NOT has_null GROUP BY ALL HAVING copies > 1"""

DISTINCT_KEY_COUNT = f"""
WITH {_CANDIDATE_KEY_CTES}
SELECT dataset, count(row_no) AS row_count,
       count(DISTINCT [key_1, key_2]) FILTER (row_no IS NOT NULL) AS distinct_keys,
       count(*) FILTER (has_null) AS null_key_rows, distinct_keys = row_count AND null_key_rows = 0 AS is_key
FROM unnest(['catalog', 'sales', 'hospital']) AS datasets(dataset) LEFT JOIN keyed USING (dataset)
GROUP BY dataset"""

AUDIT_NOT_NULL = f"""
WITH {CATALOG_CTES}, {SALES_CTES}
SELECT 'titulos' AS table_name, 'id_tipo' AS column_name, row_no FROM titles WHERE id_tipo IS NULL
UNION ALL SELECT 'titulos', 'anio_estreno', row_no FROM titles WHERE anio_estreno IS NULL
UNION ALL SELECT 'invoice_items', 'invoice_no', row_no FROM lines WHERE invoice_no IS NULL
UNION ALL SELECT 'invoice_items', 'stock_code', row_no FROM lines WHERE stock_code IS NULL
UNION ALL SELECT 'invoice_items', 'quantity', row_no FROM lines WHERE quantity IS NULL
UNION ALL SELECT 'invoice_items', 'unit_price', row_no FROM lines WHERE unit_price IS NULL
UNION ALL SELECT 'invoices', 'invoice_no', row_no FROM first_of_invoice WHERE invoice_no IS NULL
UNION ALL SELECT 'invoices', 'invoice_date', row_no FROM first_of_invoice WHERE invoice_date IS NULL
UNION ALL SELECT 'customers', 'country_id', row_no FROM first_of_customer WHERE country IS NULL"""

AUDIT_FOREIGN_KEY = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_key,
               count(*) AS child_rows
        FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child, column, parent in (
        ("ward_stays", "patient_id", "raw_encounters"),
        ("raw_encounters", "icu_id", "ward_rooms"),
        ("medication_orders", "stay_id", "ward_stays"),
        ("medication_orders", "brand_name", "formulary"),
        (
            "title_links",
            "show_id",
            f"(SELECT {trim('show_id')} AS show_id FROM raw_titles)",
        ),
    )
)

AUDIT_CHECK = f"""
WITH {CATALOG_CTES}
SELECT row_no, 'anio_estreno' AS rule_name, show_id, anio_estreno::VARCHAR AS bad_value
FROM titles WHERE anio_estreno < 1888 OR anio_estreno > 2100
UNION ALL
SELECT row_no, 'duracion_valor', show_id, duracion_valor::VARCHAR FROM titles WHERE duracion_valor <= 0
UNION ALL
SELECT row_no, 'duracion_unidad', show_id, duracion_unidad
FROM titles WHERE duracion_unidad NOT IN ('min', 'Season', 'Seasons')"""

AUDIT_TYPE_BOUNDS = f"""
WITH {CATALOG_CTES}, {SALES_CTES},
title_flags AS (
    SELECT row_no, length(show_id) > 20 AS show_id, length(show_type) > 20 AS show_type,
           length(rating) > 10 AS rating, length(titulo) > 300 AS title,
           release_year NOT BETWEEN -32768 AND 32767 AS release_year,
           duracion_valor NOT BETWEEN -32768 AND 32767 OR length(duracion_unidad) > 15 AS duration
    FROM records JOIN titles USING (row_no, show_id)),
line_flags AS (
    SELECT row_no, length(invoice_no) > 20 AS invoice_no, length(stock_code) > 20 AS stock_code,
           length(description) > 255 AS description, length(country) > 100 AS country,
           quantity NOT BETWEEN -2147483648 AND 2147483647 AS quantity,
           customer_id NOT BETWEEN -2147483648 AND 2147483647 AS customer_id,
           abs(unit_price) >= 99999999.995 AS unit_price
    FROM lines)
SELECT 'raw_titles' AS table_name, row_no, list_name AS column_name
FROM entries WHERE length(token) > IF(entity = 'person', 200, 100)
UNION SELECT 'raw_titles', row_no, name FROM (UNPIVOT title_flags ON COLUMNS(* EXCLUDE (row_no))) WHERE value
UNION SELECT 'raw_invoice_lines', row_no, name
FROM (UNPIVOT line_flags ON COLUMNS(* EXCLUDE (row_no))) WHERE value"""

_DEPENDENCY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{key}', {key}::VARCHAR, count(*) FROM {source} GROUP BY {key}, {dependents}"
    for source, key, dependents in (
        ("lines", "stock_code", "description"),
        ("lines", "invoice_no", "customer_id, invoice_date, country"),
        ("lines", "customer_id", "country"),
        (
            "raw_encounters",
            "patient_id",
            "IF(isnan(age), NULL, age), gender, icu_admit_source",
        ),
        ("raw_encounters", "hospital_id", "apache_3j_bodysystem"),
    )
)

AUDIT_DEPENDENCY = f"""
WITH {SALES_CTES}, tuples(determinant, key_value, copies) AS ({_DEPENDENCY_COUNTS_SQL})
SELECT determinant, key_value, count(*) AS variants, sum(copies)::BIGINT AS row_count,
       (sum(copies) - max(copies))::BIGINT AS minority_rows
FROM tuples WHERE key_value IS NOT NULL GROUP BY ALL HAVING variants > 1"""

COLUMN_PROFILE = f"""
WITH {_TEXT_CELL_CTES},
counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells)
SELECT table_name, column_name, count(copies) - count(cell) AS null_count,
       count(*) FILTER (cell <> given) AS padded_count, count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
       count({number('cell')}) AS number_count, first(cell ORDER BY copies DESC, cell) AS top_value,
       coalesce(max(copies), 0) AS top_count
FROM text_columns LEFT JOIN counted USING (table_name, column_name) GROUP BY table_name, column_name"""

DETECT_LIST_COLUMNS = f"""
WITH {_TEXT_CELL_CTES},
commas AS (
    SELECT table_name, column_name, count(*) AS filled, avg(contains(cell, ',')::INTEGER) AS comma_share
    FROM cells WHERE cell <> '' GROUP BY ALL),
pieces AS (
    SELECT table_name, column_name, avg(length(token)) AS mean_token_length,
           avg(regexp_matches(token, '[0-9]')::INTEGER) AS digit_share
    FROM (SELECT *, unnest({tokens('given')}) AS token FROM cells) GROUP BY ALL)
SELECT table_name, column_name, coalesce(filled, 0) AS filled_count, comma_share, mean_token_length,
       digit_share,
       (comma_share >= 0.1 AND mean_token_length <= 30 AND digit_share <= 0.05) IS TRUE AS is_list
FROM text_columns
LEFT JOIN commas USING (table_name, column_name) LEFT JOIN pieces USING (table_name, column_name)"""

DEPENDENCY_DISCOVERY = f"""
WITH {_TEXT_CELL_CTES},
line_cells AS (
    SELECT row_no, name, {trim('given')} AS cell
    FROM raw_invoice_lines UNPIVOT INCLUDE NULLS (given FOR name IN (COLUMNS(* EXCLUDE (row_no))))),
value_pairs AS (
    SELECT a.name AS determinant, b.name AS dependent, a.cell AS key_cell, b.cell, count(*) AS copies
    FROM line_cells AS a JOIN line_cells AS b USING (row_no) WHERE a.cell IS NOT NULL GROUP BY ALL),
per_key AS (
    SELECT determinant, dependent, key_cell, sum(copies) AS total, max(copies) AS most
    FROM value_pairs GROUP BY ALL),
column_pairs(determinant, dependent) AS (
    VALUES {', '.join(map(str, permutations(_TEXT_COLUMNS['raw_invoice_lines'], 2)))})
SELECT determinant, dependent, coalesce(sum(total), 0)::BIGINT AS row_count, count(key_cell) AS key_count,
       coalesce(sum(total - most), 0)::BIGINT AS violating_rows,
       row_count > 0 AND 20 * violating_rows <= row_count AS nearly_holds
FROM column_pairs LEFT JOIN per_key USING (determinant, dependent) GROUP BY determinant, dependent"""

_HOSPITAL_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}', '{table}.{column}', typeof({column}), {column}::VARCHAR, count(*)
        FROM (SELECT DISTINCT * FROM {table}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in {
        "raw_encounters": [
            "row_no",
            *_INTEGER_COLUMNS["raw_encounters"],
            *_TEXT_COLUMNS["raw_encounters"],
        ],
        "ward_stays": "stay_id patient_id room_number reason".split(),
        "medication_orders": "order_no stay_id brand_name dose frequency".split(),
        "ward_rooms": "icu_id room_number room_type room_state".split(),
        "formulary": "medication_id brand_name ingredient presentation".split(),
    }.items()
    for column in columns
)

FOREIGN_KEY_DISCOVERY = f"""
WITH held(table_name, name, kind, cell, copies) AS ({_HOSPITAL_VALUE_COUNTS_SQL}),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size, max(copies) OVER (PARTITION BY name) AS most
    FROM held)
SELECT child.name AS child_column, parent.name AS parent_column, child.size AS child_values,
       parent.size AS parent_values, count(*) AS shared_values, count(*) / child.size AS containment,
       parent.most = 1 AS parent_unique
FROM sized AS child JOIN sized AS parent USING (kind, cell) WHERE child.table_name <> parent.table_name
GROUP BY child.name, parent.name, child.size, parent.size, parent.most"""

_CORE_COLUMNS = (
    "encounter_id, patient_id, hospital_id, age, gender, icu_id, icu_admit_source, apache_3j_bodysystem, "
    "pre_icu_los_days"
)

CANDIDATE_KEY_DISCOVERY = f"""
WITH core AS (
    SELECT * REPLACE (IF(isnan(age), NULL, age) AS age,
                      IF(isnan(pre_icu_los_days), NULL, pre_icu_los_days) AS pre_icu_los_days)
    FROM raw_encounters),
combinations AS (
    SELECT 511 - grouping({_CORE_COLUMNS}) AS chosen FROM core GROUP BY CUBE ({_CORE_COLUMNS})),
qualifying AS (
    SELECT chosen, count(*) AS distinct_count FROM combinations WHERE chosen > 0
    GROUP BY chosen HAVING 100 * count(*) >= 95 * (SELECT count(*) FROM core))
SELECT array_to_string(
           list_filter({_CORE_COLUMNS.split(', ')}, lambda name, place: (chosen >> (9 - place)) & 1 = 1), ','
       ) AS key_columns,
       bit_count(chosen)::INTEGER AS column_count, distinct_count
FROM qualifying AS whole
WHERE NOT EXISTS (FROM qualifying WHERE chosen & whole.chosen = chosen AND chosen <> whole.chosen)"""

UPDATE_ANOMALIES = f"""
WITH {CATALOG_CTES}, {SALES_CTES}
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS members, count(*) FILTER (places > 1) AS repeated_members,
               coalesce(sum(places), 0)::BIGINT AS total_places, coalesce(max(places), 0) AS most_places
        FROM (SELECT count({column}) AS places FROM {source} GROUP BY {column}) WHERE places > 0"""
    for table, source, column in (
        ("personas", "entries WHERE entity = 'person'", "token"),
        ("cat_paises", "entries WHERE entity = 'country'", "token"),
        ("cat_generos", "entries WHERE entity = 'genre'", "token"),
        ("customers", "lines", "customer_id"),
        ("products", "lines", "stock_code"),
        ("invoices", "lines", "invoice_no"),
        ("cat_especialidades", "raw_encounters", "apache_3j_bodysystem"),
        ("cat_aseguradoras", "raw_encounters", "icu_admit_source"),
        ("cat_habitaciones", "raw_encounters", "icu_id"),
        ("medicos", "raw_encounters", "hospital_id"),
        ("pacientes", "raw_encounters", "patient_id"),
    )
)

EXACT_CARDINALITIES = f"""
SELECT table_name, column_name, count(given) AS filled_count, count(DISTINCT {trim('given')}) AS different
FROM ({_unpivot_sql(_TEXT_COLUMNS)} UNION ALL {_unpivot_sql(_INTEGER_COLUMNS)}) GROUP BY ALL"""

EXACT_SORTED_LENGTHS = f"""
WITH {_TEXT_CELL_CTES}
SELECT table_name, column_name, list_sort(list(length(cell))) AS lengths
FROM cells WHERE cell IS NOT NULL GROUP BY ALL"""

EXACT_LINE_VALUE_COUNTS = f"""
WITH {_TEXT_CELL_CTES}
SELECT column_name, cell, count(*) AS copies FROM cells
WHERE table_name = 'raw_invoice_lines' AND cell IS NOT NULL
  AND column_name IN ('stock_code', 'description', 'customer_id', 'country')
GROUP BY ALL"""


def _decomposition_summary_sql(
    source_table: str, relation: str, key: str, dependents: str
) -> str:
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key.split(","))
    has_conflict = " OR ".join(
        f"{name} IS DISTINCT FROM first({name}) OVER by_key"
        for name in dependents.split(",")
    )
    return f"""
SELECT '{source_table}' AS source_table, '{key}' AS key_columns, '{dependents}' AS other_columns,
       count(DISTINCT ({key})) FILTER (NOT keyless) AS row_count, count(*) FILTER (keyless) AS keyless_rows,
       count(*) FILTER (differs AND NOT keyless) AS overruled_rows,
       count(DISTINCT ({key})) FILTER (differs AND NOT keyless) AS conflicting_keys
FROM (SELECT *, {has_null_key} AS keyless, {has_conflict} AS differs FROM {relation}
      WINDOW by_key AS (PARTITION BY {key} ORDER BY row_no))"""


NORMALIZE_BY_DEPENDENCIES = f"""
WITH {SALES_CTES},
visits AS (
    SELECT * REPLACE (nullif(age, 'NaN') AS age, nullif(pre_icu_los_days, 'NaN') AS pre_icu_los_days)
    FROM raw_encounters)""" + " UNION ALL".join(
    [
        _decomposition_summary_sql(
            "raw_invoice_lines", "lines", "invoice_no,stock_code", "quantity,unit_price"
        ),
        _decomposition_summary_sql(
            "raw_invoice_lines", "lines", "stock_code", "description"
        ),
        _decomposition_summary_sql(
            "raw_invoice_lines", "lines", "invoice_no", "invoice_date,customer_id"
        ),
        _decomposition_summary_sql(
            "raw_invoice_lines", "lines", "customer_id", "country"
        ),
        _decomposition_summary_sql(
            "raw_encounters",
            "visits",
            "encounter_id",
            "patient_id,hospital_id,icu_id,pre_icu_los_days",
        ),
        _decomposition_summary_sql(
            "raw_encounters", "visits", "patient_id", "age,gender,icu_admit_source"
        ),
        _decomposition_summary_sql(
            "raw_encounters", "visits", "hospital_id", "apache_3j_bodysystem"
        ),
    ]
)

_LINE_COLUMNS = "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country"
_DETERMINANT_COLUMNS_SQL = ", ".join(
    f"IF(dependent = '{name}', NULL, {name})" for name in _LINE_COLUMNS.split(",")
)

# Column sets are encoded as bitmasks of their excluded columns, with the first column as the most significant bit.
COMPOSITE_DEPENDENCY_DISCOVERY = f"""
WITH {SALES_CTES},
names AS (SELECT unnest(string_split('{_LINE_COLUMNS}', ',')) AS dependent, 128 >> unnest(range(8)) AS bit),
counted AS (SELECT grouping({_LINE_COLUMNS}) AS absent, {_LINE_COLUMNS}, count(*) AS n FROM lines
            GROUP BY CUBE ({_LINE_COLUMNS})),
per_key AS (
    SELECT absent | bit AS left_out, dependent, sum(n) - max(n) AS violating
    FROM counted JOIN names ON absent & bit = 0 GROUP BY left_out, dependent, {_DETERMINANT_COLUMNS_SQL}),
holding AS MATERIALIZED (
    SELECT left_out, dependent, count(*) AS key_count, sum(violating)::BIGINT AS violating_rows
    FROM per_key WHERE left_out < 255 GROUP BY ALL HAVING 20 * violating_rows <= (SELECT count(*) FROM lines))
SELECT (SELECT string_agg(dependent, ',' ORDER BY bit DESC) FROM names WHERE bit & left_out = 0) AS determinant,
       dependent, key_count, violating_rows
FROM holding AS wide
WHERE bit_count(left_out) < 7 AND NOT EXISTS (
    FROM holding WHERE dependent = wide.dependent AND left_out > wide.left_out
                   AND left_out & wide.left_out = wide.left_out)"""
