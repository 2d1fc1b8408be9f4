"""DuckDB reference SQL for the final results of the streaming jobs. Each constant is named after its query."""

from tablewright.plans.duckdb_terms import SALES_CTES, UPDATE_CTES, amount, trim, unit

STREAM_SALES_STAGING = f"""
WITH {SALES_CTES}
SELECT row_no,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN invoice_no || stock_code || quantity || unit_price || invoice_date || country IS NULL
            THEN 'incomplete' ELSE 'ready' END AS route,
       * EXCLUDE (row_no)
FROM typed"""

STREAM_INVOICES = f"""
WITH {SALES_CTES}
SELECT invoice_no, customer_id, invoice_date, row_no AS first_row_no,
       count(*) OVER (PARTITION BY invoice_no) AS line_count
FROM lines QUALIFY row_no = min(row_no) OVER (PARTITION BY invoice_no)"""

STREAM_PRODUCTS = f"""
WITH {SALES_CTES}
SELECT stock_code, products.description, count(*) FILTER (lines.description = products.description) AS votes,
       count(DISTINCT lines.description) AS variants
FROM products JOIN lines USING (stock_code) GROUP BY stock_code, products.description"""

STREAM_CATALOG_UPSERT = f"""
WITH {UPDATE_CTES}
SELECT show_id, update_no, exported_at, coalesce({trim('title')}, 'Sin título') AS titulo,
       {amount('duration')} AS duracion_valor, {unit('duration')} AS duracion_unidad,
       (SELECT string_agg(DISTINCT token, ', ' ORDER BY token) FROM update_entries
        WHERE update_no = winners.update_no AND entity = 'genre') AS genres
FROM winners"""

# IDs are omitted because their assignment depends on micro-batch boundaries.
PERSON_MENTIONS = f"""
WITH {UPDATE_CTES}
SELECT token AS nombre_completo, min(update_no) AS first_update_no, count(DISTINCT update_no) AS update_count
FROM update_entries WHERE entity = 'person' GROUP BY token"""

STREAM_DAILY_VIOLATIONS = """
WITH brands AS (SELECT DISTINCT brand_name, true AS listed FROM formulary)
SELECT ordered_at::DATE AS order_date, count(*) AS order_count, count(*) - count(stay_id) AS missing_stay,
       count(brand_name) - count(listed) AS unknown_brand,
       count(*) FILTER (duration_days <= 0) AS bad_duration
FROM (SELECT DISTINCT * FROM medication_orders) LEFT JOIN brands USING (brand_name) GROUP BY order_date"""

STREAM_ORDER_PARENT_CHECK = """
SELECT DISTINCT order_no, orders.stay_id, patient_id,
       CASE WHEN orders.stay_id IS NULL THEN 'no_reference' WHEN stays.stay_id IS NULL THEN 'orphan'
            WHEN ordered_at < admitted_at OR ordered_at > discharged_at THEN 'outside_stay'
            ELSE 'linked' END AS outcome
FROM medication_orders AS orders LEFT JOIN ward_stays AS stays ON stays.stay_id = orders.stay_id"""
