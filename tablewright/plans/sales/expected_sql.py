"""DuckDB SQL for the expected results of the sales queries. Each constant is named after its query."""

from tablewright.plans.duckdb_terms import SALES_CTES, trim

_TABLE_COLUMN_COUNTS = {
    "countries": 2,
    "customers": 2,
    "products": 2,
    "invoices": 3,
    "invoice_items": 5,
}
_IN_INT_RANGE = "BETWEEN -2147483648 AND 2147483647"

SALES_STAGING = f"""
WITH {SALES_CTES}
SELECT typed.* REPLACE ({trim('given.customer_id')} AS customer_id)
FROM typed JOIN raw_invoice_lines AS given ON given.row_no = typed.row_no"""

SALES_COUNTRIES = f"WITH {SALES_CTES} SELECT * FROM countries"
SALES_CUSTOMERS = f"WITH {SALES_CTES} SELECT * FROM customers"
SALES_PRODUCTS = f"WITH {SALES_CTES} SELECT * FROM products"
SALES_INVOICES = f"WITH {SALES_CTES} SELECT * FROM invoices"
SALES_INVOICE_ITEMS = f"WITH {SALES_CTES} SELECT * FROM invoice_items"

_TABLE_SIZES_SQL = " ".join(
    f"UNION ALL SELECT '{name}', count(*), {column_count} FROM {name}"
    for name, column_count in _TABLE_COLUMN_COUNTS.items()
)

SALES_NORMALIZE = f"""
WITH {SALES_CTES},
sizes(table_name, row_count, column_count) AS (SELECT 'ecommerce_raw', count(*), 8 FROM typed {_TABLE_SIZES_SQL}),
cells AS (SELECT *, row_count * column_count AS cell_count FROM sizes)
SELECT *, 100 * (1 - (SELECT sum(cell_count) FROM cells WHERE table_name <> 'ecommerce_raw')
                   / (SELECT nullif(cell_count, 0) FROM cells WHERE table_name = 'ecommerce_raw'))
          AS reduction_pct
FROM cells"""

_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {load_order} AS load_order, count(*) AS row_count,
               coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
        FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {name}))"""
    for load_order, name in enumerate(["ecommerce_raw", *_TABLE_COLUMN_COUNTS], start=1)
)

SALES_DATABASE_LOAD = (
    f"WITH {SALES_CTES}, ecommerce_raw AS ({SALES_STAGING}) {_NULL_COUNTS}"
)

SALES_VALIDATED_PUBLISH = f"""
WITH {SALES_CTES},
bad_countries AS (SELECT country_id, true AS own FROM countries WHERE length(country_name) > 100),
bad_customers AS (
    SELECT customer_id, customer_id NOT {_IN_INT_RANGE} OR country_id IS NULL AS own FROM customers
    WHERE own OR country_id IN (SELECT country_id FROM bad_countries)),
bad_products AS (
    SELECT stock_code, true AS own FROM products WHERE length(stock_code) > 20 OR length(description) > 255),
bad_invoices AS (
    SELECT invoice_no, invoice_no IS NULL OR length(invoice_no) > 20 OR invoice_date IS NULL AS own
    FROM invoices WHERE own OR customer_id IN (SELECT customer_id FROM bad_customers)),
bad_items AS (
    SELECT item_id, (length(invoice_no) <= 20 AND length(stock_code) <= 20 AND quantity {_IN_INT_RANGE}
                     AND abs(unit_price) < 99999999.995) IS NOT TRUE AS own
    FROM invoice_items
    WHERE own OR invoice_no IN (SELECT invoice_no FROM bad_invoices)
              OR stock_code IN (SELECT stock_code FROM bad_products)),
quarantine(table_name, row_key, own) AS (
    SELECT 'countries', country_id::VARCHAR, own FROM bad_countries
    UNION ALL SELECT 'customers', customer_id::VARCHAR, own FROM bad_customers
    UNION ALL SELECT 'products', * FROM bad_products
    UNION ALL SELECT 'invoices', * FROM bad_invoices
    UNION ALL SELECT 'invoice_items', item_id::VARCHAR, own FROM bad_items)
SELECT table_name, row_key, IF(own, 'own', 'parent') AS reason FROM quarantine"""

# Items enriched with the customer, invoice date and country, joined via the invoice.
_SOLD_ITEMS_CTE = """
sold AS (
    SELECT invoice_items.*, invoices.customer_id, invoice_date, country_name
    FROM invoice_items
    LEFT JOIN invoices ON invoices.invoice_no = invoice_items.invoice_no
    LEFT JOIN customers ON customers.customer_id = invoices.customer_id
    LEFT JOIN countries ON countries.country_id = customers.country_id)"""

REVENUE_BY_COUNTRY_MONTH = f"""
WITH {SALES_CTES}, {_SOLD_ITEMS_CTE},
prices AS (
    SELECT item_id, try_cast({trim('given.unit_price')} AS DECIMAL(20, 2)) AS price
    FROM lines JOIN raw_invoice_lines AS given USING (row_no))
SELECT country_name, date_trunc('month', invoice_date)::DATE AS month_start,
       count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity * price)::DECIMAL(38, 2) AS revenue
FROM sold JOIN prices USING (item_id)
WHERE invoice_no IS NOT NULL AND quantity {_IN_INT_RANGE} AND abs(unit_price) < 99999999.995 GROUP BY ALL"""

TOP_PRODUCTS_BY_COUNTRY = f"""
WITH {SALES_CTES}, {_SOLD_ITEMS_CTE},
totals AS (
    SELECT country_name, stock_code, description, sum(quantity)::BIGINT AS units
    FROM sold JOIN products USING (stock_code)
    WHERE country_name IS NOT NULL AND quantity {_IN_INT_RANGE} GROUP BY ALL)
SELECT country_name,
       (row_number() OVER (PARTITION BY country_name ORDER BY units DESC, stock_code))::INTEGER AS rank_no,
       stock_code, description, units
FROM totals WHERE units > 0 QUALIFY rank_no <= 5"""

SALES_LOSSLESS_CHECK = f"""
WITH {SALES_CTES}, {_SOLD_ITEMS_CTE}
SELECT item_id, sold.invoice_no, sold.stock_code, products.description, sold.customer_id, sold.invoice_date,
       country_name AS country,
       concat_ws(',', IF(products.description IS DISTINCT FROM lines.description, 'description', NULL),
                      IF(sold.customer_id IS DISTINCT FROM lines.customer_id, 'customer_id', NULL),
                      IF(sold.invoice_date IS DISTINCT FROM lines.invoice_date, 'invoice_date', NULL),
                      IF(country_name IS DISTINCT FROM lines.country, 'country', NULL)) AS changed_columns
FROM sold JOIN lines USING (item_id) LEFT JOIN products ON products.stock_code = sold.stock_code"""

DISTINCT_ROWS = f"""
SELECT min(row_no) AS first_row_no, * EXCLUDE (row_no), count(*) AS copies
FROM (SELECT row_no, {trim('COLUMNS(* EXCLUDE (row_no))')} FROM raw_invoice_lines) GROUP BY ALL"""

FACTORIZE = """
SELECT row_no, customer_id, dense_rank() OVER (ORDER BY first_row) AS value_id
FROM (SELECT *, min(row_no) OVER (PARTITION BY customer_id) AS first_row FROM raw_invoice_lines)"""

CUSTOMER_COUNTRY_HISTORY = f"""
WITH {SALES_CTES},
marked AS (
    SELECT *, country IS DISTINCT FROM lag(country) OVER in_time AS moved
    FROM lines WHERE country IS NOT NULL AND invoice_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoice_date, row_no)),
versioned AS (
    SELECT *, count(*) FILTER (moved) OVER in_time AS version_no FROM marked
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoice_date, row_no))
SELECT customer_id, version_no, country, min(invoice_date) AS valid_from,
       lead(min(invoice_date)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
       count(*) AS line_count
FROM versioned GROUP BY customer_id, version_no, country"""

CANCELLATION_MATCHING = f"""
WITH {SALES_CTES}, purchases AS (FROM lines WHERE invoice_no NOT LIKE 'C%')
SELECT c.row_no, c.customer_id, c.stock_code, p.row_no AS purchase_row_no,
       p.invoice_no AS purchase_invoice_no,
       date_diff('second', p.invoice_date, c.invoice_date) AS seconds_between
FROM lines AS c LEFT JOIN purchases AS p
    ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoice_date <= c.invoice_date
WHERE c.invoice_no LIKE 'C%'
QUALIFY row_number() OVER (PARTITION BY c.row_no ORDER BY p.invoice_date DESC, p.row_no DESC) = 1"""

PRODUCT_CODE_FAMILIES = f"""
WITH RECURSIVE {SALES_CTES},
described AS (SELECT DISTINCT stock_code, description FROM lines WHERE stock_code <> ''),
reached(stock_code, relative) AS (
    SELECT stock_code, stock_code FROM described
    UNION
    SELECT reached.stock_code, b.stock_code
    FROM reached JOIN described AS a ON a.stock_code = relative JOIN described AS b USING (description)
    WHERE description <> '')
SELECT stock_code, min(relative) AS family_code, count(*) AS family_size FROM reached GROUP BY stock_code"""
