"""DuckDB SQL for the expected result of normalizing all sources."""

from tablewright.plans.catalog.expected_sql import CATALOG_NORMALIZE
from tablewright.plans.hospital.expected_sql import HOSPITAL_NORMALIZE
from tablewright.plans.sales.expected_sql import SALES_NORMALIZE

NORMALIZE_ALL_SOURCES = f"""
WITH totals(dataset, table_count, source_cells, normalized_cells) AS (
    SELECT 'catalog', 10, (SELECT 12 * count(*) FROM raw_titles),
           sum(row_count * [3, 3, 2, 2, 2, 10, 2, 3, 3, 2][load_order])::BIGINT
    FROM ({CATALOG_NORMALIZE})
    UNION ALL
    SELECT 'sales', 5, (SELECT 8 * count(*) FROM raw_invoice_lines), sum(cell_count)::BIGINT
    FROM ({SALES_NORMALIZE}) WHERE table_name <> 'ecommerce_raw'
    UNION ALL
    SELECT 'hospital', 11, (SELECT 9 * count(*) FROM raw_encounters),
           sum(row_count * [2, 3, 4, 4, 7, 9, 6, 6, 6, 3, 6][load_order])::BIGINT
    FROM ({HOSPITAL_NORMALIZE}))
SELECT *, 100 * (1 - normalized_cells / nullif(source_cells, 0)) AS reduction_pct FROM totals"""
