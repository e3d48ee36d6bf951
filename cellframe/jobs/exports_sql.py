"""DuckDB reference queries for the expected output of the jobs in :mod:`cellframe.jobs.exports`."""

from cellframe.jobs.warehouse_sql import (
    CELL_FIELDS,
    CELLS_AFTER_PURGE,
    CURRENT_CELLS,
    UPSERTED_UPDATES,
    range_of,
    union_all_sql,
)

BACKUP_AND_RESTORE = f"""
    SELECT *, {range_of()} AS range_id FROM (
        SELECT 1 AS backup_no, {CELL_FIELDS} FROM stored_cells
        UNION SELECT 2, * FROM {union_all_sql(CELLS_AFTER_PURGE, UPSERTED_UPDATES)})
"""

UNLOAD_TO_WAREHOUSE = f"""
    WITH contracts AS (
        SELECT rowkey, max(value) FILTER (qualifier = 'segment_code') AS segment_code,
               max(value) FILTER (qualifier = 'cluster_code') AS cluster_code,
               IF(contains(rowkey, '|'), string_split(rowkey, '|')[-1], NULL) AS account
        FROM {CURRENT_CELLS} WHERE family = 'd' GROUP BY rowkey)
    SELECT segment_code, cluster_code, count(DISTINCT rowkey) AS contracts, count(invoice_id) AS open_invoices,
           coalesce(sum(amount), 0)::DECIMAL(38, 2) AS open_amount
    FROM contracts LEFT JOIN (SELECT DISTINCT * FROM invoices WHERE paid_at IS NULL) ON account_id::VARCHAR = account
    GROUP BY segment_code, cluster_code
"""
