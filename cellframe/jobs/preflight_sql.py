"""DuckDB reference queries for the expected output of the jobs in :mod:`cellframe.jobs.preflight`."""

from cellframe.jobs.warehouse_sql import (
    BULK_LOADED_UPDATES,
    CONTRACT_KEY,
    KEYED_FEED,
    KEYED_UPDATES,
    LATEST_FEED_ORDER,
    CELLS_AFTER_PURGE,
    CURRENT_CELLS,
    UPDATE_VALUES,
    UPSERTED_UPDATES,
    current,
    union_all_sql,
)

SOURCE_COUNT_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY rowkey NULLS LAST, record_id)::INT AS row_no, *, count(*) OVER () AS source_rows
    FROM (SELECT {CONTRACT_KEY} AS rowkey, record_id, phone FROM segment_feed WHERE segment_code = '2')
    QUALIFY row_no <= 10
"""

COLUMN_MAPPING = """
    SELECT source_column, if(source_column = 'rowkey', 'rowkey', 'd') AS cf, source_column AS col, 'string' AS type,
           filled_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM contract_updates)
          ON COLUMNS(*) INTO NAME source_column VALUE filled_rows)
"""

COMPOSITE_KEY_COLLISIONS = f"""
    SELECT rowkey, count(DISTINCT (origin, tax_id, operator_code, account_id)) AS combinations,
           count(*) AS source_rows, min(record_id) AS first_record_id
    FROM {KEYED_FEED} GROUP BY rowkey HAVING combinations > 1
"""

DEDUP_BY_KEY = f"""
    SELECT rowkey, record_id, ref_date, phone, segment_code, cluster_note,
           count(*) OVER (PARTITION BY rowkey) - 1 AS rows_dropped
    FROM {KEYED_FEED} QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY {LATEST_FEED_ORDER}) = 1
"""

DUPLICATE_KEY_CONFLICTS = f"""
    SELECT rowkey, qualifier, count(DISTINCT value) AS distinct_values, count(*) - count(value) AS null_rows,
           count(*) AS key_rows
    FROM (SELECT DISTINCT * FROM {KEYED_UPDATES}), LATERAL (VALUES {UPDATE_VALUES}) AS cell(qualifier, value)
    GROUP BY rowkey, qualifier HAVING distinct_values > 1 OR (distinct_values = 1 AND null_rows > 0)
"""

COMPARE_WRITE_PATHS = f"""
    SELECT rowkey, qualifier, upsert.value AS upsert_value, bulk.value AS bulk_value,
           if(upsert.value IS NULL, 'null_stored_as_empty', 'earlier_value_hidden') AS reason
    FROM {BULK_LOADED_UPDATES} AS bulk LEFT JOIN {UPSERTED_UPDATES} AS upsert USING (rowkey, qualifier)
    WHERE qualifier <> 'rowkey' AND upsert.value IS DISTINCT FROM bulk.value
"""


def _dry_run_sql(
    mode: str, retained_cells: str, write_path: str, written_cells: str
) -> str:
    return f"""
        SELECT '{mode}' AS mode, '{write_path}' AS path,
               CASE WHEN earlier.value IS NULL THEN 'added' WHEN later.value IS NULL THEN 'removed'
                    WHEN later.value <> earlier.value THEN 'changed'
                    WHEN sent.value <> later.value THEN 'overruled' ELSE 'unchanged' END AS effect,
               count(*) AS cells
        FROM {CURRENT_CELLS} AS earlier
        FULL JOIN {current(union_all_sql(retained_cells, written_cells))} AS later USING (rowkey, family, qualifier)
        LEFT JOIN {written_cells} AS sent USING (rowkey, family, qualifier)
        GROUP BY ALL"""


_RETAINED_CELLS_BY_MODE = {
    "append": "stored_cells",
    "truncate": "(FROM stored_cells LIMIT 0)",
    "purge": CELLS_AFTER_PURGE,
}
_WRITTEN_CELLS_BY_PATH = {"upsert": UPSERTED_UPDATES, "bulk": BULK_LOADED_UPDATES}
LOAD_DRY_RUN = " UNION ALL ".join(
    _dry_run_sql(*mode, *path)
    for mode in _RETAINED_CELLS_BY_MODE.items()
    for path in _WRITTEN_CELLS_BY_PATH.items()
)
