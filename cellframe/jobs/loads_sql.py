"""DuckDB reference queries for the expected output of the jobs in :mod:`cellframe.jobs.loads`."""

from cellframe.jobs.warehouse_sql import (
    BULK_LOADED_UPDATES,
    CONTRACT_KEY,
    KEYED_FEED,
    LOAD_TS,
    LATEST_FEED_ORDER,
    CELLS_AFTER_PURGE,
    CURRENT_CELLS,
    TIMED_UPDATE_CELLS,
    UPSERTED_UPDATES,
    current,
    range_of,
    union_all_sql,
    upsert_cells_sql,
)

_PUBLISHED_COLUMNS = """('cellPhone', phone), ('codDefault', segment_code), ('dscDefault', segment_name),
    ('contractNumber', account_id::VARCHAR), ('datReferenc', ref_date::VARCHAR), ('numCpf', tax_id),
    ('operatorCode', operator_code), ('origin', origin), ('codCluster', cluster_code),
    ('descCluster', cluster_desc), ('descClusterCompl', cluster_note)"""
_SEGMENT_TWO_ROWS = f"(SELECT * FROM {KEYED_FEED} WHERE segment_code = '2')"

SEGMENT_REFRESH_JOB = f"SELECT * FROM {upsert_cells_sql(_SEGMENT_TWO_ROWS, _PUBLISHED_COLUMNS, LATEST_FEED_ORDER)}"

LOAD_APPEND_UPSERT = (
    f"SELECT * FROM {current(union_all_sql('stored_cells', UPSERTED_UPDATES))}"
)

LOAD_PURGE_UPSERT = (
    f"SELECT * FROM {current(union_all_sql(CELLS_AFTER_PURGE, UPSERTED_UPDATES))}"
)

LOAD_APPEND_BULK = f"SELECT *, {range_of()} AS range_id FROM {current(union_all_sql('stored_cells', BULK_LOADED_UPDATES))}"

LOAD_TRUNCATE_BULK = f"SELECT *, {range_of()} AS range_id FROM {BULK_LOADED_UPDATES}"

LOAD_PURGE_BULK = f"SELECT *, {range_of()} AS range_id FROM {current(union_all_sql(CELLS_AFTER_PURGE, BULK_LOADED_UPDATES))}"

LOAD_REFUSED_ON_BAD_KEYS = f"""
    WITH source AS (
        SELECT count(*) FILTER (rowkey IS NULL) AS null_keys, count(*) FILTER (rowkey = '') AS empty_keys,
               count(DISTINCT rowkey) AS keys, null_keys + empty_keys > 0 AS refused
        FROM contract_updates),
    stored AS (SELECT count(DISTINCT rowkey) AS keys, count(*) AS cells FROM {CURRENT_CELLS})
    SELECT if(refused, 'refused', 'loaded') AS status, null_keys, empty_keys,
           if(refused, stored.keys, source.keys) AS target_rows, if(refused, cells, 6 * source.keys) AS target_cells
    FROM source, stored
"""

LOAD_WITH_QUARANTINE = f"""
    SELECT record_id,
           CASE WHEN {CONTRACT_KEY} IS NULL THEN 'null_field'
                WHEN '' IN (origin, tax_id, operator_code) THEN 'empty_field'
                WHEN contains(origin || tax_id || operator_code, '|') THEN 'separator_in_field'
                ELSE 'loaded' END AS outcome,
           if(outcome = 'loaded', {CONTRACT_KEY}, NULL) AS rowkey, count(*) AS copies
    FROM segment_feed GROUP BY ALL
"""

_SECOND_FAMILY_CELLS = upsert_cells_sql(
    KEYED_FEED,
    "('ref_date', ref_date::VARCHAR), ('segment_code', segment_code), ('cluster_note', cluster_note)",
    LATEST_FEED_ORDER,
    family="e",
)
LOAD_SECOND_FAMILY = (
    f"SELECT * FROM {current(union_all_sql('stored_cells', _SECOND_FAMILY_CELLS))}"
)

_BACKFILLED_CELLS = (
    f"(SELECT * REPLACE (coalesce(ts, {LOAD_TS}) AS ts) FROM {TIMED_UPDATE_CELLS})"
)
BACKFILL_WITH_SOURCE_TIMES = (
    f"SELECT * FROM {current(union_all_sql('stored_cells', _BACKFILLED_CELLS))}"
)

LOAD_CHANGED_CELLS_ONLY = f"""
    SELECT rowkey, qualifier, if(stored.value IS NULL, 'insert', 'update') AS change,
           stored.value AS old_value, supplied.value AS new_value
    FROM {UPSERTED_UPDATES} AS supplied LEFT JOIN {CURRENT_CELLS} AS stored USING (rowkey, family, qualifier)
    WHERE supplied.value IS DISTINCT FROM stored.value
"""

SYNC_TO_SNAPSHOT = f"""
    WITH wanted AS (
        SELECT rowkey, [coalesce(phone, ''), coalesce(segment_code, ''), coalesce(cluster_code, '')] AS cells
        FROM {KEYED_FEED} WHERE ref_date = (SELECT max(ref_date) FROM segment_feed)
        QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY record_id DESC) = 1),
    stored AS (
        SELECT rowkey, [max(value) FILTER (family = 'd' AND qualifier = 'phone'),
                        max(value) FILTER (family = 'd' AND qualifier = 'segment_code'),
                        max(value) FILTER (family = 'd' AND qualifier = 'cluster_code')] AS cells
        FROM {CURRENT_CELLS} GROUP BY rowkey)
    SELECT rowkey, CASE WHEN stored.cells IS NULL THEN 'insert' WHEN wanted.cells IS NULL THEN 'delete'
                        WHEN wanted.cells IS NOT DISTINCT FROM stored.cells THEN 'keep' ELSE 'update' END AS action
    FROM wanted FULL JOIN stored USING (rowkey)
"""
