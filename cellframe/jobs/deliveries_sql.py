"""DuckDB reference queries for the jobs in :mod:`cellframe.jobs.deliveries`."""

from cellframe.jobs.warehouse_sql import (
    CELL_FIELDS,
    KEYED_FEED,
    KEYED_UPDATES,
    LOAD_TS,
    CURRENT_CELLS,
    UPDATE_VALUES,
    current,
    millis,
    range_of,
    union_all_sql,
)

IMPORT_CELL_FILES = f"""
    SELECT {CELL_FIELDS}, {range_of()} AS range_id,
           CASE WHEN old IS NULL THEN 'added' WHEN old <> value THEN 'changed' ELSE 'kept' END AS effect
    FROM {current(union_all_sql("stored_cells", "replica_cells"))}
    LEFT JOIN (SELECT rowkey, family, qualifier, value AS old FROM {CURRENT_CELLS}) USING (rowkey, family, qualifier)
"""

INCREMENT_COUNTERS = f"""
    WITH sums AS (
        SELECT rowkey, qualifier, sum(amount) AS added, count(*) AS taken
        FROM (SELECT DISTINCT increment_id, rowkey, qualifier, amount FROM counter_increments)
        WHERE amount IS NOT NULL AND rowkey <> '' AND qualifier <> '' GROUP BY ALL),
    counters AS (
        SELECT *, taken IS NOT NULL AND coalesce(regexp_full_match(value, '-?[0-9]{{1,18}}'), true) AS changes
        FROM (SELECT * FROM {CURRENT_CELLS} WHERE family = 'u') FULL JOIN sums USING (rowkey, qualifier))
    SELECT rowkey, qualifier, IF(changes, (coalesce(try_cast(value AS HUGEINT), 0) + added)::VARCHAR, value) AS value,
           IF(changes, greatest({LOAD_TS}, ts + 1), ts) AS ts, IF(changes, taken, 0) AS increments
    FROM counters
"""

# A run's latest row is always loaded, so each run starts with a watermark equal to the max timestamp of earlier runs.
LOAD_INCREMENTAL = f"""
    WITH timed AS (SELECT *, {millis("changed_at")} AS ts FROM {KEYED_UPDATES} WHERE changed_at IS NOT NULL),
    marks AS (
        SELECT run_id, max(max(ts)) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM timed GROUP BY run_id)
    SELECT DISTINCT rowkey, 'd' AS family, qualifier, value, ts
    FROM timed JOIN marks USING (run_id), LATERAL (VALUES {UPDATE_VALUES}) AS cell(qualifier, value)
    WHERE value IS NOT NULL AND (mark IS NULL OR ts >= mark - 86400000)
"""

LOAD_THROUGH_CONNECTOR = f"""
    SELECT rowkey, phone AS cellPhone, segment_code AS codDefault, segment_name AS dscDefault,
           account_id::VARCHAR AS contractNumber, ref_date::VARCHAR AS datReferenc, tax_id AS numCpf,
           operator_code AS operatorCode, origin, cluster_code AS codCluster, cluster_desc AS descCluster,
           cluster_note AS descClusterCompl
    FROM {KEYED_FEED} WHERE segment_code IN ('2', '3')
"""
