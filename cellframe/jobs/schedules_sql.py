"""DuckDB SQL reference queries for the jobs in :mod:`cellframe.jobs.schedules`."""

from cellframe.jobs.warehouse_sql import (
    BULK_LOADED_UPDATES,
    KEYED_UPDATES,
    LOAD_TS,
    CELLS_AFTER_PURGE,
    UPDATE_VALUES,
    millis,
    union_all_sql,
)

_VALID_RUNS = r"""(
    SELECT run_id, run_at, target, coalesce(family, 'd') AS family, if(use_api, 'upsert', 'bulk') AS path,
           if(typed LIKE 'expurgo%', 'purge', typed) AS mode, try_cast(split_part(typed, '|', 2) AS INT) AS days
    FROM (SELECT *, lower(coalesce(ingestion, 'append')) AS typed FROM load_runs)
    WHERE regexp_full_match(typed, 'append|truncate|expurgo\|[0-9]{1,4}'))"""

_RUN_CELLS = f"""(
    SELECT run_id, rowkey, qualifier, coalesce(value, '') AS value
    FROM {KEYED_UPDATES} JOIN {_VALID_RUNS} USING (run_id),
         LATERAL (VALUES {UPDATE_VALUES}, ('rowkey', rowkey)) AS cell(qualifier, value)
    WHERE path = 'bulk' OR (cell.value IS NOT NULL AND qualifier <> 'rowkey')
    QUALIFY row_number() OVER (PARTITION BY run_id, rowkey, qualifier ORDER BY update_id DESC) = 1)"""

LOAD_ENTRY_POINT = f"""
    WITH loaded AS (
        SELECT run_id, 'loaded' AS status, mode, days AS retention_days, path, family,
               (SELECT count(*) FROM {KEYED_UPDATES} AS u WHERE u.run_id = runs.run_id) AS source_rows,
               (SELECT count(DISTINCT rowkey) FROM {KEYED_UPDATES} AS u WHERE u.run_id = runs.run_id) AS row_keys,
               (SELECT count(*) FROM {_RUN_CELLS} AS c WHERE c.run_id = runs.run_id) AS cells_written
        FROM {_VALID_RUNS} AS runs)
    SELECT run_id, coalesce(status, 'invalid') AS status, loaded.* EXCLUDE (run_id, status)
    FROM load_runs LEFT JOIN loaded USING (run_id)
"""

LOAD_HISTORY = f"""
    SELECT target, 'run ' || run_id AS load_id, {millis("run_at")} AS ts, calls.* EXCLUDE (run_id, status)
    FROM ({LOAD_ENTRY_POINT}) AS calls JOIN load_runs USING (run_id) WHERE status = 'loaded'
"""

_IS_CURRENT = "row_number() OVER (PARTITION BY target, rowkey, family, qualifier ORDER BY ts DESC, value DESC) = 1"

# Each recursive step holds the state of all targets after one run. A sentinel row of nulls keeps the recursion
# from terminating early when all targets are empty.
LOAD_SCHEDULE_REPLAY = f"""
    WITH RECURSIVE runs AS (
        SELECT *, row_number() OVER (ORDER BY run_at, run_id) AS step,
               epoch_ms((run_at::DATE - days + 1)::TIMESTAMP) AS cutoff
        FROM {_VALID_RUNS}),
    written AS (
        SELECT step, target, rowkey, family, qualifier, value, {millis("run_at")} AS ts
        FROM {_RUN_CELLS} JOIN runs USING (run_id)),
    states AS (
        SELECT 0 AS step, 'segments' AS target, * FROM stored_cells
        UNION ALL SELECT 0, NULL, NULL, NULL, NULL, NULL, NULL
        UNION ALL (
            WITH shown AS (
                SELECT * FROM states
                QUALIFY {_IS_CURRENT})
            (SELECT runs.step, shown.* EXCLUDE (step) FROM shown JOIN runs ON runs.step = shown.step + 1
             QUALIFY shown.target IS DISTINCT FROM runs.target OR mode = 'append' OR (mode = 'purge'
                 AND NOT bool_or(ts >= 0 AND ts < cutoff) OVER (PARTITION BY shown.target, rowkey)))
            UNION ALL
            SELECT * FROM written WHERE step = (SELECT max(step) + 1 FROM shown)))
    SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT count(*) FROM runs) AND target IS NOT NULL
    QUALIFY {_IS_CURRENT}
"""

LOAD_RESTART_AFTER_STOP = f"""
    SELECT rowkey, count(*) FILTER (ts = {LOAD_TS}) AS load_cells, count(*) FILTER (ts <> {LOAD_TS}) AS other_cells
    FROM {union_all_sql(CELLS_AFTER_PURGE, BULK_LOADED_UPDATES)} GROUP BY rowkey
"""
