"""DuckDB SQL reference queries for the jobs in :mod:`cellframe.jobs.reads`."""

from cellframe.jobs.warehouse_sql import CUTOFF, CURRENT_CELLS, current, millis

_COLUMNS = (
    "phone",
    "segment_code",
    "segment_name",
    "cluster_code",
    "cluster_desc",
    "credit_limit",
    "ref_date",
    "note",
)

LATEST_CELLS = """
    SELECT *, count(DISTINCT ts) OVER cell AS versions FROM stored_cells
    WINDOW cell AS (PARTITION BY rowkey, family, qualifier)
    QUALIFY row_number() OVER (cell ORDER BY ts DESC, value DESC) = 1
"""

CELLS_TO_ROWS = f"""
    SELECT rowkey, {", ".join(f"max(value) FILTER (qualifier = '{name}') AS {name}" for name in _COLUMNS)},
           max(ts) AS last_ts
    FROM {CURRENT_CELLS} WHERE family = 'd' GROUP BY rowkey
"""

TYPED_READ_BACK = rf"""
    WITH typed AS (
        SELECT *,
               try_cast(if(regexp_full_match(segment_code, '[0-9]{{1,9}}'), segment_code, NULL) AS INT) AS code,
               try_cast(if(regexp_full_match(credit_limit, '-?[0-9]{{1,10}}(\.[0-9]{{1,2}})?'), credit_limit, NULL)
                        AS DECIMAL(12, 2)) AS amount,
               try_cast(if(regexp_full_match(ref_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND ref_date >= '0001',
                           ref_date, NULL) AS DATE) AS day
        FROM ({CELLS_TO_ROWS}))
    SELECT rowkey, code AS segment_code, amount AS credit_limit, day AS ref_date,
           if(typed.segment_code <> '' AND code IS NULL, 1, 0) + if(typed.credit_limit <> '' AND amount IS NULL, 1, 0)
           + if(typed.ref_date <> '' AND day IS NULL, 1, 0) AS bad_values
    FROM typed
"""

TIME_RANGE_SCAN = f"""
    SELECT *, rank() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, value DESC) = 1 AS is_current
    FROM stored_cells QUALIFY ts >= 0 AND ts < {CUTOFF}
"""

CHANGES_BETWEEN_TIMES = f"""
    SELECT rowkey, family, qualifier, if(earlier.value IS NULL, 'added', 'changed') AS change,
           earlier.value AS old_value, later.value AS new_value, later.ts AS new_ts
    FROM {current("(FROM stored_cells WHERE ts < 1717200000000)")} AS later
    LEFT JOIN {current("(FROM stored_cells WHERE ts < 1711929600000)")} AS earlier USING (rowkey, family, qualifier)
    WHERE earlier.value IS DISTINCT FROM later.value
"""

CELL_VALUE_HISTORY = """
    WITH timeline AS (SELECT rowkey, family, qualifier, ts, max(value) AS value FROM stored_cells GROUP BY ALL),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts)
                  - row_number() OVER (PARTITION BY rowkey, family, qualifier, value ORDER BY ts) AS island
        FROM timeline)
    SELECT rowkey, family, qualifier, value, min(ts) AS valid_from,
           lead(min(ts)) OVER (PARTITION BY rowkey, family, qualifier ORDER BY min(ts)) AS valid_to,
           count(*) AS versions
    FROM islands GROUP BY rowkey, family, qualifier, value, island
"""

MULTI_GET = f"""
    SELECT lookup_id, coalesce(start_key IN (SELECT rowkey FROM stored_cells), false) AS found,
           phone, segment_code, cluster_code
    FROM lookups LEFT JOIN ({CELLS_TO_ROWS}) ON rowkey = start_key WHERE kind = 'get'
"""

GET_AS_OF = f"""
    SELECT lookup_id, value AS segment_code, ts
    FROM lookups LEFT JOIN stored_cells
         ON rowkey = start_key AND family = 'd' AND qualifier = 'segment_code' AND ts <= {millis("asked_at")}
    WHERE kind = 'get' QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY ts DESC, value DESC) = 1
"""

_STORED_ROWS = f"(SELECT rowkey, count(*) AS row_cells, max(ts) AS row_ts FROM {CURRENT_CELLS} GROUP BY rowkey)"

PREFIX_SCANS = f"""
    SELECT lookup_id, count(rowkey) AS row_keys, coalesce(sum(row_cells), 0)::BIGINT AS cells,
           min(rowkey) AS first_key, max(rowkey) AS last_key
    FROM (FROM lookups WHERE kind = 'prefix') LEFT JOIN {_STORED_ROWS} ON starts_with(rowkey, start_key)
    GROUP BY lookup_id
"""

RANGE_SCANS = f"""
    SELECT lookup_id, count(rowkey) AS row_keys, min(rowkey) AS first_key, max(rowkey) AS last_key,
           max(row_ts) AS last_ts
    FROM (FROM lookups WHERE kind = 'range') LEFT JOIN {_STORED_ROWS}
         ON rowkey >= coalesce(start_key, '') AND (coalesce(stop_key, '') = '' OR rowkey < stop_key)
    GROUP BY lookup_id
"""
