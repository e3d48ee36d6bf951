"""DuckDB reference queries for the expected output of the jobs in :mod:`cellframe.jobs.layout`."""

from cellframe.jobs.warehouse_sql import (
    BULK_LOADED_UPDATES,
    KEYED_UPDATES,
    CURRENT_CELLS,
    range_of,
)

_CELLS_WITH_RANGE = f"(SELECT *, {range_of()} AS range_id FROM stored_cells)"
_RANGE_AGGREGATES = "count(*) AS cells, count(DISTINCT rowkey) AS row_keys, min(rowkey) AS min_key, max(rowkey) AS max_key"

CREATE_PRESPLIT_TABLE = f"""
    WITH keys AS (
        SELECT rowkey, count(*) AS key_rows,
               5 * (row_number() OVER (ORDER BY rowkey) - 1) // count(*) OVER () AS range_id
        FROM {KEYED_UPDATES} GROUP BY rowkey)
    SELECT range_id::INT AS range_id, min(rowkey) AS first_key, max(rowkey) AS last_key, count(*) AS row_keys,
           sum(key_rows)::BIGINT AS source_rows
    FROM keys GROUP BY range_id
"""

EXPORT_SORTED_CELLS = f"""
    SELECT range_id, row_number() OVER (PARTITION BY range_id ORDER BY rowkey, family, qualifier) AS cell_no,
           * EXCLUDE (range_id)
    FROM (SELECT *, {range_of()} AS range_id FROM {BULK_LOADED_UPDATES})
"""

# The layout report without its file count, which depends on how Spark partitions the data.
RANGE_CONTENTS = f"SELECT range_id, family, {_RANGE_AGGREGATES} FROM {_CELLS_WITH_RANGE} GROUP BY range_id, family"

RESPLIT_RANGES = f"""
    SELECT {range_of(points="(FROM split_points WHERE added_on < DATE '2024-04-01')")} AS old_range_id,
           range_id AS new_range_id, {_RANGE_AGGREGATES}
    FROM {_CELLS_WITH_RANGE} GROUP BY 1, 2
"""

LOAD_SALTED_KEYS = f"""
    SELECT md5(rowkey)[1] || '|' || rowkey AS salted_key, family, qualifier, value, ts,
           ('0x' || md5(rowkey)[1])::INT AS range_id
    FROM {CURRENT_CELLS}
"""

SPLIT_OVERSIZED_RANGES = f"""
    WITH RECURSIVE placed AS (
        SELECT rowkey, count(*) AS key_cells, range_id, '' AS path, false AS settled FROM {_CELLS_WITH_RANGE} GROUP BY ALL
        UNION ALL
        SELECT rowkey, key_cells, range_id, path || if(fits, '', if(place <= keys // 2, 'l', 'r')), fits
        FROM (SELECT *, row_number() OVER (piece ORDER BY rowkey) AS place, count(*) OVER piece AS keys,
                     keys < 2 OR 100 * sum(key_cells) OVER piece <= (SELECT count(*) FROM stored_cells) AS fits
              FROM placed WHERE NOT settled WINDOW piece AS (PARTITION BY range_id, path)))
    SELECT min(rowkey) AS first_key, max(rowkey) AS last_key, range_id, length(path)::INT AS depth,
           count(*) AS row_keys, sum(key_cells)::BIGINT AS cells
    FROM placed WHERE settled GROUP BY range_id, path
"""

MERGE_SMALL_RANGES = f"""
    WITH RECURSIVE routed AS MATERIALIZED {_CELLS_WITH_RANGE},
    sizes AS (
        SELECT range_id, count(rowkey) AS size
        FROM (SELECT 0 AS range_id UNION ALL SELECT row_number() OVER ()::INT FROM split_points)
        LEFT JOIN routed USING (range_id) GROUP BY range_id),
    merged AS (
        SELECT range_id, 0 AS new_range_id, size AS filled FROM sizes WHERE range_id = 0
        UNION ALL
        SELECT range_id, new_range_id + is_full::INT, if(is_full, 0, filled) + size
        FROM (SELECT sizes.*, new_range_id, filled,
                     20 * (filled + size) > (SELECT count(*) FROM stored_cells) AS is_full
              FROM merged JOIN sizes ON sizes.range_id = merged.range_id + 1))
    SELECT range_id AS old_range_id, new_range_id, {_RANGE_AGGREGATES} FROM routed JOIN merged USING (range_id) GROUP BY 1, 2
"""

RANGE_GROWTH_FORECAST = f"""
    WITH daily AS (
        SELECT range_id, epoch_ms(ts)::DATE - DATE '2024-01-01' AS x, count(*) AS writes
        FROM {_CELLS_WITH_RANGE} WHERE x BETWEEN 0 AND 181 GROUP BY ALL),
    filled AS (
        SELECT range_id, x, coalesce(writes, 0) AS y
        FROM (SELECT DISTINCT range_id FROM daily) CROSS JOIN range(182) AS days(x) LEFT JOIN daily USING (range_id, x))
    SELECT range_id, sum(y)::BIGINT AS cells, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           greatest(30 * intercept + slope * list_sum(range(182, 212)), 0) AS forecast_cells
    FROM filled GROUP BY range_id
"""
