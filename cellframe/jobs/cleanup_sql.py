"""DuckDB reference queries for the jobs in :mod:`cellframe.jobs.cleanup`."""

from cellframe.jobs.warehouse_sql import CUTOFF, EXPIRED_ROWKEYS, CURRENT_CELLS, current

_IS_EXPIRED = f"(ts >= 0 AND ts < {CUTOFF})"

EXPIRED_KEYS = f"""
    SELECT rowkey, count(*) FILTER {_IS_EXPIRED} AS expired_cells, count(*) FILTER (NOT {_IS_EXPIRED}) AS fresh_cells,
           min(ts) FILTER {_IS_EXPIRED} AS oldest_ts
    FROM {CURRENT_CELLS} GROUP BY rowkey HAVING expired_cells > 0
"""

# Sao Paulo was UTC-3 throughout 2024. New York switched from UTC-5 to UTC-4 (DST) early on 2024-03-10.
PURGE_IMPACT_PREVIEW = f"""
    WITH policies AS (
        SELECT zone, days, DATE '2024-07-13' - days AS midnight,
               epoch_ms(midnight::TIMESTAMP) + 3600000 * CASE zone WHEN 'UTC' THEN 0 WHEN 'America/Sao_Paulo' THEN 3
                   ELSE if(midnight > DATE '2024-03-10', 4, 5) END AS cutoff_ms
        FROM unnest(['UTC', 'America/Sao_Paulo', 'America/New_York']) AS zones(zone),
             unnest([0, 1, 30, 90, 124]) AS day_counts(days)),
    judged AS (
        SELECT zone, days, bool_or(ts >= 0 AND ts < cutoff_ms) AS deleted, count(*) AS cells,
               count(*) FILTER (ts >= cutoff_ms) AS fresh
        FROM policies, {CURRENT_CELLS} GROUP BY zone, days, rowkey)
    SELECT zone, days, cutoff_ms, count(*) FILTER (deleted) AS rows_deleted, count(*) FILTER (NOT deleted) AS rows_kept,
           coalesce(sum(cells) FILTER (deleted), 0)::BIGINT AS cells_deleted,
           coalesce(sum(fresh) FILTER (deleted), 0)::BIGINT AS fresh_cells_lost
    FROM policies LEFT JOIN judged USING (zone, days) GROUP BY zone, days, cutoff_ms
"""

PURGE_CALENDAR = f"""
    WITH due AS (
        SELECT epoch_ms(min(ts) FILTER (ts >= 0))::DATE + 90 AS purge_date, count(*) AS row_cells
        FROM {CURRENT_CELLS} GROUP BY rowkey)
    SELECT purge_date, count(*) AS row_keys, sum(row_cells)::BIGINT AS cells,
           ((SELECT count(*) FROM due) - sum(count(*)) OVER (ORDER BY purge_date))::BIGINT AS rows_left
    FROM due WHERE purge_date IS NOT NULL GROUP BY purge_date
"""

PURGE_WITH_ARCHIVE = f"SELECT *, DATE '2024-07-12' AS archived_on FROM stored_cells WHERE rowkey IN {EXPIRED_ROWKEYS}"

EXPIRE_CELLS_ONLY = f"""
    SELECT kept.*, columns_before - count(*) OVER (PARTITION BY rowkey) AS columns_lost
    FROM {current(f"(FROM stored_cells WHERE NOT {_IS_EXPIRED})")} AS kept
    JOIN (SELECT rowkey, count(*) AS columns_before FROM {CURRENT_CELLS} GROUP BY rowkey) USING (rowkey)
"""

DELETE_ROWS_BY_KEY = (
    "SELECT * FROM stored_cells ANTI JOIN delete_requests USING (rowkey)"
)

DELETE_BY_KEY_PREFIX = r"""
    WITH prefixes AS (
        SELECT regexp_extract(rowkey, '^[^|]*\|[^|]*\|') AS prefix, count(DISTINCT request_id) AS requests
        FROM delete_requests WHERE reason = 'erasure' AND prefix <> '' GROUP BY prefix)
    SELECT prefix, requests, count(DISTINCT rowkey) AS rows_deleted, count(rowkey) AS cells_deleted
    FROM prefixes LEFT JOIN stored_cells ON starts_with(rowkey, prefix) GROUP BY prefix, requests
"""

RESTORE_AS_OF = f"""
    SELECT * FROM {current("(FROM stored_cells WHERE ts < 1717200000000)")}
    JOIN (SELECT rowkey, family, qualifier, count(DISTINCT ts) FILTER (ts >= 1717200000000) AS versions_undone
          FROM stored_cells GROUP BY ALL) USING (rowkey, family, qualifier)
"""

REWRITE_KEEPING_VERSIONS = """
    SELECT rowkey, family, qualifier, max(value) AS value, ts,
           row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC)::INT AS version
    FROM stored_cells GROUP BY rowkey, family, qualifier, ts QUALIFY version <= 3
"""

_NORMALIZED_CELLS = """(
    SELECT rowkey, if(stray, 'd', family) AS family, if(stray, 'phone', qualifier) AS qualifier, value, ts
    FROM (SELECT *, (family = 'D' AND qualifier = 'phone') OR (family = 'd' AND qualifier IN ('Phone', 'cellPhone'))
                    AS stray FROM stored_cells))"""
MERGE_STRAY_COLUMNS = f"SELECT * FROM {current(_NORMALIZED_CELLS)}"
