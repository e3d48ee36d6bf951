"""DuckDB reference queries for the jobs in :mod:`cellframe.jobs.audits`."""

from cellframe.jobs.warehouse_sql import (
    KEYED_FEED,
    LATEST_FEED_ORDER,
    CURRENT_CELLS,
    millis,
    range_of,
    upsert_cells_sql,
)

QUALIFIER_PROFILE = f"""
    SELECT *, row_keys / (SELECT count(DISTINCT rowkey) FROM stored_cells) AS fill_rate
    FROM (SELECT family, qualifier, count(*) AS stored_rows, min(ts) AS first_ts, max(ts) AS last_ts
          FROM stored_cells GROUP BY ALL)
    JOIN (SELECT family, qualifier, count(*) AS row_keys, count(*) FILTER (value = '') AS empty_values,
                 count(DISTINCT value) AS distinct_values, max(strlen(value)) AS max_bytes
          FROM {CURRENT_CELLS} GROUP BY ALL) USING (family, qualifier)
"""

LARGEST_ROWS = """
    SELECT row_number() OVER (ORDER BY stored_bytes DESC, rowkey)::INT AS size_rank, *
    FROM (SELECT rowkey, sum(strlen(rowkey || family || qualifier || value))::BIGINT AS stored_bytes,
                 count(*) AS stored_rows, count(DISTINCT (family, qualifier)) AS column_count,
                 max(strlen(value)) AS max_value_bytes
          FROM stored_cells GROUP BY rowkey)
    QUALIFY size_rank <= 100
"""

RANGE_CHECKSUMS = f"""
    WITH digests AS (
        SELECT {range_of()} AS range_id,
               ('0x' || md5(concat_ws(chr(10), rowkey, family, qualifier, value))[1:8])::BIGINT AS digest
        FROM {CURRENT_CELLS}),
    ranges AS (SELECT 0 AS range_id UNION ALL SELECT row_number() OVER ()::INT FROM split_points)
    SELECT range_id, count(digest) AS cells, coalesce(sum(digest), 0)::DECIMAL(38, 0) AS checksum
    FROM ranges LEFT JOIN digests USING (range_id) GROUP BY range_id
"""

SAMPLE_ROWS_FOR_AUDIT = f"""
    WITH drawn AS (
        SELECT *, count(*) OVER (PARTITION BY range_id) AS range_keys
        FROM (SELECT rowkey, {range_of()} AS range_id FROM (SELECT DISTINCT rowkey FROM stored_cells))
        QUALIFY row_number() OVER (PARTITION BY range_id ORDER BY md5(rowkey), rowkey) <= 20)
    SELECT range_id, shown.*, range_keys FROM {CURRENT_CELLS} AS shown JOIN drawn USING (rowkey)
"""

_RECONCILED = ("phone", "segment_code", "segment_name", "cluster_code", "cluster_desc")
_EXPECTED_CELLS = upsert_cells_sql(
    KEYED_FEED,
    ", ".join(f"('{name}', {name})" for name in _RECONCILED),
    LATEST_FEED_ORDER,
)

RECONCILE_SOURCE_TARGET = f"""
    SELECT qualifier,
           CASE WHEN actual.value IS NULL THEN 'missing' WHEN expected.value IS NULL THEN 'extra'
                WHEN actual.value = expected.value THEN 'equal' ELSE 'different' END AS status,
           count(*) AS cells, min(rowkey) AS first_key
    FROM {_EXPECTED_CELLS} AS expected
    FULL JOIN (FROM {CURRENT_CELLS} WHERE family = 'd' AND qualifier IN {_RECONCILED}) AS actual
         USING (rowkey, qualifier)
    GROUP BY ALL
"""

UNHONOURED_DELETES = f"""
    SELECT rowkey, deleted_at, count(*) FILTER (ts <= deleted_at) AS versions_left,
           count(*) FILTER (ts > deleted_at) AS versions_since
    FROM stored_cells
    JOIN (SELECT rowkey, max({millis("requested_at")}) AS deleted_at FROM delete_requests GROUP BY rowkey)
         USING (rowkey)
    GROUP BY rowkey, deleted_at
"""
