"""DuckDB reference queries for the expected output of the jobs in :mod:`cellframe.jobs.files`."""

from cellframe.jobs.warehouse_sql import CSV_FIELDS, LOAD_TS

_COLUMNS = ("rowkey", "phone", "segment_code", "cluster_code", "credit_limit", "note")

CSV_READ_FILES = f"""
    SELECT file_id, {", ".join(f"max(value) FILTER (name = '{name}') AS {name}" for name in _COLUMNS)}
    FROM {CSV_FIELDS} GROUP BY file_id, line_no
"""

CSV_LOAD_JOB = f"""
    WITH keyed AS (
        SELECT *, max(value) FILTER (name = 'rowkey') OVER (PARTITION BY file_id, line_no) AS rowkey FROM {CSV_FIELDS})
    SELECT rowkey, 'd' AS family, name AS qualifier, value, {LOAD_TS} AS ts
    FROM keyed WHERE rowkey IS NOT NULL AND name <> 'rowkey' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rowkey, name ORDER BY file_id DESC, value DESC) = 1
"""
