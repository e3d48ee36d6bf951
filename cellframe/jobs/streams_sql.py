"""DuckDB SQL reference queries for the final output of the jobs in :mod:`cellframe.jobs.streams`."""

from cellframe.jobs.warehouse_sql import (
    CSV_FIELDS,
    CUTOFF,
    KEYED_UPDATES,
    CURRENT_CELLS,
    TIMED_UPDATE_CELLS,
    current,
    millis,
    range_of,
    union_all_sql,
)

_TIMESTAMPED_UPDATES = f"(FROM {TIMED_UPDATE_CELLS} WHERE ts IS NOT NULL)"

STREAM_UPSERT_LOAD = (
    f"SELECT * FROM {current(union_all_sql('stored_cells', _TIMESTAMPED_UPDATES))}"
)

_NOT_DELETED = f"""(FROM {_TIMESTAMPED_UPDATES} AS cell WHERE NOT EXISTS (
    FROM delete_requests AS request WHERE request.rowkey = cell.rowkey AND ts <= {millis("requested_at")}))"""
STREAM_UPSERTS_AND_DELETES = f"SELECT * FROM {current(_NOT_DELETED)}"

STREAM_CSV_DROPS = f"""
    WITH lines AS (
        SELECT file_id, line_no, max(value) FILTER (name = 'rowkey') AS rowkey,
               count(value) FILTER (name <> 'rowkey') AS supplied
        FROM {CSV_FIELDS} GROUP BY file_id, line_no)
    SELECT file_id, count(line_no) AS data_rows, count(line_no) - count(rowkey) AS skipped_rows,
           count(DISTINCT rowkey) AS row_keys,
           coalesce(sum(supplied) FILTER (rowkey IS NOT NULL), 0)::BIGINT AS supplied_values
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN lines USING (file_id) GROUP BY file_id
"""

STREAM_INVOICE_TOTALS_LOAD = """
    SELECT account_id::VARCHAR AS rowkey, holder, count(*)::VARCHAR AS invoice_count,
           coalesce(sum(amount), 0.00)::VARCHAR AS billed,
           coalesce(sum(amount) FILTER (paid_at IS NULL), 0.00)::VARCHAR AS unpaid
    FROM (SELECT DISTINCT * FROM invoices WHERE account_id IS NOT NULL) LEFT JOIN accounts USING (account_id)
    GROUP BY account_id, holder
"""

STREAM_DROP_REDELIVERIES = """
    SELECT DISTINCT update_id, if(rowkey <> '', 'feed', 'quarantine') AS destination,
           run_id, rowkey, phone, segment_code
    FROM contract_updates
"""

STREAM_CHANGE_CAPTURE = f"""
    WITH steps AS (
        SELECT *, lag(segment_code) OVER (PARTITION BY rowkey ORDER BY run_id, update_id) AS old_code
        FROM (SELECT DISTINCT rowkey, run_id, update_id, segment_code
              FROM {KEYED_UPDATES} WHERE segment_code IS NOT NULL))
    SELECT update_id, rowkey, old_code, segment_code AS new_code,
           row_number() OVER (PARTITION BY rowkey ORDER BY run_id, update_id) AS change_no
    FROM steps WHERE old_code IS DISTINCT FROM segment_code
"""

STREAM_RANGE_WRITE_RATES = f"""
    SELECT {range_of()} AS range_id, epoch_ms(date_trunc('hour', changed_at)) AS hour_ms, count(*) AS writes,
           count(phone) + count(segment_code) + count(cluster_code) + count(credit_limit) + count(note) AS cells
    FROM {KEYED_UPDATES} WHERE changed_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_EXPIRY_WATCH = f"""
    SELECT rowkey, count(*) AS column_count, min(ts) AS oldest_ts, bool_or(ts >= 0 AND ts < {CUTOFF}) AS expired
    FROM {CURRENT_CELLS} GROUP BY rowkey
"""
