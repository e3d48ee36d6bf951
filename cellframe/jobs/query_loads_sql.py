"""DuckDB reference queries for the expected output of the jobs in :mod:`cellframe.jobs.query_loads`."""

from cellframe.jobs.warehouse_sql import KEYED_FEED, LOAD_TS, LATEST_FEED_ORDER

_DISTINCT_INVOICES = "(SELECT DISTINCT * FROM invoices)"

LOAD_JOINED_SOURCE = f"""
    WITH contracts AS (
        SELECT * FROM {KEYED_FEED} QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY {LATEST_FEED_ORDER}) = 1),
    unpaid AS (
        SELECT account_id, count(*) AS bills, sum(amount) AS owed FROM {_DISTINCT_INVOICES} WHERE paid_at IS NULL GROUP BY 1)
    SELECT rowkey, segment_code, holder, balance::VARCHAR AS balance, coalesce(bills, 0)::VARCHAR AS open_invoices,
           coalesce(owed, 0.00)::VARCHAR AS open_amount
    FROM contracts LEFT JOIN accounts USING (account_id) LEFT JOIN unpaid USING (account_id)
"""

LOAD_ROLLUP_SOURCE = """
    WITH coded AS (
        SELECT *, coalesce(ref_date::VARCHAR, '?') AS d, coalesce(segment_code, '?') AS s,
               coalesce(cluster_code, '?') AS c
        FROM segment_feed)
    SELECT rowkey, count(DISTINCT record_id)::VARCHAR AS records, count(DISTINCT account_id)::VARCHAR AS contracts,
           count(DISTINCT tax_id)::VARCHAR AS taxpayers
    FROM coded, unnest([d || '|' || s || '|' || c, d || '|' || s || '|*', d || '|*|*', '*|*|*']) AS keys(rowkey)
    GROUP BY rowkey
"""

LOAD_WINDOW_SOURCE = f"""
    WITH running AS (
        SELECT account_id, invoice_id, due_on, sum(coalesce(amount, 0)) OVER oldest_first AS billed,
               due_on - lag(due_on) OVER oldest_first AS days,
               row_number() OVER (PARTITION BY account_id ORDER BY due_on DESC, invoice_id DESC) AS place
        FROM {_DISTINCT_INVOICES} WHERE account_id IS NOT NULL AND due_on IS NOT NULL
        WINDOW oldest_first AS (PARTITION BY account_id ORDER BY due_on, invoice_id))
    SELECT account_id || '|' || place AS rowkey, invoice_id::VARCHAR AS invoice_id, due_on::VARCHAR AS due_on,
           billed::VARCHAR AS billed_to_date, days::VARCHAR AS days_since_previous
    FROM running WHERE place <= 3
"""

LOAD_SET_DIFFERENCE_SOURCE = f"""
    WITH snapshots AS (
        SELECT ref_date, row_number() OVER (ORDER BY ref_date DESC) AS age
        FROM (SELECT DISTINCT ref_date FROM segment_feed WHERE ref_date IS NOT NULL)),
    members AS (SELECT rowkey, age FROM {KEYED_FEED} JOIN snapshots USING (ref_date) WHERE segment_code = '2'),
    later AS (SELECT rowkey FROM members WHERE age = 1),
    earlier AS (SELECT rowkey FROM members WHERE age = 2)
    SELECT rowkey, 'entered' AS movement FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT rowkey, 'left' FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT rowkey, 'stayed' FROM (FROM later INTERSECT FROM earlier)
"""

LOAD_ASOF_SOURCE = f"""
    WITH snapshots AS (
        SELECT account_id, ref_date, segment_code FROM segment_feed WHERE segment_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id, ref_date ORDER BY record_id DESC) = 1)
    SELECT invoice_id::VARCHAR AS rowkey, coalesce(amount::VARCHAR, '') AS amount,
           coalesce(segment_code, '') AS segment_code, coalesce(ref_date::VARCHAR, '') AS ref_date
    FROM {_DISTINCT_INVOICES} AS billed LEFT JOIN snapshots ON billed.account_id = snapshots.account_id AND ref_date <= due_on
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY snapshots.ref_date DESC) = 1
"""

LOAD_ANY_SQL_SOURCE = f"""
    WITH facts AS (
        SELECT account_id, 'holder' AS qualifier, holder AS value FROM accounts
        UNION ALL
        SELECT account_id, 'debt_band',
               CASE WHEN balance <= 0 THEN 'none' WHEN balance < 100 THEN 'low' WHEN balance >= 100 THEN 'high' END
        FROM accounts
        UNION ALL
        (SELECT account_id, 'segment_code', segment_code FROM segment_feed
         QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {LATEST_FEED_ORDER}) = 1)
        UNION ALL
        SELECT account_id, strftime(due_on, 'billed_%m'), sum(amount)::VARCHAR FROM {_DISTINCT_INVOICES} GROUP BY 1, 2)
    SELECT account_id::VARCHAR AS rowkey, 'd' AS family, qualifier, value, {LOAD_TS} AS ts
    FROM facts SEMI JOIN accounts USING (account_id) WHERE qualifier IS NOT NULL AND value IS NOT NULL
"""
