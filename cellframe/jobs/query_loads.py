"""Load jobs whose source queries use joins, windows or aggregations. The load job accepts any query; these avoid data
skew by never sending all rows of the placeholder account, a hot key, to a single task.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cellframe.jobs.warehouse import CONTRACT_KEY_SQL, read_table, register_tables
from cellframe.jobs.workspace import Workspace
from cellframe.model import DEFAULT_FAMILY, WritePath
from cellframe.operators.rows import to_rows
from cellframe.plans.load import run_load

# Join the two inputs that are unique per account first. The side joined to the contracts is then not an aggregate
# on the join key, so Spark's skew join optimization can split an account that has many contracts.
CUSTOMER_VIEW_SQL = f"""
    WITH contracts AS (
        SELECT rowkey, max(struct(ref_date, record_id, account_id, segment_code)) AS latest
        FROM (SELECT {CONTRACT_KEY_SQL} AS rowkey, * FROM segment_feed)
        WHERE rowkey IS NOT NULL
        GROUP BY rowkey),
    unpaid AS (
        SELECT account_id, count(*) AS open_invoices, sum(amount) AS open_amount
        FROM (SELECT DISTINCT invoice_id, account_id, amount FROM invoices WHERE paid_at IS NULL)
        GROUP BY account_id),
    customers AS (
        SELECT account_id, holder, balance, open_invoices, open_amount
        FROM accounts FULL JOIN unpaid USING (account_id))
    SELECT rowkey, latest.segment_code, holder, balance,
           coalesce(open_invoices, 0) AS open_invoices, coalesce(open_amount, 0.00) AS open_amount
    FROM contracts LEFT JOIN customers ON latest.account_id = customers.account_id
"""

# Group by the final row key instead of using ROLLUP, so counts stay correct when a code is '*' or contains '|'.
SUBTOTALS_SQL = """
    WITH coded AS (
        SELECT record_id, account_id, tax_id, coalesce(CAST(ref_date AS STRING), '?') AS day,
               coalesce(segment_code, '?') AS segment, coalesce(cluster_code, '?') AS cluster
        FROM segment_feed)
    SELECT rowkey, count(DISTINCT record_id) AS records, count(DISTINCT account_id) AS contracts,
           count(DISTINCT tax_id) AS taxpayers
    FROM coded LATERAL VIEW explode(array(
        concat(day, '|', segment, '|', cluster), concat(day, '|', segment, '|*'), concat(day, '|*|*'), '*|*|*'
    )) AS rowkey
    GROUP BY rowkey
"""

# The running total for each of the latest three invoices is the account total minus all later invoices. Only the top
# four invoices per account are therefore needed, a window group limit that Spark applies per task before the shuffle.
NEWEST_INVOICES_SQL = """
    WITH billed AS (
        SELECT DISTINCT invoice_id, account_id, due_on, coalesce(amount, 0.00) AS amount
        FROM invoices WHERE account_id IS NOT NULL AND due_on IS NOT NULL),
    totals AS (SELECT account_id, sum(amount) AS total FROM billed GROUP BY account_id),
    newest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY due_on DESC, invoice_id DESC) AS place
            FROM billed)
        WHERE place <= 4),
    running AS (
        SELECT account_id, place, invoice_id, due_on,
               total + amount - sum(amount) OVER newest_first AS billed_to_date,
               datediff(due_on, lead(due_on) OVER newest_first) AS days_since_previous
        FROM newest JOIN totals USING (account_id)
        WINDOW newest_first AS (PARTITION BY account_id ORDER BY place))
    SELECT concat(account_id, '|', place) AS rowkey, invoice_id, due_on, billed_to_date, days_since_previous
    FROM running WHERE place <= 3
"""

# One aggregation computes both set differences and the intersection; EXCEPT and INTERSECT would need three joins.
SEGMENT_MOVEMENTS_SQL = f"""
    WITH snapshots AS (
        SELECT max(ref_date) AS later, IF(count(*) = 2, min(ref_date), NULL) AS earlier
        FROM (SELECT DISTINCT ref_date FROM segment_feed WHERE ref_date IS NOT NULL ORDER BY ref_date DESC LIMIT 2)),
    members AS (
        SELECT {CONTRACT_KEY_SQL} AS rowkey, ref_date = (SELECT later FROM snapshots) AS is_new
        FROM segment_feed
        WHERE segment_code = '2' AND ref_date >= (SELECT coalesce(earlier, later) FROM snapshots))
    SELECT rowkey,
           CASE WHEN bool_and(is_new) THEN 'entered' WHEN bool_or(is_new) THEN 'stayed' ELSE 'left' END AS movement
    FROM members WHERE rowkey IS NOT NULL
    GROUP BY rowkey
"""

# As-of join. Snapshots and due dates are deduplicated per account and day, so each window partition is bounded by the
# date range. Each day's invoices are salted into up to 256 buckets to avoid skew in the join back to the invoices.
INVOICE_SEGMENTS_SQL = """
    WITH billed AS (
        SELECT DISTINCT invoice_id, account_id, due_on, amount, pmod(xxhash64(invoice_id), 256) AS salt FROM invoices),
    timeline AS (
        SELECT account_id, ref_date AS day, CAST(NULL AS BIGINT) AS salt,
               struct(max_by(segment_code, record_id) AS segment_code, ref_date) AS snapshot
        FROM segment_feed WHERE account_id IS NOT NULL AND ref_date IS NOT NULL AND segment_code IS NOT NULL
        GROUP BY account_id, ref_date
        UNION ALL
        SELECT DISTINCT account_id, due_on, salt, NULL FROM billed WHERE account_id IS NOT NULL AND due_on IS NOT NULL),
    matched AS (
        SELECT account_id, day AS due_on, salt, last(snapshot) IGNORE NULLS OVER (
            PARTITION BY account_id ORDER BY day, salt NULLS FIRST ROWS UNBOUNDED PRECEDING) AS snapshot
        FROM timeline)
    SELECT invoice_id AS rowkey, amount, snapshot.segment_code, snapshot.ref_date
    FROM billed LEFT JOIN matched USING (account_id, due_on, salt)
"""

DEBT_BAND_FUNCTION_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION debt_band(balance DECIMAL(12, 2)) RETURNS STRING
    RETURN CASE WHEN balance <= 0 THEN 'none' WHEN balance < 100 THEN 'low' WHEN balance >= 100 THEN 'high' END
"""

LATEST_SEGMENTS_VIEW_SQL = """
    CREATE OR REPLACE TEMPORARY VIEW latest_segments AS
    SELECT account_id, max(struct(ref_date, record_id, segment_code)).segment_code AS segment_code
    FROM segment_feed GROUP BY account_id
"""

BILLED_MONTHS_SQL = """
    SELECT DISTINCT date_format(due_on, "'billed_'MM") FROM invoices WHERE due_on IS NOT NULL
"""

ACCOUNT_STATEMENTS_SQL = """
    WITH monthly AS (
        SELECT * FROM (
            SELECT account_id, date_format(due_on, "'billed_'MM") AS month, amount
            FROM (SELECT DISTINCT invoice_id, account_id, due_on, amount FROM invoices))
        PIVOT (sum(amount) FOR month IN ({months})))
    SELECT account_id, holder, debt_band(balance) AS debt_band, segment_code, monthly.* EXCEPT (account_id)
    FROM {holders} LEFT JOIN latest_segments USING (account_id) LEFT JOIN monthly USING (account_id)
"""


def load_joined_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a customer view: each contract's latest segment with its account's holder, balance and unpaid invoices."""
    register_tables(spark, data_dir, "segment_feed", "accounts", "invoices")
    return _load_and_read_back(spark, CUSTOMER_VIEW_SQL, path=WritePath.UPSERT)


def load_rollup_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subtotals under keys like ``2024-06-30|2|*``, so applications can use point lookups instead of scans."""
    register_tables(spark, data_dir, "segment_feed")
    return _load_and_read_back(spark, SUBTOTALS_SQL, path=WritePath.UPSERT)


def load_window_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each account's three latest invoices with running totals, under keys that sort newest first."""
    register_tables(spark, data_dir, "invoices")
    return _load_and_read_back(spark, NEWEST_INVOICES_SQL, path=WritePath.UPSERT)


def load_set_difference_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load whether each contract entered, left or stayed in segment 2 between the last two snapshots."""
    register_tables(spark, data_dir, "segment_feed")
    return _load_and_read_back(spark, SEGMENT_MOVEMENTS_SQL, path=WritePath.UPSERT)


def load_asof_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load every invoice with its account's segment as of the due date."""
    register_tables(spark, data_dir, "invoices", "segment_feed")
    return _load_and_read_back(spark, INVOICE_SEGMENTS_SQL, path=WritePath.BULK)


def load_any_sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account statements from a query that uses a caller-defined catalog table, view and SQL function.

    The query pivots to one column per calendar month that has invoices, so the qualifiers that the load writes
    depend on the data. Returns the target's cells.
    """
    register_tables(spark, data_dir, "segment_feed", "invoices")
    workspace = Workspace(spark)
    holders_table = str(workspace.name("holders"))
    accounts_df = read_table(spark, data_dir, "accounts")
    accounts_df.select("account_id", "holder", "balance").write.saveAsTable(
        holders_table, "parquet"
    )
    spark.sql(DEBT_BAND_FUNCTION_SQL)
    spark.sql(LATEST_SEGMENTS_VIEW_SQL)
    billed_months_df = spark.sql(BILLED_MONTHS_SQL)
    months = sorted(f"'{month}'" for (month,) in billed_months_df.collect())
    source_sql = ACCOUNT_STATEMENTS_SQL.format(
        holders=holders_table, months=", ".join(months) or "'billed'"
    )
    return workspace.load(
        source_sql, key="account_id", path=WritePath.UPSERT
    ).versions()


def _load_and_read_back(
    spark: SparkSession, source_sql: str, **settings: Any
) -> DataFrame:
    workspace = Workspace(spark)
    report = run_load(spark, source_sql, workspace.settings(**settings))
    return to_rows(workspace.table().versions(), DEFAULT_FAMILY, report.columns)
