"""DuckDB SQL reference queries for the jobs in :mod:`cellframe.jobs.rekeying`."""

from cellframe.jobs.warehouse_sql import UPSERTED_UPDATES, current, union_all_sql

RESOLVE_KEY_CHANGES = """
    WITH RECURSIVE changes AS (
        SELECT old_key, arg_max(new_key, change_id) AS new_key FROM key_changes
        WHERE old_key <> '' AND new_key <> '' GROUP BY old_key),
    walks AS (
        SELECT old_key, new_key AS reached, [old_key] AS passed FROM changes
        UNION ALL
        SELECT walks.old_key, new_key, list_append(passed, reached)
        FROM walks JOIN changes ON changes.old_key = reached WHERE NOT list_contains(passed, reached))
    SELECT old_key, reached AS final_key, length(passed)::INT AS hops, reached IS NULL AS endless
    FROM changes LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT old_key FROM changes)) USING (old_key)
"""

_REKEYED_CELLS = f"""(SELECT coalesce(final_key, rowkey) AS rowkey, family, qualifier, value, ts
    FROM stored_cells LEFT JOIN ({RESOLVE_KEY_CHANGES}) ON old_key = rowkey)"""
REKEY_ROWS = f"SELECT * FROM {current(_REKEYED_CELLS)}"

LINKED_CONTRACTS = """
    WITH RECURSIVE holds AS (
        SELECT DISTINCT account_id, kind, shared
        FROM segment_feed, LATERAL (VALUES ('tax', tax_id), ('phone', phone)) AS link(kind, shared)
        WHERE account_id IS NOT NULL AND NOT regexp_full_match(shared, '0*')),
    ties AS (SELECT account_id AS a, min(account_id) OVER (PARTITION BY kind, shared) AS b FROM holds),
    reach AS (
        SELECT DISTINCT account_id, account_id AS reached FROM segment_feed WHERE account_id IS NOT NULL
        UNION
        SELECT b, reached FROM reach JOIN (FROM ties UNION SELECT b, a FROM ties) ON a = account_id WHERE reached < b)
    SELECT account_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size,
           group_id || '|' || account_id AS rowkey
    FROM reach GROUP BY account_id
"""


def _current_phones_sql(versions: str) -> str:
    return f"""(SELECT value AS phone, rowkey, ts FROM {current(versions)}
        WHERE family = 'd' AND qualifier = 'phone' AND value <> '')"""


BUILD_PHONE_INDEX = f"""
    SELECT phone, rowkey, phone || '|' || rowkey AS index_key, ts, count(*) OVER (PARTITION BY phone) AS contracts
    FROM {_current_phones_sql("stored_cells")}
"""

MAINTAIN_PHONE_INDEX = f"""
    WITH earlier AS (SELECT rowkey, phone FROM {_current_phones_sql("stored_cells")}),
    later AS (SELECT rowkey, phone FROM {_current_phones_sql(union_all_sql("stored_cells", UPSERTED_UPDATES))})
    SELECT rowkey, 'delete' AS action, phone FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT rowkey, 'put', phone FROM (FROM later EXCEPT FROM earlier)
"""
