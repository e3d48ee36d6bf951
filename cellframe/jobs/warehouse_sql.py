"""DuckDB SQL fragments shared by the jobs' expected-result queries."""

LOAD_TS = 1720742400000
CUTOFF = 1713052800000

CELL_FIELDS = "rowkey, family, qualifier, value, ts"

CONTRACT_KEY = "origin || '|' || tax_id || '|' || operator_code || '|' || account_id"
KEYED_FEED = f"(SELECT * FROM (SELECT {CONTRACT_KEY} AS rowkey, * FROM segment_feed) WHERE rowkey IS NOT NULL)"
LATEST_FEED_ORDER = "ref_date DESC NULLS LAST, record_id DESC"

KEYED_UPDATES = "(SELECT * FROM contract_updates WHERE rowkey <> '')"
UPDATE_VALUES = """('phone', phone), ('segment_code', segment_code), ('cluster_code', cluster_code),
    ('credit_limit', credit_limit::VARCHAR), ('note', note)"""

# Parsed CSV data lines: one row per line and named column, plus a row with a null name and value for every line.
CSV_FIELDS = r"""(
    WITH split AS (
        SELECT file_id, line_no, list_transform(
            regexp_extract_all(',' || line, ',((?:"(?:\\"|[^"])*"?)?[^,]*)', 1),
            lambda field: nullif(replace(regexp_extract(field, '^"((?:\\"|[^"])*)', 1), '\"', '"')
                || regexp_replace(field, '^"(?:\\"|[^"])*"?', ''), '')) AS fields
        FROM csv_lines WHERE trim(line, ' ') <> ''),
    names AS (
        SELECT file_id, name, min(place) AS place
        FROM split, unnest(fields) WITH ORDINALITY AS header(name, place)
        WHERE line_no = 1 AND name IS NOT NULL GROUP BY ALL)
    SELECT file_id, line_no, name, fields[place] AS value FROM split JOIN names USING (file_id) WHERE line_no > 1
    UNION ALL
    SELECT file_id, line_no, NULL, NULL FROM split WHERE line_no > 1)"""


def millis(timestamp: str) -> str:
    return f"((epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000)"


def range_of(rowkey: str = "rowkey", points: str = "split_points") -> str:
    return f"(SELECT count(*) FROM {points} WHERE split_key <= {rowkey})::INT"


def current(relation: str) -> str:
    """Build SQL that selects the latest version of each cell from a table or parenthesised subquery."""
    return f"""(SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, value DESC) = 1)"""


def union_all_sql(*relations: str) -> str:
    return (
        "("
        + " UNION ALL ".join(
            f"SELECT {CELL_FIELDS} FROM {relation}" for relation in relations
        )
        + ")"
    )


def upsert_cells_sql(
    relation: str, values: str, order_by: str, family: str = "d"
) -> str:
    """Build SQL for upserted cells: the first non-null value per key and column, sorted by ``order_by``."""
    return f"""(SELECT rowkey, '{family}' AS family, qualifier, value, {LOAD_TS} AS ts
        FROM {relation}, LATERAL (VALUES {values}) AS cell(qualifier, value) WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rowkey, qualifier ORDER BY {order_by}) = 1)"""


def bulk_load_cells_sql(relation: str, values: str, order_by: str) -> str:
    """Build SQL for bulk-loaded cells: the first row per key, sorted by ``order_by``, plus a ``rowkey`` cell."""
    return f"""(SELECT rowkey, 'd' AS family, qualifier, coalesce(value, '') AS value, {LOAD_TS} AS ts
        FROM (SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY {order_by}) = 1),
             LATERAL (VALUES {values}, ('rowkey', rowkey)) AS cell(qualifier, value))"""


CURRENT_CELLS = current("stored_cells")
EXPIRED_ROWKEYS = (
    f"(SELECT rowkey FROM {CURRENT_CELLS} WHERE ts >= 0 AND ts < {CUTOFF})"
)
CELLS_AFTER_PURGE = (
    f"(SELECT * FROM stored_cells WHERE rowkey NOT IN {EXPIRED_ROWKEYS})"
)
UPSERTED_UPDATES = upsert_cells_sql(KEYED_UPDATES, UPDATE_VALUES, "update_id DESC")
BULK_LOADED_UPDATES = bulk_load_cells_sql(
    KEYED_UPDATES, UPDATE_VALUES, "update_id DESC"
)
TIMED_UPDATE_CELLS = f"""(SELECT rowkey, 'd' AS family, qualifier, value, {millis("changed_at")} AS ts
    FROM {KEYED_UPDATES}, LATERAL (VALUES {UPDATE_VALUES}) AS cell(qualifier, value) WHERE value IS NOT NULL)"""
