"""DuckDB SQL for the expected results of the jobs in :mod:`cellframe.jobs.values`."""

from cellframe.jobs.warehouse_sql import (
    KEYED_UPDATES,
    CURRENT_CELLS,
    bulk_load_cells_sql,
)

_DOUBLE_TEXT = r"""CASE
    WHEN isnan(value) THEN 'NaN'
    WHEN isinf(value) THEN if(value > 0, 'Infinity', '-Infinity')
    WHEN value = 0 OR (abs(value) >= 0.001 AND abs(value) < 1e7) THEN value::VARCHAR
    ELSE regexp_replace(
        list_filter(list_transform(range(1, 17), lambda n: printf('%.' || n || 'e', value)),
                    lambda text: text::DOUBLE = value)[1],
        'e\+?(-?)0*', 'E\1') END"""

LOAD_TYPED_VALUES = f"""
    SELECT account_id::VARCHAR AS rowkey, qualifier, coalesce(text, '') AS value
    FROM accounts, LATERAL (VALUES
        ('account_id', account_id::VARCHAR), ('holder', holder), ('active', active::VARCHAR),
        ('opened_on', opened_on::VARCHAR), ('line_count', line_count::VARCHAR), ('balance', balance::VARCHAR),
        ('value', {_DOUBLE_TEXT}), ('ts', ts::VARCHAR), ('device_tag', hex(device_tag))) AS cell(qualifier, text)
"""

LOAD_NESTED_VALUES = """
    SELECT account_id::VARCHAR AS rowkey, qualifier, text AS value FROM (
        SELECT account_id, 'address.city' AS qualifier, address.city AS text FROM accounts
        UNION ALL SELECT account_id, 'address.zone', address.zone::VARCHAR FROM accounts
        UNION ALL SELECT account_id, 'services.' || (place - 1), service
                  FROM accounts, unnest(services) WITH ORDINALITY AS element(service, place))
    WHERE text IS NOT NULL
"""

LOAD_JSON_ATTRIBUTES = """
    WITH members AS (
        SELECT account_id, member.key, member.type, member.value
        FROM accounts, json_each(if(json_valid(attrs) AND ltrim(attrs) LIKE '{%', attrs, '{}')) AS member
        QUALIFY row_number() OVER (PARTITION BY account_id, member.key ORDER BY member.id DESC) = 1)
    SELECT account_id::VARCHAR AS rowkey, key AS qualifier, value ->> '$' AS value
    FROM members WHERE type IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT')
"""

_DOCUMENT_CELLS = bulk_load_cells_sql(
    "(SELECT doc_id::VARCHAR AS rowkey, * FROM documents LEFT JOIN labels USING (doc_id))",
    "('text', text), ('lang', lang), ('source', source), ('quality', quality::VARCHAR), ('toxic', toxic::VARCHAR)",
    "doc_id",
)
LOAD_LONG_DOCUMENTS = f"SELECT rowkey, qualifier, value, strlen(value) AS value_bytes FROM {_DOCUMENT_CELLS}"

_ORDER_LINE_TEXT_EXPRS = {
    "l_linestatus": "l_linestatus",
    "l_partkey": "l_partkey::VARCHAR",
    "l_returnflag": "l_returnflag",
    "l_shipdate": "l_shipdate::DATE::VARCHAR",
    "l_suppkey": "l_suppkey::VARCHAR",
}
_ORDER_LINE_CELLS = bulk_load_cells_sql(
    "(SELECT l_orderkey || '|' || l_linenumber AS rowkey, * FROM lineitem WHERE l_linenumber IS NOT NULL)",
    ", ".join(f"('{name}', {expr})" for name, expr in _ORDER_LINE_TEXT_EXPRS.items()),
    ", ".join(f"{expr} DESC NULLS LAST" for expr in _ORDER_LINE_TEXT_EXPRS.values()),
)
LOAD_ORDER_LINES = f"SELECT rowkey, qualifier, value FROM {_ORDER_LINE_CELLS}"

ENCODE_CELLS_UTF8 = f"""
    SELECT hex(rowkey) AS rowkey_hex, hex(family) AS family_hex, hex(qualifier) AS qualifier_hex,
           hex(value) AS value_hex, ts, strlen(rowkey || family || qualifier || value) AS cell_bytes
    FROM {CURRENT_CELLS}
"""

CONNECTOR_WRITE = f"""
    SELECT rowkey, phone, segment_code, cluster_code, credit_limit::VARCHAR AS credit_limit, note FROM {KEYED_UPDATES}
"""
