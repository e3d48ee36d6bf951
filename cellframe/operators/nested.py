"""Flatten nested and JSON values into separate qualifiers, so each field can be read and updated independently.

Both operators expect one source row per key and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from cellframe.functions.quoting import quoted, text_literal
from cellframe.functions.text import as_text, as_text_sql
from cellframe.model import CELL_COLUMNS

# Matches a JSON string, or an integer in value position.
_STRING_OR_INTEGER = (
    r'"((?:[^"\\]++|\\.)*+)"|(?<![\w.+-])(-?(?:0|[1-9][0-9]*+))(?![\w.]|\s*:)'
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def nested_cells(
    source: DataFrame, key: str, columns: Sequence[str], family: str, ts: int
) -> DataFrame:
    """Flatten the columns into one cell per non-null leaf, named by its path: ``address.city``, ``services.0``."""
    leaves = (
        _flatten_leaves_sql(
            quoted(name), text_literal(name), source.schema[name].dataType, 0
        )
        for name in columns
    )
    flattened = source.select(
        _rowkey_column(source, key), F.expr(f"inline(concat({', '.join(leaves)}))")
    )
    return _add_family_and_ts(flattened, family, ts)


def _flatten_leaves_sql(value: str, path: str, data_type: DataType, depth: int) -> str:
    """Build SQL that flattens a value into an array of ``(qualifier, value)``; ``path`` is SQL for its qualifier."""
    item, index = f"item{depth}", f"index{depth}"

    def child_sql(child: str, name: str, child_type: DataType) -> str:
        return _flatten_leaves_sql(
            child, f"concat({path}, '.', {name})", child_type, depth + 1
        )

    match data_type:
        case StructType(fields=fields):
            children = (
                child_sql(f"{value}.{quoted(f.name)}", text_literal(f.name), f.dataType)
                for f in fields
            )
            return f"concat({', '.join(children)})"
        case ArrayType(elementType=element_type):
            arrays = f"transform({value}, ({item}, {index}) -> {child_sql(item, f'STRING({index})', element_type)})"
        case MapType(keyType=key_type, valueType=value_type):
            entry = child_sql(
                f"{item}.value", as_text_sql(f"{item}.key", key_type), value_type
            )
            arrays = f"transform(map_entries({value}), {item} -> {entry})"
        case _:
            return f"array(named_struct('qualifier', {path}, 'value', {as_text_sql(value, data_type)}))"
    return f"coalesce(flatten({arrays}), array())"


def json_cells(
    source: DataFrame, key: str, column: str, family: str, ts: int
) -> DataFrame:
    """Parse a JSON object column into one cell per string, boolean or integer member, named after the member.

    For duplicate member names, the last is kept. Input that is not a single well-formed object yields no cells.

    Spark's JSON parser converts every value to a string, making 1.5 and "1.5" indistinguishable, and ignores
    trailing content. To work around this, strings and integers are first rewritten as strings prefixed with ``#``,
    and an untagged sentinel object is appended. It parses as the second of two elements only if the input is valid.
    """
    tagged = F.regexp_replace(quoted(column), _STRING_OR_INTEGER, '"#$1$2"')
    wrapped = F.concat(F.lit("["), tagged, F.lit(', {"end": ""}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    deduplicated_members = """IF(size(array_distinct(names)) = size(names), members,
        filter(members, (member, i) -> NOT array_contains(slice(names, i + 2, size(names)), member.key)))"""
    scalar = """CASE WHEN startswith(value, '#') THEN substring(value, 2)
                     WHEN value IN ('true', 'false') THEN value END"""
    values = (
        source.select(_rowkey_column(source, key), parsed.alias("parsed"))
        .selectExpr(
            "rowkey",
            "IF(size(parsed) = 2 AND get(parsed, 1)['end'] = '', parsed[0], NULL) AS object",
        )
        .selectExpr(
            "rowkey", "map_entries(object) AS members", "map_keys(object) AS names"
        )
        .selectExpr("rowkey", f"inline({deduplicated_members})")
        .selectExpr("rowkey", "substring(key, 2) AS qualifier", f"{scalar} AS value")
    )
    return _add_family_and_ts(values, family, ts)


def _rowkey_column(source: DataFrame, key: str) -> Column:
    return as_text(key, source.schema[key].dataType).alias("rowkey")


def _add_family_and_ts(values: DataFrame, family: str, ts: int) -> DataFrame:
    literal_columns = {"family": F.lit(family), "ts": F.lit(ts).cast("bigint")}
    return (
        values.filter("value IS NOT NULL")
        .withColumns(literal_columns)
        .select(*CELL_COLUMNS)
    )
