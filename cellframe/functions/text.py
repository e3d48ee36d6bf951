"""Column expressions that serialize typed values to strings and parse them back, since cells store only strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from cellframe.functions.quoting import quoted

# Before JDK 19, some very large and very small doubles are formatted with extra digits (2.0E23 becomes
# 1.9999999999999998E23). To find the shortest representation, round to increasing precision until the nearest
# value at that precision, or one adjacent to it, round-trips to the original double.
_DOUBLE_TO_TEXT_SQL = """
    CASE WHEN abs({x}) BETWEEN 1E16 AND 1.7976931348623157E308 OR ({x} <> 0 AND abs({x}) < 1E-3)
    THEN transform(array(format_string('%.16E', abs({x}))), _long -> aggregate(
        sequence(IF(abs({x}) < 2.3E-308, 15, 2), 0),
        CAST(NULL AS STRING),
        (_found, _cut) -> coalesce(_found, get(filter(
            transform(
                transform(array(0, -1, 1), _step -> STRING(
                    (BIGINT(replace(left(_long, 18), '.')) + BIGINT(pow(10, _cut)) DIV 2) DIV BIGINT(pow(10, _cut))
                    + _step)),
                _digits -> concat(
                    IF({x} < 0, '-', ''), left(_digits, 1), '.',
                    coalesce(nullif(trim(TRAILING '0' FROM substring(_digits, 2)), ''), '0'),
                    'E', INT(substring(_long, 20)) - 17 + _cut + length(_digits))),
            _text -> DOUBLE(_text) = {x}), 0)),
        _found -> coalesce(_found, STRING({x}))))[0]
    ELSE CAST({x} AS STRING) END
"""


def as_text(col_name: str, data_type: DataType) -> Column:
    """Serialize a column to a string, preserving nulls. The output is independent of JVM version and ANSI mode.

    Binary values are encoded as uppercase hex; arrays, maps, structs and variants as JSON.
    """
    return F.expr(as_text_sql(quoted(col_name), data_type))


def as_text_sql(sql_expr: str, data_type: DataType) -> str:
    """Return the SQL equivalent of :func:`as_text`, for embedding in a larger expression."""
    if isinstance(data_type, DoubleType):
        return _DOUBLE_TO_TEXT_SQL.format(x=sql_expr)
    if isinstance(data_type, BinaryType):
        return f"hex({sql_expr})"
    if isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
        return f"to_json({sql_expr})"
    return f"try_cast({sql_expr} AS STRING)"


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null unless it strictly matches that type's format.

    A plain cast would hide invalid values by trimming whitespace, dropping extra decimals and completing partial dates.
    """
    return F.when(
        text.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z"), text.try_cast(data_type)
    )


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegerType():
            return "[0-9]{1,9}"
        case LongType():
            return "-?[0-9]{1,19}"
        case DecimalType(precision=precision, scale=scale):
            fraction = f"(?:[.][0-9]{{1,{scale}}})?" if scale else ""
            return f"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
        case DoubleType():
            return "-?(?:[0-9]+(?:[.][0-9]+)?(?:E-?[0-9]+)?|Infinity)|NaN"
        case BooleanType():
            return "true|false"
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case TimestampNTZType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"
    raise ValueError(f"cell text cannot be read as {data_type.simpleString()}")
