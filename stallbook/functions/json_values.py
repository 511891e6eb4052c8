"""Strict and lenient casts from parsed JSON to typed columns."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from stallbook.functions.parsing import parse_flag, parse_local_time

_DECIMAL_TEXT_PATTERN = r"\A *-?[0-9]+(?:[.,][0-9]+)? *\z"
_TEMPORAL_TYPES = ("date", "timestamp_ntz")

# JSON parsers normalize numbers (1.50 becomes 1.5). To preserve the original literal, it is rewritten
# as {"<key>": "1.50"} before parsing. Plain integers parse losslessly and are left as is. The key is randomly
# generated per process and never appears in output, so it cannot collide with a key in an input page.
_NUMBER_KEY = f"n{token_hex(10)}"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,37}+)(?![0-9.eE])"
_NEXT_NUMBER_LITERAL_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)([0-9.eE+-]++)'
)


def get_parser_schema(data_type: DataType) -> DataType:
    """Return the JSON parser schema needed to read `data_type` strictly.

    The parser only enforces types for objects and integers. Dates are read as strings and validated by format.
    Everything else is read as VARIANT, which distinguishes numbers from numeric strings.
    """
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, get_parser_schema(field.dataType))
                    for field in data_type
                ]
            )
        case IntegralType():
            return data_type
        case DateType():
            return StringType()
    return VariantType()


def build_strict_cast_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts `value`, parsed with `get_parser_schema`, to `data_type`. Type mismatches become null.

    Uses a SQL string because a record has dozens of leaf fields and each Column call is a round trip to the JVM.
    """
    match data_type:
        case StructType():
            field_exprs = (
                f"'{f.name}', {build_strict_cast_sql(f'{value}.{f.name}', f.dataType)}"
                for f in data_type
            )
            return f"named_struct({', '.join(field_exprs)})"
        case ArrayType(elementType=element):
            array_expr = f"try_cast({value} AS array<{get_parser_schema(element).simpleString()}>)"
            return f"transform({array_expr}, item -> {build_strict_cast_sql('item', element)})"
        case VariantType() | IntegralType():
            return value
        case StringType():
            return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS string), NULL)"
        case FractionalType():
            # Strings keep their quotes when serialized to JSON, so they fail the cast.
            return f"try_cast(to_json({value}) AS {data_type.simpleString()})"
        case DateType():
            return f"try_cast(regexp_extract({value}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', 0) AS date)"
    raise ValueError(f"JSON has no values of type {data_type.simpleString()}")


def variant_to_text(value: Column, data_type: str) -> Column:
    """Convert a VARIANT to the text that `lenient_cast` parses. Numeric types use JSON, which is much cheaper."""
    return (
        value.cast("string")
        if data_type in ("string", "boolean", *_TEMPORAL_TYPES)
        else to_json(value)
    )


def lenient_cast(value: Column, data_type: str, text: Column | None = None) -> Column:
    """Coerce a VARIANT to `data_type`, accepting numeric strings (decimal comma or point) and numeric booleans.

    Arrays and objects become null; strings that only look like them do not. The `variant_to_text` result is used
    several times, so callers casting many values should select it first and pass it as `text`.
    """
    text = variant_to_text(value, data_type) if text is None else text
    variant_type = schema_of_variant(value)
    if data_type == "string":
        # VARIANT renders 2.0 as 2, but its type still distinguishes the two.
        decimal_text = when(
            variant_type.endswith(",0)") & (length(text) < 19), concat(text, lit(".0"))
        )
        return when(variant_type == "STRING", text).when(
            ~variant_type.contains("<"), coalesce(decimal_text, text)
        )
    if data_type == "boolean":
        return parse_flag(text)
    if data_type in _TEMPORAL_TYPES:
        return parse_local_time(text).cast(data_type)
    # Numbers are the only JSON values that start with a minus sign or digit, so only they sort between "-" and ":".
    is_json_number = text.between("-", ":")
    unquoted = value.cast("string")
    is_number = unquoted.rlike(_DECIMAL_TEXT_PATTERN) | (variant_type != "STRING")
    number_text = when(is_json_number, text).when(
        is_number, replace(unquoted, lit(","), lit("."))
    )
    return (
        number_text.try_cast("decimal(19,0)")
        if data_type.endswith("int")
        else number_text
    ).try_cast(data_type)


def get_integer_field(record: Column, name: str) -> Column:
    """Return the named field if it is a JSON integer, otherwise null."""
    field = try_variant_get(record, f"$.{name}", "variant")
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))


def preserve_number_literals(json_text: Column) -> Column:
    """Rewrite valid JSON so that parsing preserves its original number literals."""
    return regexp_replace(
        json_text, _NEXT_NUMBER_LITERAL_PATTERN, f'$1{{"{_NUMBER_KEY}":"$2"}}'
    )


def spelled_scalar(value: Column) -> Column:
    """Return the unquoted source text of a scalar parsed after `preserve_number_literals`, or null for non-scalars."""
    scalar = when(~schema_of_variant(value).contains("<"), value.cast("string"))
    return coalesce(try_variant_get(value, f"$.{_NUMBER_KEY}", "string"), scalar)


def to_json_with_number_literals(value: Column) -> Column:
    """Serialize a value parsed after `preserve_number_literals` to JSON, restoring the original number literals."""
    return regexp_replace(to_json(value), rf'\{{"{_NUMBER_KEY}":"([^"]*)"\}}', "$1")
