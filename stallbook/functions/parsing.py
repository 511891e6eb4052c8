"""Lenient parsers for manually entered or loosely typed text. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

_DIGITS_PATTERN = r"\A *([0-9]+) *\z"
_DECIMAL_PATTERN = r"\A *(-?[0-9]+(?:[.,][0-9]+)?) *\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
_PERCENT_SIGN_PATTERN = r"[ \u00a0]*% *\z"


def parse_digits(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer made up of ASCII digits only. Surrounding spaces and leading zeros are allowed."""
    return regexp_extract(text, _DIGITS_PATTERN, 1).try_cast(data_type)


def parse_number(text: Column | str, data_type: str) -> Column:
    """Parse a number with a decimal comma or point, rounding to the given decimal or floating-point type."""
    return translate(regexp_extract(text, _DECIMAL_PATTERN, 1), ",", ".").try_cast(
        data_type
    )


def parse_percent(text: Column | str, data_type: str) -> Column:
    """Parse a percentage with an optional percent sign: `12,5%` becomes 12.5."""
    return parse_number(regexp_replace(text, _PERCENT_SIGN_PATTERN, ""), data_type)


def parse_date(text: Column) -> Column:
    """Parse a spreadsheet date: `2026-01-28`, with or without a time, or `28.01.2026`."""
    return parse_local_time(
        regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    ).cast("date")


def parse_local_time(text: Column) -> Column:
    """Parse an ISO date or timestamp as `timestamp_ntz`. Any time zone offset is dropped without conversion."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """Parse a boolean from a word or a number. Any nonzero number is true."""
    return coalesce(text.try_cast("boolean"), parse_number(text, "double") != 0)


def format_decimal_comma(amount: Column) -> Column:
    """Format an amount with a decimal comma, such as `1250,50`, to match the manually maintained spreadsheets."""
    return translate(F.round(amount, 2).cast("string"), ".", ",")
