"""Column expressions for strict parsing of CSV fields and values.

Spark's CSV reader repairs malformed quotes and accepts many number formats. Audited input files
need strict validation instead, so each function here returns null for anything that does not
exactly match the agreed format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# RFC 4180. Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Accepted value formats.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = r"[0-9]+(?:\.0)?"
_AMOUNT_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

_MAX_INT = 2**31 - 1


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_record(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.rlike('["\r\n]'), split(line, ",")).when(
        _is_full_match(line, _RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    inner_text = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), lit(None))
        .when(field.startswith('"'), replace(inner_text, lit('""'), lit('"')))
        .otherwise(field)
    )


def parse_strict_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_strict_int(text: Column, lowest: int, highest: int = _MAX_INT) -> Column:
    """Parse an integer in ``[lowest, highest]``, written as digits with an optional ``.0``."""
    number = substring_index(text, ".", 1).try_cast("int")
    return when(
        _is_full_match(text, _INTEGER_PATTERN) & number.between(lowest, highest), number
    )


def parse_strict_amount(text: Column) -> Column:
    """Parse a decimal number with no exponent, plus sign or thousands separators."""
    return when(_is_full_match(text, _AMOUNT_PATTERN), text.try_cast("double"))


def parse_strict_flag(text: Column) -> Column:
    """Parse a flag that is exactly ``0`` or ``1``."""
    return when(text.isin("0", "1"), text.try_cast("int"))
