"""Decompose free-form dates into mixed-radix digits for pseudonymization by a keyed permutation.

These dates use month names, omit leading zeros, or have a field order that can only be inferred
from a day above 12. A pseudonym is drawn from the dates with the same format: the same field
widths, the same month name language and the same day range (up to 12, or above). It is therefore a
valid date of the same length that parses the same way. Leap days map only to leap days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    format_string,
    initcap,
    last_day,
    length,
    lit,
    lower,
    make_date,
    map_from_arrays,
    map_values,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    transform_values,
    upper,
    when,
    zip_with,
)

from secondbite.llm.feistel import let, make_digit

# Month names in abbreviated English, English, German, French and Spanish. A name that appears in
# several lists resolves to the first.
_MONTH_NAMES = (
    "jan feb mar apr may jun jul aug sep oct nov dec "
    "january february march april may june july august september october november december "
    "januar februar märz april mai juni juli august september oktober november dezember "
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
)

YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_FIRST_YEAR, _YEARS = 1900, 200
# This year range contains 7 * 7 leap days.
_FIRST_LEAP_YEAR, _LEAP_RADIX = 1904, 7

_NUMBER_PATTERN = "[0-9]{1,2}"
_ORDINAL_PATTERN = "(?:st|nd|rd|th)"
_MONTH_NAME_PATTERN = rf"(?iu:{_MONTH_NAMES.replace(' ', '|')})\.?"
_FIELD_PATTERN = rf"[0-9]+{_ORDINAL_PATTERN}?|\p{{L}}{{3,}}"
_FORMAT_PATTERNS = [
    rf"{_NUMBER_PATTERN}(?:/{_NUMBER_PATTERN}/|-{_NUMBER_PATTERN}-|\.{_NUMBER_PATTERN}\.|-{_MONTH_NAME_PATTERN}-|/{_MONTH_NAME_PATTERN}/){YEAR_PATTERN}",
    rf"{YEAR_PATTERN}(?:/{_NUMBER_PATTERN}/|-{_NUMBER_PATTERN}-|\.{_NUMBER_PATTERN}\.){_NUMBER_PATTERN}",
    rf"{_NUMBER_PATTERN}(?:{_ORDINAL_PATTERN}|\.)? (?:of |de )?{_MONTH_NAME_PATTERN},? (?:de )?{YEAR_PATTERN}",
    # The lookahead avoids comparing ordinary words against every month name.
    rf"(?=\p{{L}}{{3,10}}+\.? [0-9]){_MONTH_NAME_PATTERN} {_NUMBER_PATTERN}{_ORDINAL_PATTERN}?,? {YEAR_PATTERN}",
]
# The negative lookahead avoids matching the first group of a card number as a year.
DATE_PATTERN = (
    f"(?:{'|'.join(_FORMAT_PATTERNS)})(?!(?:[ -][0-9]{{4}}){{3}}(?![ -]?[0-9]))"
)


def is_valid(date: Column) -> Column:
    """Check that a ``DATE_PATTERN`` match is a real date with standard casing and ordinal suffix."""

    def validate_fields(fields: Column) -> Column:
        components = [
            _parse_number(fields["year"]),
            _parse_month(fields),
            _parse_number(fields["day"]),
        ]
        parsed = concat_ws("-", *components).try_cast("date")
        return let(
            parsed,
            lambda parsed: when(
                parsed.isNotNull(), _format_date_like(date, fields, parsed) == date
            ),
        )

    return let(_parse_date_fields(date), validate_fields)


def places(date: Column) -> Column:
    """Encode a valid date as two digits: its year and its index among days with the same format.

    A leap day is encoded as the two base-7 digits of its leap year index instead.
    """

    def encode_fields(fields: Column) -> Column:
        year = _parse_number(fields["year"])

        def encode_regular_day(candidates: Column) -> Column:
            base_year_date = make_date(
                lit(_FIRST_YEAR), _parse_month(fields), _parse_number(fields["day"])
            )
            day_digit = make_digit(
                array_position(candidates, base_year_date), 1, size(candidates)
            )
            return array(make_digit(year, _FIRST_YEAR, _YEARS), day_digit)

        leap_index = (year - _FIRST_LEAP_YEAR) / 4
        digits = [floor(leap_index / _LEAP_RADIX), leap_index % _LEAP_RADIX]
        leap_digits = array(*[make_digit(digit, 0, _LEAP_RADIX) for digit in digits])
        return when(_is_leap_day(fields), leap_digits).otherwise(
            let(_get_same_format_days(fields), encode_regular_day)
        )

    return let(_parse_date_fields(date), encode_fields)


def render(date: Column, parts: Column) -> Column:
    """Decode ``parts``, new values for the digits from ``places``, and format them like ``date``."""

    def render_fields(fields: Column) -> Column:
        leap_year = _FIRST_LEAP_YEAR + 4 * (parts[0] * _LEAP_RADIX + parts[1])
        leap_day = when(_is_leap_day(fields), make_date(leap_year, lit(2), lit(29)))
        base_year_date = element_at(_get_same_format_days(fields), parts[1])
        new_date = leap_day.otherwise(
            add_months(base_year_date, 12 * (parts[0] - _FIRST_YEAR))
        )
        return let(new_date, lambda new_date: _format_date_like(date, fields, new_date))

    return let(_parse_date_fields(date), render_fields)


def _parse_date_fields(date: Column) -> Column:
    """Parse a date into a map of ``year``, ``month`` and ``day`` strings, in their original order."""

    def to_field_map(tokens: Column) -> Column:
        first_number = _parse_number(tokens[0])
        field_order = (
            when(first_number >= _FIRST_YEAR, "year month day")
            .when(
                (first_number > 12) | _parse_number(tokens[1]).isNull(),
                "day month year",
            )
            .otherwise("month day year")
        )
        return map_from_arrays(split(field_order, " "), tokens)

    return let(regexp_extract_all(date, lit(_FIELD_PATTERN), 0), to_field_map)


def _extract_digits(field: Column) -> Column:
    return regexp_extract(field, "[0-9]+", 0)


def _parse_number(field: Column) -> Column:
    return _extract_digits(field).try_cast("int")


def _month_names_array() -> Column:
    return split(lit(_MONTH_NAMES), " ")


def _month_name_index(month: Column) -> Column:
    """Return the zero-based index of ``month`` among all month names, or -1 if it is numeric."""
    return (array_position(_month_names_array(), lower(month)) - 1).cast("int")


def _month_language_index(month: Column) -> Column:
    return floor(_month_name_index(month) / 12).cast("int")


def _parse_month(fields: Column) -> Column:
    return coalesce(
        _parse_number(fields["month"]), _month_name_index(fields["month"]) % 12 + 1
    )


def _is_leap_day(fields: Column) -> Column:
    return (_parse_month(fields) == 2) & (_parse_number(fields["day"]) == 29)


def _get_same_format_days(fields: Column) -> Column:
    """Return the dates in ``_FIRST_YEAR``, a non-leap year, that share the format of ``fields``."""
    original_month = fields["month"]
    is_day_above_12 = _parse_number(fields["day"]) > 12

    def has_same_format(month: Column) -> Column:
        return let(
            _format_month(original_month, month),
            lambda text: (length(text) == length(original_month))
            & (_month_language_index(text) == _month_language_index(original_month)),
        )

    def get_candidate_days(month: Column) -> Column:
        def build_date(day: Column) -> Column:
            return make_date(lit(_FIRST_YEAR), month, day)

        early_days = sequence(
            lit(1), when(length(_extract_digits(fields["day"])) == 1, 9).otherwise(12)
        )
        late_days = sequence(lit(13), F.day(last_day(build_date(lit(1)))))
        return transform(
            when(is_day_above_12, late_days).otherwise(early_days), build_date
        )

    return flatten(
        transform(
            F.filter(sequence(lit(1), lit(12)), has_same_format), get_candidate_days
        )
    )


def _format_date_like(date: Column, fields: Column, new_date: Column) -> Column:
    """Format ``new_date`` using ``date`` and its parsed ``fields`` as the template."""

    def format_field(field_name: Column, template: Column) -> Column:
        return (
            when(field_name == "year", F.year(new_date).cast("string"))
            .when(field_name == "month", _format_month(template, F.month(new_date)))
            .otherwise(_format_day(template, F.day(new_date)))
        )

    tokens = map_values(transform_values(fields, format_field))
    segments = zip_with(
        split(date, _FIELD_PATTERN),
        tokens,
        lambda separator, token: concat(separator, token),
    )
    return concat_ws("", segments)


def _pad_like(template: Column, number: Column) -> Column:
    padded = when(length(_extract_digits(template)) == 2, format_string("%02d", number))
    return padded.otherwise(number.cast("string"))


def _format_month(template: Column, month: Column) -> Column:
    def match_case(name: Column) -> Column:
        cased = when(template == lower(template), name).when(
            template == upper(template), upper(name)
        )
        return cased.otherwise(initcap(name))

    month_name = let(
        element_at(_month_names_array(), 12 * _month_language_index(template) + month),
        match_case,
    )
    return when(_parse_number(template).isNull(), month_name).otherwise(
        _pad_like(template, month)
    )


def _format_day(template: Column, day: Column) -> Column:
    suffix = when(day.isin(1, 21, 31), "st").when(day.isin(2, 22), "nd")
    suffix = suffix.when(day.isin(3, 23), "rd").otherwise("th")
    return concat_ws(
        "", _pad_like(template, day), when(template.rlike(_ORDINAL_PATTERN), suffix)
    )
