"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each kind of PII is matched by a regex, validated, encoded as mixed-radix digits, permuted with a
key, and decoded. A pseudonym has the same length as the original and passes the same validation.
The mapping is deterministic across documents and needs no lookup table or shuffle.
"""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    isnotnull,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from secondbite.llm import written_dates
from secondbite.llm.feistel import let, permute, make_digit
from secondbite.llm.written_dates import YEAR_PATTERN

_ALPHANUMERIC = "[A-Za-z0-9]"
# Match standalone values only, not parts of a word, a decimal fraction or a longer dotted number.
_BOUNDARY_TEMPLATE = r"(?<![A-Za-z0-9])(?<![0-9]\.)(?:{})(?![A-Za-z0-9]|\.[0-9])"
# Every PII pattern requires one of these, so texts without them skip the full regex search.
_PREFILTER_PATTERN = "[0-9@=:]|A[KS]IA"

_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
# Dates stay within the 17 * 4297 days from 1900 to 2099.
_MIN_DATE = "1900-01-01"
_DAY_RADICES = (17, 4297)

_SECRET_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["'])"""
)


class PiiKind(NamedTuple):
    """The regex, encoder (``places``), decoder (``render``) and validator for one kind of PII."""

    pattern: str
    places: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull


def pseudonymize(docs: DataFrame, secret: str, restore: bool = False) -> DataFrame:
    """Pseudonymize the PII in ``text``, leaving all other columns and characters unchanged.

    See ``PII_KINDS`` for what is replaced. Matches that fail validation are left as is. Lengths are
    preserved, and ``restore`` with the same secret recovers the originals. The key derived from
    ``secret`` is part of the query plan, so treat plans and event logs as confidential.

    2020-05-03, 03.05.2020 and 05/03/2020 are the same date and map to the same replacement date.
    Dates in other formats map consistently when they are written the same way.

    Null and empty texts are unchanged, and long texts are not truncated. Rows are processed
    independently, so duplicate rows stay identical and empty input gives an empty result.
    """
    return docs.withColumn(
        "text", pseudonymize_text(col("text"), secret, restore)["text"]
    )


def pseudonymize_text(text: Column, secret: str, restore: bool = False) -> Column:
    """Return a struct of the new ``text`` and the ``kinds`` of the replaced values, in order."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    combined_pattern = "|".join(f"(?:{kind.pattern})" for kind in PII_KINDS.values())

    def replace_match(value: Column) -> Column:
        def replace_for_kind(kind_name: Column) -> Column:
            digits = _dispatch_by_kind(kind_name, lambda kind: kind.places(value))
            tweaked_key = concat(lit(key), kind_name)
            permuted = let(
                digits, lambda bound_digits: permute(bound_digits, tweaked_key, restore)
            )
            replacement = let(
                permuted,
                lambda codes: _dispatch_by_kind(
                    kind_name, lambda kind: kind.render(value, codes)
                ),
            )
            replacement = when(kind_name.isNull(), value).otherwise(replacement)
            return struct(kind_name.alias("kind"), replacement.alias("new"))

        return let(_detect_kind(value), replace_for_kind)

    def rebuild_text(replacements: Column) -> Column:
        interleaved = _interleave(split(text, combined_pattern), replacements["new"])
        new_text = when(size(replacements) > 0, interleaved).otherwise(text)
        return struct(
            new_text.alias("text"), array_compact(replacements["kind"]).alias("kinds")
        )

    matches = regexp_extract_all(text, lit(combined_pattern), 0)
    values = when(text.rlike(_PREFILTER_PATTERN), matches).otherwise(
        array().cast("array<string>")
    )
    return let(transform(values, replace_match), rebuild_text)


def _detect_kind(value: Column) -> Column:
    """Return the name of the first kind whose pattern and validator accept the value, or null."""
    return coalesce(
        *[
            when(value.rlike(f"^(?:{kind.pattern})$"), when(kind.is_valid(value), name))
            for name, kind in PII_KINDS.items()
        ]
    )


def _dispatch_by_kind(
    kind_name: Column, handler: Callable[[PiiKind], Column]
) -> Column:
    return coalesce(
        *[when(kind_name == name, handler(kind)) for name, kind in PII_KINDS.items()]
    )


def _interleave(segments: Column, values: Column) -> Column:
    """Concatenate the segments of a split text, inserting the values between them."""
    return concat_ws(
        "",
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
    )


def _extract_characters(text: Column, pattern: str = _ALPHANUMERIC) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _encode_characters(text: Column) -> Column:
    """Encode each character within its class (digit, uppercase or lowercase); skip separators."""

    def encode_ascii(code: Column) -> Column:
        letter = make_digit(
            code, when(code >= ord("a"), ord("a")).otherwise(ord("A")), 26
        )
        return when(code >= ord("A"), letter).otherwise(make_digit(code, ord("0"), 10))

    return transform(
        _extract_characters(text), lambda character: encode_ascii(F.ascii(character))
    )


def _decode_characters(text: Column, codes: Column) -> Column:
    return _interleave(
        split(text, _ALPHANUMERIC), transform(codes, lambda code: char(code))
    )


def _make_partial_codec(
    parts: str,
    encode: Callable[[Column], Column] = _encode_characters,
    finish: Callable[[Column], Column] | None = None,
) -> tuple[Callable, Callable]:
    """Return an encoder and decoder for the second of the three capture groups in ``parts``.

    ``finish``, if given, recomputes the check digits after decoding.
    """

    def extract_group(value: Column, number: int) -> Column:
        return regexp_extract(value, f"^{parts}$", number)

    def decode(value: Column, codes: Column) -> Column:
        decoded = concat(
            extract_group(value, 1),
            _decode_characters(extract_group(value, 2), codes),
            extract_group(value, 3),
        )
        return let(decoded, finish) if finish else decoded

    return lambda value: encode(extract_group(value, 2)), decode


def _numbers(value: Column, pattern: str = "[0-9]+") -> Column:
    return _extract_characters(value, pattern).cast("array<int>")


def _luhn_remainder(card: Column) -> Column:
    def weight_digit(digit: Column, index_from_end: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index_from_end % 2 == 1, doubled).otherwise(digit)

    terms = transform(reverse(_numbers(card, "[0-9]")), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _with_luhn_digit(card: Column) -> Column:
    check_digit = pmod(right(card, lit(1)).cast("int") - _luhn_remainder(card), lit(10))
    return overlay(card, check_digit.cast("string"), length(card))


def _iban_mod97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(_extract_characters(rotated), lit(0), update_remainder)


def _with_iban_check_digits(iban: Column) -> Column:
    check_digits = 98 - _iban_mod97(overlay(iban, lit("00"), 3))
    return overlay(iban, lpad(check_digits.cast("string"), 2, "0"), 3)


def _encode_nanp_number(number: Column) -> Column:
    """Encode a phone number so that a valid area code and exchange still start with 2 to 9."""

    def encode_digit(digit: Column, index: Column) -> Column:
        code = F.ascii(digit)
        leading_digit = when(digit >= "2", make_digit(code, ord("2"), 8)).otherwise(
            make_digit(code, ord("0"), 2)
        )
        return when(index.isin(0, 3), leading_digit).otherwise(
            make_digit(code, ord("0"), 10)
        )

    return transform(_extract_characters(number), encode_digit)


def _encode_ssn(ssn: Column) -> Column:
    """Encode an SSN's three parts. Areas range from 1 to 899 excluding 666, and no part is zero."""
    area, group, serial = (_numbers(ssn)[index] for index in range(3))
    contiguous_area = area - (area > 666).cast("int")
    return array(
        make_digit(contiguous_area, 1, 898),
        make_digit(group, 1, 99),
        make_digit(serial, 1, 9999),
    )


def _decode_ssn(_: Column, parts: Column) -> Column:
    area = parts[0] + (parts[0] >= 666).cast("int")
    return format_string("%03d-%02d-%04d", area, parts[1], parts[2])


def _encode_octets(address: Column) -> Column:
    """Encode an IPv4 address so that each octet keeps its number of digits."""

    def encode_octet(octet: Column) -> Column:
        multi_digit = when(octet < 100, make_digit(octet, 10, 90)).otherwise(
            make_digit(octet, 100, 156)
        )
        return when(octet < 10, make_digit(octet, 0, 10)).otherwise(multi_digit)

    return transform(_numbers(address), encode_octet)


def _dispatch_by_date_format(date: Column, handler: Callable[[str], Column]) -> Column:
    formats = _DATE_FORMATS.items()
    return coalesce(*[when(date.contains(sep), handler(fmt)) for sep, fmt in formats])


def _parse_day_offset(date: Column) -> Column:
    """Return the number of days since ``_MIN_DATE``, or null for an invalid date."""

    def to_iso(fmt: str) -> Column:
        fields = [
            substring(date, fmt.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
        ]
        return concat_ws("-", *fields)

    return datediff(
        _dispatch_by_date_format(date, to_iso).try_cast("date"), lit(_MIN_DATE)
    )


def _encode_date(date: Column) -> Column:
    high_radix, low_radix = _DAY_RADICES
    return let(
        _parse_day_offset(date),
        lambda day: array(
            make_digit(floor(day / low_radix), 0, high_radix),
            make_digit(day % low_radix, 0, low_radix),
        ),
    )


def _decode_date(date: Column, parts: Column) -> Column:
    iso_date = date_add(lit(_MIN_DATE), parts[0] * _DAY_RADICES[1] + parts[1]).cast(
        "string"
    )

    def format_date(fmt: str) -> Column:
        template = fmt.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        return regexp_replace(iso_date, "(.+)-(.+)-(.+)", template)

    return _dispatch_by_date_format(date, format_date)


_OCTET_PATTERN = "(?:0|[1-9][0-9]{0,2})"

# Order matters: the first pattern to match at a position takes precedence. Non-identifying parts
# are preserved: top-level domains, country codes, a card's first digit, and a secret's key name.
PII_KINDS = {
    "email": PiiKind(
        r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        *_make_partial_codec(r"()(.*)(\.[A-Za-z]+)"),
    ),
    "access_key": PiiKind(
        _BOUNDARY_TEMPLATE.format("A[KS]IA[A-Z0-9]{16}"),
        *_make_partial_codec("(.{4})(.*)()"),
    ),
    "secret": PiiKind(
        rf"(?<![A-Za-z]){_SECRET_PREFIX_PATTERN}[\w+/-]{{8,}}",
        *_make_partial_codec(f"({_SECRET_PREFIX_PATTERN})(.*)()"),
    ),
    "iban": PiiKind(
        _BOUNDARY_TEMPLATE.format(
            "[A-Z]{2}(?!00|01|99)[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
        ),
        *_make_partial_codec("(.{4})(.*)()", finish=_with_iban_check_digits),
        lambda iban: _iban_mod97(iban) == 1,
    ),
    "card": PiiKind(
        _BOUNDARY_TEMPLATE.format(
            "[0-9]{4}(?:[0-9]{12}|(?:[ -][0-9]{4}){3})"
            "|[3-6][0-9]{3}(?:[0-9]{9,15}|[ -][0-9]{6}[ -][0-9]{4,5})"
        ),
        *_make_partial_codec("(.)(.*)(.)", finish=_with_luhn_digit),
        lambda card: _luhn_remainder(card) == 0,
    ),
    "ssn": PiiKind(
        _BOUNDARY_TEMPLATE.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _encode_ssn,
        _decode_ssn,
        lambda ssn: ~ssn.rlike("^(000|666|9)|-00-|-0000"),
    ),
    "ip_address": PiiKind(
        _BOUNDARY_TEMPLATE.format(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        _encode_octets,
        lambda _, octets: array_join(octets.cast("array<string>"), "."),
        lambda address: array_max(_numbers(address)) <= 255,
    ),
    "date": PiiKind(
        rf"(?<![A-Za-z0-9])(?:{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
        rf"|[0-9]{{2}}(?:\.[0-9]{{2}}\.|/[0-9]{{2}}/){YEAR_PATTERN})(?![0-9])",
        _encode_date,
        _decode_date,
        lambda date: _parse_day_offset(date).isNotNull(),
    ),
    "written_date": PiiKind(
        _BOUNDARY_TEMPLATE.format(written_dates.DATE_PATTERN),
        written_dates.places,
        written_dates.render,
        written_dates.is_valid,
    ),
    "north_american_phone": PiiKind(
        _BOUNDARY_TEMPLATE.format(
            r"(?:\+1[ .-]?|1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|\+1 ?[0-9]{10}"
        ),
        *_make_partial_codec(r"(\+1|1[ .-]|)(.*)()", _encode_nanp_number),
    ),
    "international_phone": PiiKind(
        _BOUNDARY_TEMPLATE.format(r"\+[2-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]"),
        *_make_partial_codec(r"(\+[0-9]{1,3}(?![0-9])|\+[0-9]{2})(.*)()"),
    ),
}
