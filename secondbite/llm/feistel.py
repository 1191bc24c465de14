"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark expressions.

Uses the generalised Feistel network of Black and Rogaway, "Ciphers with Arbitrary Finite Domains"
(2002). The digits of a value are split into two halves. Each round adds a keyed hash of one half
to the other, with each digit taken modulo its radix. Every round is therefore invertible, digits
stay in range, and distinct inputs never collide.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
    zip_with,
)

ROUNDS = 10


def make_digit(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a digit struct whose ``value`` must stay in the range ``[low, low + size)``."""
    fields = {"value": value, "low": lit(low), "size": lit(size)}
    return F.struct(*[field.cast("int").alias(name) for name, field in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def permute(digit_structs: Column, key: Column, inverse: bool = False) -> Column:
    """Return the permuted value of each digit in an array. ``inverse`` undoes the permutation."""
    radices = array_join(digit_structs["size"].cast("array<string>"), ",")
    midpoint = floor(F.size(digit_structs) / 2)

    def apply_round(digits: Column, round_index: Column) -> Column:
        def in_active_half(index: Column) -> Column:
            return (index < midpoint) == (round_index % 2 == 0)

        def shift_digits(digest: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                keystream = sha2(concat(digest, index.cast("string")), 256)
                shift = conv(substring(keystream, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    digit - shift if inverse else digit + shift,
                    digit_structs[index]["size"],
                )
                return when(in_active_half(index), shifted.cast("int")).otherwise(digit)

            return transform(digits, shift_digit)

        fixed_half = F.filter(digits, lambda _, index: ~in_active_half(index)).cast(
            "array<string>"
        )
        return let(
            sha2(
                concat_ws("|", key, radices, round_index.cast("string"), fixed_half),
                256,
            ),
            shift_digits,
        )

    rounds = lit([*range(ROUNDS)][:: -1 if inverse else 1])
    digits = transform(digit_structs, lambda struct: struct["value"] - struct["low"])
    permuted = aggregate(rounds, digits, apply_round)
    return zip_with(
        permuted, digit_structs, lambda digit, struct: digit + struct["low"]
    )
