"""Type coercion for raw strings. Unparseable values become null, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    struct,
    substring,
    when,
)

from erario.functions.binding import let
from erario.schema import AMOUNT_TYPE, DATE, INTEGER, TEXT

# Capture groups: sign, integer part, fractional part and exponent.
_NUMBER_PATTERN = r"^ *+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_PLAIN_AMOUNT_PATTERN = r"^-?\d{1,16}+(?:\.\d{1,16}+)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:\z|[T ])"

# Cap on significant digits and exponent magnitude. No target type can distinguish values beyond it.
_SIGNIFICANT_DIGITS = 24


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts ``" 12 "``, ``"12.0"`` and ``"1e3"``, but returns null for ``"12.5"``."""

    def cast_if_integral(number: Column) -> Column:
        return when(
            number["is_whole"],
            number["short"].try_cast("decimal(20,0)").try_cast(INTEGER),
        )

    direct_cast = text.try_cast(INTEGER)
    return when(direct_cast.cast(TEXT).eqNullSafe(text), direct_cast).otherwise(
        let(_normalise_number(text), cast_if_integral)
    )


def to_amount(text: Column) -> Column:
    """Parse an amount, rounding to the nearest cent with ties away from zero."""
    return (
        when(text.rlike(_PLAIN_AMOUNT_PATTERN), text)
        .otherwise(_normalise_number(text)["short"])
        .try_cast(AMOUNT_TYPE)
    )


def to_day(text: Column) -> Column:
    """Parse the date part of an ISO date or timestamp, without time zone conversion."""
    return when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10).try_cast(DATE))


def coerce(text: Column, data_type: str) -> Column:
    """Convert ``text`` to ``data_type``."""
    return (
        text
        if data_type == TEXT
        else {INTEGER: to_integer, AMOUNT_TYPE: to_amount, DATE: to_day}[data_type](
            text
        )
    )


def _normalise_number(text: Column) -> Column:
    """Parse a numeric string into an ``is_whole`` flag and a bounded ``short`` form that casts to the same value.

    Casting 1e-999999999 directly would stall a task for hours, so this only counts digits.
    """

    def normalise_parts(parts: Column) -> Column:
        sign, integer_part, fraction_part, exponent = (
            parts[index] for index in range(4)
        )
        unpadded_digits = ltrim(concat(integer_part, fraction_part), lit("0"))
        digits = rtrim(unpadded_digits, lit("0"))
        point_position = (
            length(unpadded_digits)
            - length(fraction_part)
            + coalesce(exponent.try_cast("double"), lit(0))
        )
        clamped_exponent = (
            greatest(
                least(point_position, lit(_SIGNIFICANT_DIGITS)),
                lit(-_SIGNIFICANT_DIGITS),
            )
            .cast("int")
            .cast(TEXT)
        )
        normalised = concat(
            sign,
            lit("0."),
            substring(digits, 1, _SIGNIFICANT_DIGITS),
            lit("e"),
            clamped_exponent,
        )
        return struct(
            ((digits == "") | (length(digits) <= point_position)).alias("is_whole"),
            when(digits == "", "0").otherwise(normalised).alias("short"),
        )

    def normalise_if_numeric(value: Column) -> Column:
        parts = array(
            *(regexp_extract(value, _NUMBER_PATTERN, group) for group in range(1, 5))
        )
        return when(value.rlike(_NUMBER_PATTERN), let(parts, normalise_parts))

    # `let` excludes this rare path from codegen, which keeps the generated method short enough for the JIT.
    return let(text, normalise_if_numeric)
