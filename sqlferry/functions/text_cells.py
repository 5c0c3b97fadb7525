"""Strict parsing of strings into typed values. Invalid or out-of-range input becomes null.

A plain cast is too permissive for ingestion: it reads ``2024`` as a date, ``1d`` as a double and ``yes`` as true.
These functions validate the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sqlferry.functions.times import from_epoch_seconds

# Accepted boolean literals.
TRUE_VALUES = ("true", "True", "1")
FALSE_VALUES = ("false", "False", "0")

# Accepted number, date and time formats.
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"

# Epoch seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800

# A timestamp exactly halfway between two microseconds has at most 12 integer digits and 7 fractional digits.
_ROUNDING_TIE_DIGITS = 19


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_number(text: Column) -> Column:
    """Return whether the string is a number in ASCII digits, with an optional sign, decimal point and exponent."""
    return is_full_match(text, _NUMBER_PATTERN)


def is_time(text: Column) -> Column:
    """Return whether the string is a valid ``HH:MM:SS`` time with up to six fractional digits."""
    return is_full_match(text, _TIME_PATTERN)


def to_boolean(text: Column) -> Column:
    """Return true for strings in ``TRUE_VALUES`` and false for everything else, including null."""
    return F.coalesce(text.isin(*TRUE_VALUES), F.lit(False))


def to_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer."""
    return F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def to_float(text: Column) -> Column:
    """Parse a string as the nearest double, returning null if it is not finite."""
    number = text.try_cast("double")
    return F.when(is_number(text) & (F.abs(number) < float("inf")), number)


def _guard_extreme_exponent(text: Column) -> Column:
    """Replace tiny numbers with zero and huge ones with null, so a decimal cast cannot expand to a billion digits."""
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        is_number(text), F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
    )


def to_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a string as a decimal, rounding half away from zero to the type's scale."""
    return _guard_extreme_exponent(text).try_cast(decimal_type)


def to_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def to_datetime(text: Column) -> Column:
    """Parse a date and time, separated by ``T`` or a space, as ``timestamp_ntz``."""
    return F.when(
        is_full_match(text, f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def epoch_to_datetime(text: Column) -> Column:
    """Parse epoch seconds as a UTC ``timestamp_ntz`` in the years 1 to 9999, rounding half to even to microseconds.

    Values with few enough digits to be a rounding tie fit exactly in a wide decimal and are rounded with ``bround``.
    Longer values cannot be ties, so the cast's own rounding is correct. Both paths avoid double rounding.
    """
    number = _guard_extreme_exponent(text)
    mantissa_digits = F.regexp_replace(text, "[eE].*|[^0-9]", "")
    may_be_tie = F.length(F.btrim(mantissa_digits, F.lit("0"))) <= _ROUNDING_TIE_DIGITS
    seconds = F.when(
        may_be_tie, F.bround(number.try_cast("decimal(38,25)"), 6)
    ).otherwise(number.try_cast("decimal(19,6)"))
    return F.when(
        (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _MAX_EPOCH_SECONDS_EXCLUSIVE),
        from_epoch_seconds(seconds),
    )
