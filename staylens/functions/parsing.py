"""Strict text-to-integer parsing with error messages.

A field is a valid 32-bit integer when its text, after stripping characters
U+0000 to U+0020 at both ends, is an optional sign followed by ASCII digits
and fits in 32 bits. The regular expression guards the shape (so non-ASCII
digits, decimals, hex and exponents are refused) and `try_cast` checks the
range, which keeps the whole check inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value pattern; group 1 is the signed digits without the padding.
INT_TEXT_PATTERN = r"\A[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"
# Booking numbers: unsigned ASCII digits with the same padding rule.
BOOKING_NUMBER_PATTERN = r"\A[\x00-\x20]*([0-9]+)[\x00-\x20]*\z"

# Decimal numbers: optional sign, digits with at most one point, optional exponent, same padding.
DOUBLE_TEXT_PATTERN = r"\A[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(text: Column | str) -> Column:
    """Parsed 32-bit integer, or null when the text is null or invalid."""
    digits = F.regexp_extract(_col(text), INT_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_double(text: Column | str) -> Column:
    """Parsed decimal number, or null when the text is null or invalid ('NaN', '1,5' and '0x1F' are)."""
    digits = F.regexp_extract(_col(text), DOUBLE_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("double"))


def int_field_error(text: Column | str, field: str) -> Column:
    """Validation message for one field, or null when the field is valid.

    `<field>: null` for a missing value and `<field>: invalid int '<raw>'`
    otherwise, quoting the untrimmed text.
    """
    raw = _col(text)
    return F.when(raw.isNull(), F.lit(f"{field}: null")).when(
        parse_int32(raw).isNull(),
        F.concat(F.lit(f"{field}: invalid int '"), raw, F.lit("'")),
    )


def parse_booking_number(text: Column | str) -> Column:
    """Booking number from padded text: ASCII digits within 64 bits, else null."""
    digits = F.regexp_extract(_col(text), BOOKING_NUMBER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
