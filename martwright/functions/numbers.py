"""Parsing of numbers from free text: prices, quantities, day counts, phone numbers and discounts.

Every parser returns null for unparseable input, including numbers that overflow the result type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.text import extract_first_match

# Symbols that identify a monetary value.
CURRENCY_SYMBOLS = "$€₱¥£"

# Accepted percent suffixes for a discount.
PERCENT_UNIT_PATTERN = "(?:%|pct|percent)"

_UNSIGNED_PATTERN = r"[0-9]+\.?[0-9]*"
_SIGNED_INTEGER_PART_PATTERN = r"(?U)\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?[0-9]*+\s*+\z"
_SIGNED_DECIMAL_PATTERN = rf"(?U)\A\s*+([+-]?(?>{_UNSIGNED_PATTERN}|\.[0-9]+))\s*+\z"


def parse_double(digits: Column | str) -> Column:
    """Parse a string of digits with an optional decimal point as a double."""
    number = (F.col(digits) if isinstance(digits, str) else digits).try_cast("double")
    return F.nullif(number, F.lit(float("inf")))


def has_currency(text: Column | str) -> Column:
    """Return whether the text contains a currency symbol."""
    return F.rlike(text, F.lit(f"[{CURRENCY_SYMBOLS}]"))


def currency_of(text: Column | str) -> Column:
    """Extract the first currency symbol from the text, or null if there is none."""
    return extract_first_match(text, f"[{CURRENCY_SYMBOLS}]")


def extract_price_digits(text: Column | str) -> Column:
    """Remove every character except digits and decimal points."""
    return F.regexp_replace(text, "[^0-9.]+", "")


def extract_quantity_digits(text: Column | str) -> Column:
    """Extract the first sequence of digits, including any fractional part."""
    return F.regexp_extract(text, _UNSIGNED_PATTERN, 0)


def parse_price(text: Column | str) -> Column:
    """Parse a price from the text's digits and decimal points: ``$1,234.50`` becomes 1234.5.

    Signs are dropped, decimal commas are not supported and currencies are not converted.
    """
    return parse_double(extract_price_digits(text))


def parse_quantity(text: Column | str) -> Column:
    """Parse the first unsigned number in the text: ``x2.5kg`` becomes 2.5 and ``1,200`` becomes 1."""
    return parse_double(extract_quantity_digits(text))


def parse_arrival_days(text: Column | str) -> Column:
    """Parse whole days from an arrival estimate such as ``3 days`` or ``2.5days``; no other unit is supported."""
    without_unit = F.replace(text, F.lit("days"), F.lit(""))
    integer_part = F.regexp_replace(
        without_unit, _SIGNED_INTEGER_PART_PATTERN, r"$1\0$2"
    )
    return F.when(
        without_unit.rlike(_SIGNED_INTEGER_PART_PATTERN),
        integer_part.try_cast("bigint"),
    )


def parse_phone(text: Column | str) -> Column:
    """Parse the digits of a phone number as a bigint; leading zeros are dropped."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("bigint")


def parse_discount(text: Column | str) -> Column:
    """Parse a percentage such as ``5%``, ``10PCT`` or ``20 percent`` as a fractional rate."""
    without_unit = F.regexp_replace(text, f"(?i){PERCENT_UNIT_PATTERN}", "")
    return (
        parse_double(F.regexp_extract(without_unit, _SIGNED_DECIMAL_PATTERN, 1)) / 100
    )


def format_plain_number(number: Column) -> Column:
    """Format a double of any size in plain notation: ``3`` and ``0.00005`` rather than ``3.0`` and ``5.0E-5``."""
    abs_text = F.abs(number).cast("string")
    digits = F.replace(F.substring_index(abs_text, "E", 1), F.lit("."))
    exponent = F.substring_index(abs_text, "E", -1).try_cast("int")
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent), digits, F.repeat(F.lit("0"), exponent)
    )
    expanded = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    trimmed = F.regexp_replace(
        F.when(abs_text.contains("E"), expanded).otherwise(abs_text), r"\.?0*\z", ""
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), trimmed)
