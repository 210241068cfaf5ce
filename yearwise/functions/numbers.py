"""Numeric parsing and formatting. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    format_number,
    get,
    nullifzero,
    when,
)

from yearwise.functions.text import extract_trimmed_match

# A cast alone would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal floats.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"


def null_if_infinite(number: Column) -> Column:
    """Replace infinite values with null. Unlike ``when``, this evaluates the input only once."""
    return get(array_remove(array_remove(array(number), math.inf), -math.inf), 0)


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign, fraction, exponent and surrounding whitespace."""
    return null_if_infinite(
        extract_trimmed_match(text, NUMBER_PATTERN).try_cast("double")
    )


def parse_integer(text: Column | str, integer_type: str = "int") -> Column:
    """Parse an integer that fits ``integer_type``, with optional sign and surrounding whitespace."""
    return extract_trimmed_match(text, INTEGER_PATTERN).try_cast(integer_type)


def truncate_to_long(number: Column) -> Column:
    """Truncate a number to ``bigint``, returning null on overflow."""
    return number.try_cast("bigint")


def coalesce_nonzero(number: Column | str, fallback: Column | str) -> Column:
    """Replace null or zero with ``fallback``, which may itself be null or zero."""
    return coalesce(nullifzero(number), fallback)


def format_thousands(number: Column, decimals: int = 0) -> Column:
    """Format a number like ``-1,234.50``, using half-even rounding and ignoring the locale."""
    # Beyond 2**53 the formatter zero-pads a double's shortest representation, so rebuild such
    # values as exact decimals from their high and low parts.
    low = number % 2**62
    high = truncate_to_long((number - low) / 2**62).cast("decimal(19)")
    exact_decimal = when(
        ~number.between(-(2**53), 2**53), high * 2**62 + truncate_to_long(low)
    )
    return coalesce(
        format_number(exact_decimal, decimals), format_number(number, decimals)
    )
