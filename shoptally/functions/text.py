"""Text normalisation helpers and number formatting for reports."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, leaving non-ASCII characters such as the Kelvin sign unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exact_text(column: str) -> Column:
    """Encode a value as a non-null string for use as a null-safe join key."""
    return F.expr(f"coalesce(concat('=', {column}), '')")


def match_allowed_value(text: Column, allowed_values: Sequence[str]) -> Column:
    """Return the matching allowed value, ignoring surrounding spaces and ASCII case, or null.

    If several values match, the first in code-point order is used. Nearly all input is already in
    canonical form and skips normalisation.
    """
    canonical_by_key = {
        value.encode().lower().decode(): value
        for value in sorted(allowed_values, reverse=True)
    }
    if not canonical_by_key:
        return F.lit(None).cast("string")
    keys = list(canonical_by_key)
    canonical_values = list(canonical_by_key.values())
    lookup = F.map_from_arrays(F.lit(keys), F.lit(canonical_values))
    matched_value = F.try_element_at(lookup, ascii_lower(F.trim(text)))
    return F.when(text.isin(canonical_values), text).otherwise(matched_value)


def count_text(number: Column) -> Column:
    """Format an integer with commas as thousands separators."""
    return F.format_number(number, 0)


def format_fixed_point(number: Column, decimals: int, grouped: bool = False) -> Column:
    """Format a double with fixed decimal places, rounding its exact value half to even.

    The fractional part is formatted separately because the JVM prints only enough digits to
    identify a double, and above about 10^13 those no longer include the cents.
    """
    magnitude = F.abs(number)
    fraction = F.format_number(magnitude % 1, decimals)
    integer_part = magnitude.try_cast("long") + fraction.startswith("1").cast("int")
    sign = F.when(number.cast("string").startswith("-"), "-").otherwise("")
    exact = F.concat(
        sign, count_text(integer_part), F.substring(fraction, 2, decimals + 1)
    )
    formatted = F.coalesce(exact, F.format_number(number, decimals))
    return formatted if grouped else F.translate(formatted, ",", "")


def money_text(amount: Column) -> Column:
    """Format an amount like ``1,234,567.50``."""
    return format_fixed_point(amount, 2, grouped=True)


def duration_text(seconds: Column) -> Column:
    """A duration like ``4521.50 sec (≈ 75.4 min)``."""
    return F.concat(
        format_fixed_point(seconds, 2),
        F.lit(" sec (≈ "),
        format_fixed_point(seconds / 60, 1),
        F.lit(" min)"),
    )
