"""Helpers for parsing numeric strings and handling NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import full_match

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
FEED_NUMBER = rf"\s*(?:{DECIMAL}|NaN|[+-]?Infinity)\s*"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input.

    Unlike a plain cast, this rejects surrounding whitespace, ``NaN`` and Java literals like ``1d``.
    """
    return F.when(full_match(text, DECIMAL), text.try_cast("double"))


def parse_feed_number(token: Column) -> Column:
    """Parse a feed token as a double, accepting NaN and Infinity but not quoted numbers."""
    return F.when(full_match(token, FEED_NUMBER), token.try_cast("double"))


def is_finite(col_name: str) -> Column:
    """Check whether the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(col_name) < math.inf


def is_positive(col_name: str) -> Column:
    """Check whether the value is finite and greater than zero. Returns null for null input."""
    return (F.col(col_name) > 0) & is_finite(col_name)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def finite_or_zero(col_name: str) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return finite_or_null(col_name).otherwise(0.0)
