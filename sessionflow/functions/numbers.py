"""Numeric column expressions for memory metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MEGABYTE = 1024**2
# Differences within this tolerance are treated as floating-point rounding error.
FLOAT_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def round_two_decimals(value: Column) -> Column:
    """Round half-even to two decimal places, avoiding the cost of decimal arithmetic."""
    return F.rint(value * 100) / 100


def bytes_to_megabytes(byte_count: Column) -> Column:
    """Convert bytes to megabytes, rounded to two decimal places."""
    return round_two_decimals(byte_count / BYTES_PER_MEGABYTE)
