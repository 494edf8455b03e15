"""Numeric helpers that represent missing or undefined values as NULL, never NaN or infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9
# Number of decimal places that computed values are rounded to before ranking.
RANKING_PRECISION = 9

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with NULL. Relies on Spark ordering NaN above infinity."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_price(value: Column | str) -> Column:
    """Check that the value is finite and positive. Supports Parquet predicate pushdown."""
    value = column(value)
    return (value > 0.0) & (value < math.inf)


def price_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise NULL."""
    return F.when(is_price(value), column(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning NULL if the result is not a finite number."""
    return finite(F.try_divide(numerator, denominator))


def clip(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clip a value to a range. Unlike `least` and `greatest`, this preserves NULL."""
    value = column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def parse_decimal(text: Column | str) -> Column:
    """Parse an ASCII decimal as a double. A plain cast would also accept '1d', '5f' and 'NaN'."""
    text = column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score so that floating-point error does not affect tie-breaking."""
    return F.round(score, RANKING_PRECISION)
