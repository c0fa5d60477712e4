"""Arithmetic that stays exact for large and negative values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, without converting to floating point."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf
