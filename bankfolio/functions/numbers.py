"""Arithmetic helpers not covered by Spark's column operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, log1p, signum


def floor_div(count: Column, divisor: Column | int) -> Column:
    """Divide a count using integer division, without converting to double."""
    return call_function("div", count, lit(divisor))


def ceil_div(count: Column, divisor: Column | int) -> Column:
    """Divide a count like `floor_div`, but round up."""
    return floor_div(count + divisor - 1, divisor)


def signed_log(value: Column) -> Column:
    """Return sign(x) * ln(1 + |x|), which compresses long positive and negative tails."""
    return signum(value) * log1p(F.abs(value.cast("double")))
