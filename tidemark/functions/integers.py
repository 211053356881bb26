"""Exact whole-number arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARITIES = (-1, 0, 1)


def floor_to(value: Column, step: int) -> Column:
    """The greatest multiple of ``step`` that does not exceed ``value``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round toward minus infinity, with no detour through floating point."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def parity(value: Column) -> Column:
    """The remainder of a division by two. It keeps the sign, hence three ``PARITIES``."""
    return value % 2


def zero_if_null(value: Column) -> Column:
    """``value`` with null counted as zero. Integers are widened to 64 bits."""
    return F.coalesce(value, F.expr("0L"))
