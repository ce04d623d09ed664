"""Validation predicates and integer arithmetic for numeric columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# A decimal number with optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_finite(*values: Column | str) -> Column:
    """Return true if no value is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return reduce(and_, (F.abs(value) < INFINITY for value in values))


def all_finite_positive(*values: Column | str) -> Column:
    """Return true if every value is finite and greater than zero."""
    return reduce(
        and_, ((value > 0) & (value < INFINITY) for value in map(column, values))
    )


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    return column(value) - F.pmod(value, F.lit(step))


def ceil_to(value: Column | str, step: Column | int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    return column(value) + F.pmod(-column(value), F.lit(step))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding down."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def ceil_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding up."""
    return F.call_function("div", ceil_to(value, divisor), F.lit(divisor))
