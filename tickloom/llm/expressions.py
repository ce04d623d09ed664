"""Helpers for building complex native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")
