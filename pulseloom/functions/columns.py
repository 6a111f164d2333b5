"""Column helpers that behave the same with and without ANSI mode."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide without casting to double, which loses precision for large integers."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def is_finite(value: Column) -> Column:
    """Return whether a value is finite (null for null). Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def array_literal(values: Iterable[float]) -> Column:
    """Build a full-precision `array<double>` literal from finite numbers."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive or large expression in a single-row generator, for a top-level `select`.

    Catalyst inlines a plain expression into every downstream filter and UDF call that uses it, and
    keeps its input columns until then. It cannot inline the output of a generator.
    """
    return F.explode_outer(F.array(expression))
