"""Exact arithmetic that behaves the same with ANSI mode on or off."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace infinities and NaN with null."""
    return F.when(is_finite(number), number)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def exact_mean(column: str) -> Column:
    """Compute the mean of an integer column, independent of row order."""
    return F.try_divide(_decimal_sum(column).cast("double"), F.count(column))


def compute_cutoff(value_sum: Column, count: Column, factor: float) -> Column:
    """Return the floor of ``factor`` times the mean of ``count`` integers.

    An integer exceeds ``factor * mean`` if and only if it exceeds this cutoff. No floating point
    is involved, so rounding errors cannot misclassify a value that equals the threshold.
    """
    ratio = Fraction(str(factor))
    scaled_sum = value_sum.cast("decimal(30,0)") * ratio.numerator
    return F.when(count > 0, floor_div(scaled_sum, count * ratio.denominator))


def mean_cutoff(column: str, factor: float) -> Column:
    """Return an aggregate that applies ``compute_cutoff`` to the column's non-null values."""
    return compute_cutoff(_decimal_sum(column), F.count(column), factor)


def _decimal_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(20,0)"))
