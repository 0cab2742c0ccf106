"""Exact decimal arithmetic for monetary values, and reusable aggregates."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column

_DOUBLE_SAFE_DIGITS = 13


def to_decimal(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Convert a double to a decimal, rounding half away from zero; null on NaN, infinity or overflow.

    Spark's cast formats the double as a string and parses it. Scaling gives the same result several times faster
    for values that are not near a rounding tie, so the cast is only used as a fallback.
    """
    value = column(value)
    target_type = f"decimal({precision},{scale})"
    scaled = value * 10.0**scale
    rounded = F.rint(scaled)
    safe_digits = min(precision, _DOUBLE_SAFE_DIGITS)
    use_fast_path = (F.abs(scaled - rounded) < 0.49) & (
        F.abs(rounded) < 10.0**safe_digits
    )
    fast_result = rounded.cast("long").cast(f"decimal({safe_digits},0)") * F.lit(
        Decimal(1).scaleb(-scale)
    )
    return F.when(use_fast_path, fast_result.cast(target_type)).otherwise(
        value.try_cast(target_type)
    )


def widen_decimal(value: ColumnOrName, scale: int = 2) -> Column:
    """Widen a decimal so that its sum is a ``decimal(38, scale)``, to avoid overflow."""
    return column(value).cast(f"decimal(28,{scale})")


def exact_sum(value: ColumnOrName, scale: int = 2) -> Column:
    """Sum the values as a ``decimal(38, scale)``; null if there are no values."""
    return F.sum(widen_decimal(value, scale))


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(column(value), F.lit(0))


def add_present(left: Column, right: Column) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; null if the denominator is 0. Decimal division would keep only 6 decimal places."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(column(value).cast("double")) < float("inf")


@dataclass(frozen=True)
class WeightedMean:
    """Weighted mean expressions for use in any ``agg``. They support partial aggregation like the built-ins.

    A row is usable if its value and weight are finite and the weight is positive.
    """

    value: ColumnOrName
    weight: ColumnOrName

    @property
    def _usable(self) -> Column:
        return (
            is_finite(self.value) & is_finite(self.weight) & (column(self.weight) > 0)
        )

    def mean(self) -> Column:
        """Return the weighted mean of the usable rows, or null if there are none."""
        weight = F.when(self._usable, column(self.weight).cast("double"))
        return safe_divide(F.sum(weight * column(self.value)), F.sum(weight))

    def used(self) -> Column:
        return F.count_if(self._usable)

    def skipped(self) -> Column:
        return F.count("*") - self.used()
