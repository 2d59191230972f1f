"""Arithmetic expressions that tolerate invalid numeric input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, log, pmod, sqrt, try_divide, when

from tablestats.functions import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def safe_sqrt(value: ColumnOrName) -> Column:
    """Return the square root, or null for a negative value."""
    value = as_column(value)
    return when(value >= 0, sqrt(value))


def floor_divmod(value: ColumnOrName, divisor: int) -> tuple[Column, Column]:
    """Return the floored quotient and a remainder with the divisor's sign, e.g. -3 divided by 10 gives (-1, 7)."""
    value = as_column(value).cast("long")
    remainder = (
        pmod(value, lit(divisor)) if divisor > 0 else -pmod(-value, lit(-divisor))
    )
    return call_function("div", value - remainder, lit(divisor)), remainder


def is_close(
    left: ColumnOrName, right: Column | float, tolerance: float = 1.5e-8
) -> Column:
    """Return whether two values are equal within an absolute tolerance."""
    return F.abs(as_column(left) - right) < tolerance


def inverse_min_max_scale(value: ColumnOrName, low: float, high: float) -> Column:
    """Invert min-max scaling by mapping [0, 1] back to [`low`, `high`]."""
    return as_column(value) * (high - low) + low


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, 0 if it is false and null if it is null."""
    return condition.cast("int")


def percent_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    return 100 * (safe_divide(value, previous) - 1)


def log_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the continuously compounded change as a percentage."""
    return 100 * log(safe_divide(value, previous))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), value)
