"""Rate and rounding expressions that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, lit, rint, try_divide

from plumbline.functions.columns import ColumnOrName, as_column

# Scores that agree to this many decimals count as tied, so summation order cannot change a rank.
TIE_DIGITS = 9


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(col: ColumnOrName, digits: int) -> Column:
    """Round to `digits` decimal places using half-even (banker's) rounding."""
    return rint(as_column(col) * 10.0**digits) / 10.0**digits


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return a ratio of counts rounded half to even, or null if the denominator is zero.

    Scaling before dividing preserves exact ties: 203 / 400 gives 0.508, although the double
    nearest to 0.5075 lies below it.
    """
    return (
        rint(try_divide(as_column(numerator) * 10.0**digits, denominator))
        / 10.0**digits
    )


def rounded_rate(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 3
) -> Column:
    """Return a rate rounded half to even for reporting, or 0 if the denominator is zero."""
    return coalesce(rounded_ratio(numerator, denominator, digits), lit(0.0))


def percentage(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return a percentage rounded half to even, or null if the denominator is zero."""
    return rounded_ratio(as_column(numerator) * 100.0, denominator, digits)


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert log-odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-as_column(margin)))
