"""Feature engineering expressions shared by training and serving.

Arithmetic uses doubles so that integer overflow cannot fail a job.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, when

from plumbline.functions.columns import ColumnOrName, as_column


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_count_flag(*counts: ColumnOrName) -> Column:
    """Return 1 if the counts sum to more than 0. Return 0 otherwise, or if any count is null."""
    return indicator(
        reduce(add, [as_column(count).cast("double") for count in counts]) > 0
    )


def clamped_rate(
    count: ColumnOrName, age: ColumnOrName, start_age: int, cap: int | None
) -> Column:
    """Divide `count` by the years since `start_age`, with the years clamped to [1, `cap`].

    A null age counts as `cap` years, or as one year when there is no cap.
    """
    years = as_column(age) - float(start_age)
    if cap is not None:
        years = least(years, lit(float(cap)))
    return as_column(count) / greatest(years, lit(1.0))


def threshold_flag(col: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the value is strictly above the threshold, else 0 (including for null)."""
    return indicator(as_column(col) > threshold)


def ordinal_encode(
    col: ColumnOrName, codes: Mapping[str, int], default: int = 0
) -> Column:
    """Map a category to its code by exact match, falling back to `default`."""
    category = as_column(col)
    matches = [when(category == name, code) for name, code in codes.items()]
    return coalesce(*matches, lit(default))


def binary_encode(col: ColumnOrName, category: str) -> Column:
    """Return 1 if the value exactly matches `category`, else 0 (including for null)."""
    return indicator(as_column(col) == category)
