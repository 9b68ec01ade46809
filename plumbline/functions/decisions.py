"""Expressions for thresholding scores into decisions and formatting both for display."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, rint, signum, when

from plumbline.functions.columns import ColumnOrName, as_column
from plumbline.functions.features import indicator
from plumbline.schema import BASELINE, BASELINE_CUTOFF, DECISION_THRESHOLD, PROBABILITY


def baseline_flag(
    score: ColumnOrName = BASELINE, cutoff: int = BASELINE_CUTOFF
) -> Column:
    """Return 1 if the baseline score is at or above the cutoff, or 0 if it is lower or null."""
    return indicator(as_column(score) >= cutoff)


def predicted_class(
    probability: ColumnOrName = PROBABILITY, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return the predicted class for evaluation: 1 if strictly above the threshold, else 0."""
    return indicator(as_column(probability) > threshold)


def risk_decision(
    probability: ColumnOrName = PROBABILITY, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return the serving decision: 1 if the unrounded probability is at or above the threshold."""
    return indicator(as_column(probability) >= threshold)


def risk_label(decision: ColumnOrName) -> Column:
    """Map a 0/1 decision to its display label."""
    return when(as_column(decision) == 1, "High Risk").otherwise("Low Risk")


def format_percent(probability: ColumnOrName = PROBABILITY) -> Column:
    """Format a probability as a percentage with one decimal place, such as '73.7%'."""
    percent = as_column(probability) * 100.0
    tenths = percent * 10.0
    # Floating-point rounding can create a false tie at .5, so break it by the sign of the error.
    rounding_error = percent * 2.0 - (tenths - percent * 8.0)
    correction = when(tenths % 1 == 0.5, signum(rounding_error) / 4).otherwise(0.0)
    return concat((rint(tenths + correction) / 10).cast("string"), lit("%"))
