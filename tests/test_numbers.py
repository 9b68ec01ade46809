"""Tests that rounding and formatting match exact arithmetic."""

from fractions import Fraction

from pyspark.sql.functions import col

from plumbline.functions.decisions import format_percent
from plumbline.functions.numbers import rounded_rate


def test_rates_round_half_to_even(spark):
    denominators_df = spark.range(0, 2001, 80)
    fractions_df = denominators_df.selectExpr(
        "explode(sequence(0, id)) AS part", "id AS whole"
    )
    for numerator, denominator, rate in fractions_df.select(
        "*", rounded_rate("part", "whole")
    ).collect():
        assert rate == (
            float(round(Fraction(numerator, denominator), 3)) if denominator else 0
        )


def test_format_percent_matches_python_formatting(spark):
    df = spark.range(4001).select((col("id") / 4000).alias("probability"))
    for probability, formatted in df.select("*", format_percent()).collect():
        assert formatted == f"{probability:.1%}"
