"""Auditable risk modelling on Spark: clean records, train models, audit and explain their scores.

For education and research only, never for bail, sentencing or other decisions about people.
"""

__version__ = "0.2.0"
