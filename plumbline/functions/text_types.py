"""Strict parsing of CSV strings, with no trimming or coercion. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rint,
    when,
)

PLAIN_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INT_RANGE = (-(2**31), 2**31 - 1)

# Name suffix for a column that holds another column's raw text.
RAW_TEXT_TAG = "__as_written"

# Bit flag for each inferable type other than 'string', narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < float("inf"), col)


def parse_text(text: Column, type_name: str) -> Column:
    """Parse text as 'int', 'bigint', 'double', 'date' or 'string'. Invalid values become null."""
    match type_name:
        case "string":
            return text
        case "int" | "bigint":
            return when(is_full_match(text, _INTEGER), text.try_cast(type_name))
        case "double":
            return when(
                is_full_match(text, _DECIMAL), finite_or_null(text.try_cast("double"))
            )
        case "date":
            return when(is_full_match(text, _DATE), text.try_cast("date"))
    raise ValueError(f"Cannot parse text as {type_name!r}")


def cast_lossless(col: Column, source_type: str, target_type: str) -> Column:
    """Cast from `source_type` to `target_type`, returning null if the value would change."""
    if source_type == target_type:
        return col
    if source_type in ("float", "double") and target_type in ("int", "bigint"):
        return when(col == rint(col), col.try_cast(target_type))
    return parse_text(col.cast("string"), target_type)


def needs_raw_text(parsed_type: str, target_type: str) -> bool:
    """Return whether parsing as `parsed_type` loses formatting needed to cast to `target_type`."""
    if parsed_type in ("string", target_type):
        return False
    return parsed_type == "double" or target_type == "string"


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits all non-null values, else 'string'."""
    int_bit, bigint_bit, double_bit, date_bit = _TYPE_BITS.values()
    in_int_range = parse_text(text, "bigint").between(*_INT_RANGE).cast("int")
    type_mask = coalesce(
        # Fast path: most values are words or short integers, which need no parsing to classify.
        when(text >= "A", 0),
        when(is_full_match(text, "[0-9]{1,9}"), int_bit | bigint_bit | double_bit),
        in_int_range * int_bit + (bigint_bit | double_bit),
        when(parse_text(text, "double").isNotNull(), double_bit),
        when(parse_text(text, "date").isNotNull(), date_bit),
        when(text.isNotNull(), 0),
    )
    common_mask = bit_and(type_mask)
    names = [
        when(common_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*names, lit("string"))


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside double quotes."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, '"[^"]*+"?', "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
