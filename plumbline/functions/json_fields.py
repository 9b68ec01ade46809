"""Strict parsing of numeric fields from JSON strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from plumbline.functions.columns import quoted
from plumbline.functions.text_types import PLAIN_DECIMAL, is_full_match

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end__"


def parse_with_sentinel(text: Column, fields: Sequence[str]) -> Column:
    """Wrap the text in a JSON array that ends with a sentinel object, and parse it.

    Spark's parser stops after the first value and ignores what follows, so `{} junk` would pass.
    The sentinel holds a hash of the input, so the input cannot forge it. `extract_single_object`
    finds it at index 1 only if the input was exactly one value. All fields are read as strings.
    """
    fields_ddl = ", ".join(f"{quoted(name)} string" for name in fields)
    sentinel = concat(
        lit(f',{{"{_END_SENTINEL}":"'), xxhash64(text).cast("string"), lit('"}]')
    )
    schema = f"array<struct<{fields_ddl}, {_END_SENTINEL} string>>"
    return from_json(concat(lit("["), text, sentinel), schema, _STANDARD_JSON)


def extract_single_object(parsed: Column, text: Column) -> Column:
    """Return the struct from `parse_with_sentinel`, or null unless `text` is one valid object."""
    has_sentinel = get(parsed, 1)[_END_SENTINEL] == xxhash64(text).cast("string")
    return when(has_sentinel, get(parsed, 0))


def parse_json_number(value: Column, text: Column, field: str) -> Column:
    """Cast a field's `value` to double if it is a number, a boolean or a quoted plain decimal.

    Plain decimals are accepted with or without quotes. The JSON `text` is only reparsed for the
    rare other values, such as `true` or `1e2`, to check whether they were quoted.
    """
    variant = from_json(text, f"{quoted(field)} variant", _STANDARD_JSON)[field]
    return (
        when(value.isNull() | is_full_match(value, PLAIN_DECIMAL), value.cast("double"))
        .when(schema_of_variant(variant) == "STRING", None)
        .otherwise(
            coalesce(value.try_cast("double"), value.try_cast("boolean").cast("double"))
        )
    )
