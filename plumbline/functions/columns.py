"""Helpers for referencing columns and unpivoting them into rows."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since CSV headers can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return expr(quoted(col)) if isinstance(col, str) else col


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Record values are columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def nulls_last_key(names: Iterable[str]) -> Column:
    """Build a struct sort key that contains the columns and orders them ascending, nulls last."""
    fields = (
        f"{quoted(name)} IS NULL AS {quoted(f'no {name}')}, {quoted(name)}"
        for name in names
    )
    return expr(f"struct({', '.join(fields)})")


def sql_double(value: float) -> str:
    """Format a finite number as an exact SQL double literal. A bare literal would be a decimal."""
    return f"({float(value)!r}D)"


def typed_literal(value: object, schema: str) -> Column:
    """Build a single literal of type `schema` from nested lists and dicts of any size."""
    return from_json(lit(json.dumps(value)), schema)
