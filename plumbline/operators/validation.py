"""Record validation checks. They report errors in added columns, so they also work on streams."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_csv,
    inline,
    isnull,
    struct,
    when,
)

from plumbline.functions.columns import as_column, concat_matching_names, quoted
from plumbline.functions.json_fields import (
    parse_json_number,
    parse_with_sentinel,
    extract_single_object,
)
from plumbline.functions.text_types import field_count, parse_text
from plumbline.schema import EXPORT_TYPES, FEATURES
from plumbline.sources.csv_files import CSV_DIALECT

FRACTIONAL_FEATURES = ("prior_crime_density",)

# Allowed intake form values. Range bounds are inclusive.
FORM_RANGES = {
    "age": (18, 70),
    "priors_count14": (0, 50),
    "juv_fel": (0, 20),
    "juv_mis": (0, 20),
}
FORM_CHOICES = {"charge": ("Felony", "Misdemeanor"), "sex": ("Male", "Female")}


def validate_requests(
    requests: DataFrame,
    fields: Sequence[str] = FEATURES,
    fractional_fields: Collection[str] = FRACTIONAL_FEATURES,
    body_col: str = "body",
) -> DataFrame:
    """Parse `fields` from a JSON body as doubles, and add `is_valid` and `bad_fields`.

    A valid field is a finite number, a boolean or a plain decimal string, and is integral unless
    listed in `fractional_fields`. A body that is not a single standard JSON object is rejected.
    """
    json_text = as_column(body_col)
    parsed_df = requests.withColumn(
        "_parsed", parse_with_sentinel(json_text, fields)
    ).withColumn("_object", extract_single_object(col("_parsed"), json_text))
    values = {
        name: parse_json_number(expr(f"_object.{quoted(name)}"), json_text, name)
        for name in fields
    }
    typed_df = _select_with_pushdown_barrier(
        parsed_df, requests.columns, {"_no_object": isnull("_object"), **values}
    )

    def is_invalid(name: str) -> Column:
        # Infinity modulo 1 is NaN, which fails both comparisons.
        comparison = "< 1" if name in fractional_fields else "= 0"
        return expr(f"({quoted(name)} % 1 {comparison}) IS NOT TRUE")

    invalid_fields = concat_matching_names({name: is_invalid(name) for name in fields})
    bad_fields = when(col("_no_object"), body_col).otherwise(invalid_fields)
    return _with_validation_result(typed_df, bad_fields).drop("_no_object")


def validate_forms(
    forms: DataFrame,
    ranges: Mapping[str, tuple[int, int]] = FORM_RANGES,
    choices: Mapping[str, Sequence[str]] = FORM_CHOICES,
) -> DataFrame:
    """Add `is_valid` and `bad_fields`, listing fields that are null, out of range or not in `choices`."""
    checks = {name: as_column(name).between(*bounds) for name, bounds in ranges.items()}
    checks.update(
        {name: as_column(name).isin(*values) for name, values in choices.items()}
    )
    invalid_fields = concat_matching_names(
        {name: ~check.eqNullSafe(True) for name, check in checks.items()}
    )
    return _with_validation_result(forms, invalid_fields)


def find_malformed_lines(
    lines: DataFrame, types: Mapping[str, str] = EXPORT_TYPES
) -> DataFrame:
    """Return the CSV data lines that have the wrong field count or a type mismatch.

    `lines` has columns (file_id, line_no, line_text); `bad_column` names the leftmost mismatch.
    """
    string_schema = ", ".join(f"{quoted(name)} string" for name in types)
    parsed_df = lines.filter("line_no > 0 AND line_text <> ''").withColumn(
        "_fields", from_csv("line_text", string_schema, CSV_DIALECT)
    )

    def flag_type_mismatch(name: str) -> Column:
        text = expr(f"_fields.{quoted(name)}")
        return when(text.isNotNull() & parse_text(text, types[name]).isNull(), name)

    first_mismatch = coalesce(*[flag_type_mismatch(name) for name in types])
    checks = {
        "surplus": field_count(col("line_text")) - len(types),
        "misfit": first_mismatch,
    }
    return (
        _select_with_pushdown_barrier(parsed_df, lines.columns, checks)
        .filter("surplus <> 0 OR misfit IS NOT NULL")
        .selectExpr(
            "file_id",
            "line_no",
            """CASE WHEN surplus < 0 THEN 'too_few_fields'
                    WHEN surplus > 0 THEN 'too_many_fields'
                    ELSE 'bad_value' END AS reason""",
            "if(surplus = 0, misfit, NULL) AS bad_column",
            "line_text",
        )
    )


def _select_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str], expensive_exprs: Mapping[str, Column]
) -> DataFrame:
    """Select `columns` and `expensive_exprs` so that downstream filters do not recompute the latter.

    Spark pushes a filter below a projection by copying the expressions that it uses, but never
    below a generator whose output it uses.
    """
    struct_col = struct(
        *[column.alias(name) for name, column in expensive_exprs.items()]
    )
    return df.select(*columns, struct_col.alias("_costly")).select(
        *columns, inline(array("_costly"))
    )


def _with_validation_result(df: DataFrame, bad_fields: Column) -> DataFrame:
    validated_df = df.withColumn("bad_fields", bad_fields)
    return validated_df.withColumn("is_valid", expr("bad_fields = ''"))
