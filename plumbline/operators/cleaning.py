"""Bronze-to-Silver cleaning: filter invalid rows, enforce types and deduplicate by case."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from plumbline.functions.columns import (
    as_column,
    concat_matching_names,
    nulls_last_key,
    quoted,
)
from plumbline.functions.numbers import percentage
from plumbline.functions.text_types import RAW_TEXT_TAG, cast_lossless
from plumbline.operators.joins import lookup_join
from plumbline.schema import (
    BASELINE,
    BASELINE_RANGE,
    ID,
    OUTCOME,
    SILVER_TYPES,
    SILVER_VALUE_COLUMNS,
)


def filter_not_null(rows: DataFrame, column: str = OUTCOME) -> DataFrame:
    """Keep rows where `column` is not null."""
    return rows.filter(isnotnull(column))


def filter_range(
    rows: DataFrame,
    column: str = BASELINE,
    bounds: tuple[float, float] = BASELINE_RANGE,
) -> DataFrame:
    """Keep rows where `column` is within `bounds`, inclusive. Nulls are dropped."""
    return rows.filter(as_column(column).between(*bounds))


def is_valid_record() -> Column:
    """Return a predicate matching raw records with a label and an in-range baseline score."""
    return isnotnull(OUTCOME) & as_column(BASELINE).between(*BASELINE_RANGE)


def enforce_types(
    rows: DataFrame, types: Mapping[str, str] = SILVER_TYPES, lenient: bool = False
) -> DataFrame:
    """Cast columns to `types`. Invalid values fail the job, or become null if `lenient`.

    A column with a raw-text companion column is cast from that text.
    """
    raw_cols = {
        name: name + RAW_TEXT_TAG
        for name in types
        if name + RAW_TEXT_TAG in rows.columns
    }
    if raw_cols:
        raw_values = {name: as_column(raw_col) for name, raw_col in raw_cols.items()}
        rows = rows.withColumns(raw_values).drop(*raw_cols.values())
    dtypes = dict(rows.dtypes)

    def cast_column(name: str) -> Column:
        if lenient:
            return cast_lossless(as_column(name), dtypes[name], types[name])
        return as_column(name).cast(types[name])

    return rows.withColumns(
        {name: cast_column(name) for name in types if dtypes[name] != types[name]}
    )


def dedup_by_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the `key` and `order_by` columns of each key's first row by `order_by`, nulls last.

    Uses an aggregate instead of a window: partial aggregation removes duplicates before the
    shuffle, so hot keys do not cause skew. Also supports streaming DataFrames.
    """
    deduped_df = rows.groupBy(key).agg(F.min(nulls_last_key(order_by)).alias("winner"))
    return deduped_df.selectExpr(quoted(key), *_winner_fields(order_by))


def clean(
    bronze_df: DataFrame, columns: Sequence[str] = SILVER_VALUE_COLUMNS
) -> DataFrame:
    """Build Silver: the ID and `columns` of each case's first valid row, sorted by Silver columns.

    Columns after the last requested one cannot affect the result, so they are pruned from the scan.
    """
    valid_df = (
        bronze_df.transform(filter_not_null)
        .transform(filter_range)
        .transform(enforce_types)
    )
    return dedup_by_key(valid_df, ID, _dedup_order_columns(columns)).select(
        ID, *columns
    )


def clean_with_min(
    bronze_df: DataFrame, min_column: str, columns: Sequence[str] = SILVER_VALUE_COLUMNS
) -> DataFrame:
    """Build Silver with each case's minimum `min_column` over all its records, valid or not."""
    valid_record = when(
        is_valid_record(), nulls_last_key(_dedup_order_columns(columns))
    )
    return (
        enforce_types(bronze_df)
        .groupBy(ID)
        .agg(F.min(valid_record).alias("winner"), F.min(min_column).alias(min_column))
        .filter(isnotnull("winner"))
        .selectExpr(ID, *_winner_fields(columns), quoted(min_column))
    )


def reconcile_row_counts(
    bronze_df: DataFrame, silver_count: int | None = None
) -> DataFrame:
    """Return a one-row reconciliation of Bronze and Silver counts, with dropped rows by reason.

    Pass `silver_count` if Silver is already stored, to avoid a distinct count of cases.
    """
    is_valid = is_valid_record()
    if silver_count is None:
        retained_count = count_distinct(when(is_valid, struct(ID)))
    else:
        retained_count = lit(silver_count).cast("bigint")
    counts_df = bronze_df.agg(
        count("*").alias("bronze_rows"),
        count(OUTCOME).alias("labelled"),
        count_if(is_valid).alias("valid"),
        retained_count.alias("silver_rows"),
    )
    dropped_count = col("bronze_rows") - col("silver_rows")
    return counts_df.select(
        "bronze_rows",
        "silver_rows",
        dropped_count.alias("dropped_rows"),
        percentage(dropped_count, "bronze_rows", 1).alias("dropped_pct"),
        expr("bronze_rows - labelled AS no_label"),
        expr("labelled - valid AS bad_score"),
        expr("valid - silver_rows AS duplicates"),
    )


def find_conflicting_duplicates(
    rows: DataFrame, key: str = ID, columns: Sequence[str] = SILVER_VALUE_COLUMNS
) -> DataFrame:
    """Return keys whose duplicates conflict, with row and version counts and differing columns."""
    conflict_checks = {
        name: expr(
            f"min({quoted(name)}) <> max({quoted(name)})"
            f" OR count({quoted(name)}) NOT IN (0, count(*))"
        )
        for name in columns
    }
    # Most keys are unique, so filter to duplicate keys before the two wide aggregations.
    duplicate_keys_df = rows.groupBy(key).count().filter("count > 1").select(key)
    duplicates_df = lookup_join(rows.select(key, *columns), duplicate_keys_df, [key])
    versions_df = duplicates_df.groupBy(key, *columns).agg(count("*").alias("copies"))
    return (
        versions_df.groupBy(key)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_matching_names(conflict_checks).alias("differing_columns"),
        )
        .filter("versions > 1")
    )


def _dedup_order_columns(columns: Sequence[str]) -> Sequence[str]:
    return SILVER_VALUE_COLUMNS[: max(map(SILVER_VALUE_COLUMNS.index, columns)) + 1]


def _winner_fields(names: Sequence[str]) -> list[str]:
    return [f"winner.{quoted(name)}" for name in names]
