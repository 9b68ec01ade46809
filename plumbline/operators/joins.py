"""Union helpers and a skew-aware lookup join."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from plumbline.functions.columns import quoted
from plumbline.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1_000_000


def union_with_source(
    source_column: str,
    tables: Mapping[str | int, DataFrame],
    fill_columns: bool = False,
) -> DataFrame:
    """Union tables, prepending their names as a column. Columns must match unless `fill_columns`."""
    tagged_dfs = [
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, fill_columns), tagged_dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so a fixed grid built on `df` is never empty. Aggregates ignore it."""
    return df.unionByName(df.sparkSession.range(1, numPartitions=1).select(), True)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    area: str | None = None,
) -> DataFrame:
    """Join a narrow lookup table to `df` with a null-safe 'inner' or 'left' join.

    The lookup is counted first and broadcast only if it is small. Otherwise both sides are
    shuffled, and each hot key is salted in proportion to its row count to mitigate skew.
    The result is only readable while the scratch `area` exists.
    """
    lookup_df = materialize(lookup_df, area)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return _null_safe_join(df, broadcast(lookup_df), keys, how)

    hot_keys_df = materialize(
        df.groupBy(*keys)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS),
        area,
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = _null_safe_join(input_df, broadcast(hot_keys_df), keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    # Spark cannot hash every type, so cast the row to a string. Only hot-key rows incur this cost.
    row_string = struct(*map(quoted, df.columns)).cast("string")
    row_hash = when(
        num_salts > 1, xxhash64(spark_partition_id(), row_string)
    ).otherwise(0)
    salted_df = add_salt(df, pmod(row_hash, num_salts))
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_join(salted_df, replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
